"""From raw documents to a training mixture, stage by stage.

Each stage takes the session, the documents that the stage before left, and
the folder of the other tables.  Every result is written to the shared folder
and read again, so after a failure ``run`` can go on from the last table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cragweave.llm.common import discard, read, staged
from cragweave.llm.decontaminate import without_leaks
from cragweave.llm.line_frequency import drop_boilerplate
from cragweave.llm.mixing import mixture_report
from cragweave.llm.simhash import first_of_each_group
from cragweave.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score 0.5 or more for toxicity go; empty texts stay."""
    return without_toxic(docs, read(spark, base_dir, "labels"))


def drop_site_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The boilerplate lines of each source are cut; every document stays, if need be with an empty text."""
    return drop_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays; rows without an id all stay."""
    return first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go; rows without an id stay."""
    return without_leaks(docs, read(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """How many words of each document the mixture takes, in place of its columns."""
    return mixture_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_site_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, base_dir: str, first: str = STAGES[0][0], docs: DataFrame | None = None) -> DataFrame:
    """Apply the stages to ``documents``; returns what the mixture takes of each document left.

    After a failure, name the stage that failed in ``first`` and pass the table
    that the stage before it wrote as ``docs``.  Each stage's table is deleted
    once the next one is written.
    """
    docs = read(spark, base_dir, "documents") if docs is None else docs
    before = None
    for name, stage in STAGES[[name for name, _ in STAGES].index(first):]:
        docs = staged(stage(spark, docs, base_dir), name)
        if before is not None:
            discard(before)
        before = docs
    return docs
