"""Versioned table folders: replace a table without ever deleting it first.

A table at ``path`` is a set of version folders ``path/v<time>-<id>``.  A
write goes to a fresh version folder; the version counts once Spark's job
commit has written its ``_SUCCESS`` marker (or, for a group of tables, once
the group's ``_committed`` marker exists).  Readers take the newest counted
version, so a failed or interrupted write leaves the previous version in
place, and a restarted job simply writes a newer one.  Old versions are kept
for the owner of the storage to expire.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cragweave.session import shared_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def new_version_dir(path: str) -> str:
    return f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether some run has finished a write to the plain table at ``path``."""
    return _exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def current_version(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> str | None:
    """The newest version folder of ``path`` holding ``marker``, or None."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True)
    for name in names:
        if name.startswith("v") and _exists(spark, f"{path.rstrip('/')}/{name}/{marker}"):
            return f"{path.rstrip('/')}/{name}"
    return None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet version of the table at ``path``."""
    target = new_version_dir(path)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within it, queries delete their shuffle files as soon as they end.

    Otherwise the files stay on disk until the driver happens to collect garbage,
    which adds up in jobs that run many queries.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, so
    that it is computed once and its size is known when joins are planned."""
    spark = df.sparkSession
    with shuffles_dropped(spark):
        path = write_table(df, f"{shared_dir(spark)}/stored/{name}")
    return spark.read.schema(df.schema).parquet(path)


def read_table_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a versioned Parquet table."""
    v = current_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(v)


def mark_committed(spark: SparkSession, version_dir: str) -> None:
    """Mark a group version complete (written after all its tables)."""
    spark.createDataFrame([(version_dir,)], "v string").coalesce(1).write.mode(
        "errorifexists").text(f"{version_dir}/_committed")
