"""Stored tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cragweave.sources.sinks import _fs


def stored_rows(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """The Parquet table at ``path``, a folder or a single file, as a stream of its files."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_trigger)
    fs, p, _ = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    # a table stored as one file: watch its folder for that file name
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
