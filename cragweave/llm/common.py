"""What the corpus jobs share: words, staged tables and groups cut into bounded cells."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.session import shared_dir

# A word is a run of characters other than the space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
_made: set[str] = set()
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    The result survives lost executors, is computed once however many
    branches read it, and has a known size, from which Spark decides whether
    a join may broadcast it.  The shuffle files of the write are dropped at
    once instead of staying on disk until the end of the job.
    """
    spark = df.sparkSession
    folder = f"{name}-{uuid.uuid4().hex}"
    path = f"{shared_dir(spark)}/{folder}"
    _made.add(folder)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete a table that ``staged`` wrote in this run, once nothing reads it any more."""
    context = table.sparkSession.sparkContext
    for path in {f.rpartition("/")[0] for f in table.inputFiles()}:
        if path.rpartition("/")[2] in _made:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def cells(members: DataFrame, key: list[str], value: str, most: int) -> DataFrame:
    """Bring the members of each group of two or more together in bounded cells.

    ``members`` has the columns ``key`` and a struct ``value``, no row twice.
    A group of up to ``most`` members is one cell.  A larger one is dealt at
    random into tiles of about ``most`` members, and each pair of tiles is one
    cell, so that every two members still meet while no task holds the group.
    Returns one row per cell with the array column ``members``.
    """
    sizes = members.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    tiles = F.ceil(F.col("_n") / most).cast("int")
    tile = F.pmod(F.xxhash64(value), F.col("_tiles")).cast("int")
    others = F.sequence(F.lit(0), F.col("_tiles") - 1)
    return (members.join(sizes, key)
            .withColumn("_tiles", tiles).withColumn("_tile", tile)
            .withColumn("_other", F.explode(others))
            .groupBy(*key, F.least("_tile", "_other").alias("_low"), F.greatest("_tile", "_other").alias("_high"))
            .agg(F.collect_list(value).alias("members"))
            .filter(F.size("members") > 1)
            .select(*key, "members"))
