"""Readers for the stored catalog tables (one Parquet folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; projections and filters reach the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def latest_per_key(df: DataFrame, key: str | list[str], ts: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``ts``.

    Rows equal in key and ``ts`` are copies, so the choice is deterministic.
    ``row_number() = 1`` lets Spark cut each map partition to one row per key
    before the shuffle (WindowGroupLimit), and the result stays
    hash-partitioned by the key, which later per-key stages reuse.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_destinations(spark: SparkSession, base_dir: str,
                         columns: list[str] | None = None) -> DataFrame:
    """Per href the destinations record with the latest ``scraped_at``.

    Only ``columns`` (plus href and scraped_at) are read from storage.
    """
    df = read_table(spark, base_dir, "destinations")
    if columns is not None:
        cols = ["href", "scraped_at"] + [c for c in columns if c not in ("href", "scraped_at")]
        df = df.select(*cols)
    return latest_per_key(df, "href", "scraped_at")


def word_list(spark: SparkSession, base_dir: str, list_name: str) -> DataFrame:
    """Rows ``(line_no, word)`` of one list, repeated lines collapsed."""
    return (read_table(spark, base_dir, "word_lists")
            .filter(F.col("list_name") == list_name)
            .select("line_no", "word")
            .dropDuplicates(["line_no"]))


def word_values(spark: SparkSession, base_dir: str, list_name: str) -> list[str]:
    """The words of a fixed configuration list (stop words), as a Python list.

    Only fixed lists of a few hundred words are read this way; corpus-sized
    term tables stay DataFrames.
    """
    return [r.word for r in word_list(spark, base_dir, list_name).select("word").distinct().collect()]


def vocabulary(spark: SparkSession, base_dir: str, list_name: str = "vocab") -> DataFrame:
    """``(term_id, term)``: the non-blank lines of a one-term-per-line list,
    numbered from 0 in line order; terms are kept exactly as written.

    The list is a fixed configuration table, so numbering it in one window
    is bounded by its length.
    """
    lines = word_list(spark, base_dir, list_name).filter(~F.col("word").rlike(r"^\s*$"))
    return lines.select(
        (F.row_number().over(Window.orderBy("line_no")) - 1).cast("int").alias("term_id"),
        F.col("word").alias("term"))


def row_count(df: DataFrame):
    """The number of rows of ``df`` as a scalar-subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def with_node_vectors(spark: SparkSession, base_dir: str, rows: DataFrame,
                      key: str = "href", out: str = "vec") -> DataFrame:
    """Attach each row's latent vector: the stored embedding whose id is the
    row id modulo the number of stored embeddings (doubles)."""
    emb = read_table(spark, base_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias(out))
    n = row_count(emb)
    return (rows.withColumn("_vid", F.pmod(F.col(key).cast("bigint"), n))
            .join(emb, F.col("_vid") == F.col("vec_id"), "left")
            .drop("_vid", "vec_id"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a checkpoint in the shared folder.

    For fitted tables that several branches of a job read: without it each
    branch would recompute (and re-read) the inputs, since branches that
    prune different columns cannot share shuffle output.  The rows are
    cached while the checkpoint is written (so they are computed once), and
    the cache is dropped afterwards; the checkpoint survives executor loss
    and keeps the table's partitioning.
    """
    from pyspark import StorageLevel
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(configured)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
