"""A keyed store of the latest good page per href, fed by a stream of fetches.

Every micro-batch appends two small tables: the fetches it saw, without
their html, and the latest good page it has of each href.  Reading the store
takes the latest page over all batches and counts distinct fetches.  A batch
that runs again after a stop adds rows equal to those already there, which
change neither.  So the work of a batch follows its own size, the stream
keeps no html in its state, and late fetches land by their own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.operators.extract import latest_good
from cragweave.session import output_dir
from cragweave.sources.tables import latest_per_key
from cragweave.streaming.source import stored_rows


def upsert_pages(fetches: DataFrame, target: str) -> None:
    """Add one batch of fetches to the store at ``target``."""
    fetches.select("href", "fetched_at", "status").distinct().write.mode("append").parquet(f"{target}/fetches")
    latest_good(fetches).select("href", "fetched_at", "html").write.mode("append").parquet(f"{target}/pages")


def read_page_store(spark: SparkSession, target: str) -> DataFrame:
    """``(href, fetched_at, html, n_fetches, last_status)`` per href with a good fetch."""
    fetches = (spark.read.parquet(f"{target}/fetches").dropDuplicates(["href", "fetched_at"])
               .groupBy("href").agg(F.count(F.lit(1)).alias("n_fetches"),
                                    F.max_by("status", "fetched_at").cast("int").alias("last_status")))
    pages = latest_per_key(spark.read.parquet(f"{target}/pages"), "href", "fetched_at")
    return pages.join(fetches, "href").select("href", "fetched_at", "html", "n_fetches", "last_status")


def run_page_store(spark: SparkSession, source_path: str, target: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream what is new at ``source_path`` into the store at ``target``, then
    return the store.  Its checkpoint lies beside the tables, so that any later
    run goes on where this one ended."""
    fetches = stored_rows(spark, source_path, files_per_trigger)
    query = (fetches.writeStream.option("checkpointLocation", f"{target}/checkpoint")
             .foreachBatch(lambda batch, _: upsert_pages(batch, target)).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_page_store(spark, target)


def stream_page_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page store after streaming every stored fetch."""
    return run_page_store(spark, f"{base_dir.rstrip('/')}/crawl_pages.parquet", output_dir(spark, "page_store", base_dir))
