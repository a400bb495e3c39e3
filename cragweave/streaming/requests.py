"""The most requested areas and routes of each month, from a stream of lookup requests.

A micro-batch appends its requests as a small table (id, href, month).  The
report counts distinct request ids over all batches, so a batch that runs
again after a stop counts once, and a late request lands in its own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cragweave.operators.extract import strip
from cragweave.session import output_dir
from cragweave.sources.sinks import table_exists
from cragweave.sources.tables import current_destinations
from cragweave.streaming.source import stored_rows

REQUESTS = "request_id long, href string, month date"


def add_requests(batch: DataFrame, target: str) -> None:
    """Add one batch of requests to those at ``target``; months are UTC whatever the session's time zone."""
    utc = F.to_utc_timestamp("requested_at", F.current_timezone())
    (batch.select(F.col("request_id").cast("long"), strip(F.col("href")).alias("href"), F.trunc(F.to_date(utc), "month").alias("month"))
     .distinct().write.mode("append").parquet(target))


def most_requested(requests: DataFrame, names: DataFrame, top: int = 10) -> DataFrame:
    """``(month, rank, href, name, n)``: per month the ``top`` ids of ``names (href, name)`` by requests, ties by id."""
    counts = requests.dropDuplicates(["request_id"]).groupBy("month", "href").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("month").orderBy(F.col("n").desc(), "href")
    return (counts.join(names, "href").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("month", "rank", "href", "name", "n"))


def count_requests(spark: SparkSession, source_path: str, target: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream what is new at ``source_path`` to ``target``; returns all requests so far."""
    query = (stored_rows(spark, source_path, files_per_trigger).writeStream
             .option("checkpointLocation", f"{target}/checkpoint")
             .foreachBatch(lambda batch, _: add_requests(batch, f"{target}/requests")).trigger(availableNow=True).start())
    query.awaitTermination()
    if not table_exists(spark, f"{target}/requests"):
        return spark.createDataFrame([], REQUESTS)
    return spark.read.schema(REQUESTS).parquet(f"{target}/requests")


def trending_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most requested areas and routes of each month."""
    requests = count_requests(spark, f"{base_dir.rstrip('/')}/lookup_requests.parquet",
                              output_dir(spark, "lookup_counts", base_dir))
    return most_requested(requests, current_destinations(spark, base_dir, ["name"]).select("href", "name"))


TRENDING_DESTINATIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, trim(href, ' \t\n\r') AS href, CAST(date_trunc('month', requested_at) AS DATE) AS month
           FROM lookup_requests),
d AS (SELECT href, arg_max(name, scraped_at) AS name FROM destinations GROUP BY href),
c AS (SELECT month, href, name, count(*) AS n FROM r JOIN d USING (href) GROUP BY ALL)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY n DESC, href) AS INTEGER) AS rank, href, name, n
FROM c QUALIFY rank <= 10
"""
