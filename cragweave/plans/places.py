"""Jobs on where and when records were seen: the merged catalog and neighbouring areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cragweave.operators.nearest import nearest_places
from cragweave.operators.trees import flatten_documents
from cragweave.plans.catalog import CURRENT_SQL
from cragweave.plans.pages import destinations_from_pages, parsed_latest
from cragweave.plans.trees import saved_documents
from cragweave.session import output_dir
from cragweave.sources.sinks import write_table
from cragweave.sources.tables import current_destinations, read_table

RECORD_COLUMNS = ["name", "is_area", "is_route", "hierarchy", "children_href", "description", "type", "rateYDS", "starvotes"]
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
COORDINATES = rf"^\s*({NUMBER})\s*,\s*({NUMBER})\s*$"


def refresh_catalog(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The latest record of every area and route among saved records, subtree
    files and crawled pages, written as a table; broken files are quarantined.

    Records seen at the same time rank in the order stored, crawled, from a
    file, then by file name.
    """
    target = path or output_dir(spark, "refreshed_catalog", base_dir)
    files = saved_documents(spark, base_dir)
    nodes, rejected = flatten_documents(files)
    write_table(rejected, target + "_quarantine")
    sources = [("destinations", "scraped_at", read_table(spark, base_dir, "destinations")),
               ("crawl_pages", "fetched_at", destinations_from_pages(parsed_latest(spark, base_dir))),
               ("tree_files", "saved_at", nodes.join(files.select("file_name", "saved_at"), "file_name"))]
    records = None
    for place, (source, time, rows) in enumerate(sources):
        file_name = F.col("file_name") if source == "tree_files" else F.lit("")
        part = rows.filter("href is not null").select(
            "href", F.lit(source).alias("source"), F.col(time).alias("seen_at"), *RECORD_COLUMNS,
            F.lit(place).alias("_place"), file_name.alias("_file"))
        records = part if records is None else records.unionByName(part)
    latest = Window.partitionBy("href").orderBy(F.col("seen_at").desc(), "_place", "_file")
    merged = records.withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1").drop("_rn", "_place", "_file")
    return spark.read.parquet(write_table(merged, target))


def nearby_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other areas of every area with coordinates of its own."""
    number = lambda i: F.regexp_extract("gps_coord", COORDINATES, i).try_cast("double")
    areas = (current_destinations(spark, base_dir, ["name", "is_area", "gps_coord"]).filter("is_area")
             .select(F.col("href").alias("id"), "name", number(1).alias("lat"), number(2).alias("lon"))
             .filter("lat between -90 and 90 and lon between -180 and 180"))
    return nearest_places(areas).select(F.col("id").alias("href"), "rank", F.col("near_id").alias("near_href"),
                                        "near_name", "km")


NEARBY_AREAS_SQL = f"""
WITH a AS (SELECT href, name, regexp_extract(gps_coord, '{COORDINATES}', ['lat', 'lon']) AS c
           FROM {CURRENT_SQL} WHERE is_area AND regexp_matches(gps_coord, '{COORDINATES}')),
p AS (SELECT href, name, CAST(c.lat AS DOUBLE) AS lat, CAST(c.lon AS DOUBLE) AS lon FROM a
      WHERE CAST(c.lat AS DOUBLE) BETWEEN -90 AND 90 AND CAST(c.lon AS DOUBLE) BETWEEN -180 AND 180),
d AS (SELECT p.href, q.href AS near_href, q.name AS near_name, round(2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(q.lat - p.lat) / 2), 2)
        + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin(radians(q.lon - p.lon) / 2), 2)))), 6) AS km
      FROM p JOIN p q ON p.href <> q.href)
SELECT href, CAST(row_number() OVER (PARTITION BY href ORDER BY km, near_href) AS INTEGER) AS rank, near_href, near_name, km
FROM d QUALIFY rank <= 10
"""
