"""Jobs behind the pages a climber reads: area guides, map tiles, similar areas and links between descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cragweave.functions.text import tokens
from cragweave.operators import cleaning, hierarchy
from cragweave.operators.similar import most_similar
from cragweave.plans.catalog import (COERCE_CATALOG_TYPES_SQL, CURRENT_SQL, NORMALIZE_GRADES_SQL, PRIMARY_CATEGORY_SQL,
                                     SPLIT_COORDINATES_SQL, VOTE_SHORTLIST_SQL)
from cragweave.session import output_dir
from cragweave.sources.sinks import write_table
from cragweave.sources.tables import current_destinations, materialize

DEEPEST_ZOOM = 14
MAX_LATITUDE = 85.05
MIN_VOTES = 3


def map_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zoom and map tile the number of routes and the most voted one.

    Routes are counted on the tiles of the deepest zoom; the wider tiles sum
    those, so a place with very many routes is reduced to one row first.
    """
    rows = current_destinations(spark, base_dir, ["name", "is_route", "hierarchy", "gps_coord", "starvotes"])
    rows = hierarchy.inherit_nearest_value(materialize(rows), "gps_coord", "gps_coord_inferred").filter("is_route")
    rows = cleaning.coerce_catalog_types(cleaning.split_coordinates(rows), ["starvotes"])
    rows = rows.filter(F.col("latitude").between(-MAX_LATITUDE, MAX_LATITUDE) & (F.col("longitude") >= -180)
                       & (F.col("longitude") < 180))
    across, a = 2.0 ** DEEPEST_ZOOM, F.radians("latitude")
    label = F.struct(F.coalesce(-F.col("starvotes"), F.lit(float("inf"))).alias("order"), "href", "name")
    deepest = (rows.select(F.floor(across * (F.col("longitude") + 180) / 360).cast("int").alias("x"),
                           F.floor(across * (1 - F.log(F.tan(a) + 1 / F.cos(a)) / F.pi()) / 2).cast("int").alias("y"),
                           label.alias("label"))
               .groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("label")))
    up = F.lit(DEEPEST_ZOOM) - F.col("zoom")
    wider = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST_ZOOM))))
    return (wider.select("zoom", F.call_function("shiftright", F.col("x"), up).alias("x"),
                         F.call_function("shiftright", F.col("y"), up).alias("y"), "n", "label")
            .groupBy("zoom", "x", "y").agg(F.sum("n").alias("n"), F.min("label").alias("label"))
            .select("zoom", "x", "y", "n", "label.href", "label.name"))


MAP_TILES_SQL = f"""
WITH r AS (SELECT href, name, starvotes, latitude AS lat, longitude AS lon
           FROM (SELECT href, name FROM {CURRENT_SQL} WHERE is_route) JOIN ({SPLIT_COORDINATES_SQL}) USING (href)
           JOIN ({COERCE_CATALOG_TYPES_SQL}) USING (href)
           WHERE latitude BETWEEN -85.05 AND 85.05 AND longitude >= -180 AND longitude < 180),
t AS (SELECT CAST(z AS INTEGER) AS zoom, CAST(floor(pow(2, z) * (lon + 180) / 360) AS INTEGER) AS x,
             CAST(floor(pow(2, z) * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2) AS INTEGER) AS y,
             href, name, starvotes FROM r, range(15) AS zooms(z))
SELECT zoom, x, y, count(*) AS n, first(href ORDER BY starvotes DESC NULLS LAST, href) AS href,
       first(name ORDER BY starvotes DESC NULLS LAST, href) AS name
FROM t GROUP BY zoom, x, y
"""


def similar_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every area right below a region, the ten most alike in the styles and grades of their routes."""
    rows = materialize(cleaning.normalize_grades(cleaning.primary_category(cleaning.expand_type_descriptors(
        current_destinations(spark, base_dir, ["name", "is_area", "is_route", "hierarchy", "type", "rateYDS", "rateHueco"])))))
    areas = rows.filter(F.col("is_area") & (F.size("hierarchy") == 2)).select("href", "name")
    step = F.coalesce(F.floor("rateFloatYDS"), F.floor("rateFloatHueco"))
    kind = F.xxhash64("single_climb_type", F.col("rateFloatYDS").isNull(), step)
    counts = (rows.filter(F.col("is_route") & F.col("single_climb_type").isNotNull() & step.isNotNull())
              .groupBy(F.try_element_at("hierarchy", F.lit(2)).alias("id"), kind.alias("kind")).agg(F.count(F.lit(1)).alias("n"))
              .join(areas.select(F.col("href").alias("id")), "id", "left_semi"))
    return (most_similar(counts).join(areas, F.col("similar_id") == F.col("href"))
            .select(F.col("id").alias("href"), "rank", F.col("similar_id").alias("similar_href"),
                    F.col("name").alias("similar_name"), "similarity"))


SIMILAR_AREAS_SQL = f"""
WITH cur AS {CURRENT_SQL}, a AS (SELECT href, name FROM cur WHERE is_area AND len(hierarchy) = 2),
r AS (SELECT cur.hierarchy[2] AS area, single_climb_type AS style, rateFloatYDS IS NULL AS hueco,
             floor(coalesce(rateFloatYDS, rateFloatHueco)) AS step
      FROM cur JOIN ({PRIMARY_CATEGORY_SQL}) USING (href) JOIN ({NORMALIZE_GRADES_SQL}) USING (href) WHERE is_route),
c AS (SELECT area, style, hueco, step, count(*) AS n FROM r
      WHERE style IS NOT NULL AND step IS NOT NULL AND area IN (SELECT href FROM a) GROUP BY ALL),
l AS (SELECT area, sqrt(sum(n * n)) AS size FROM c GROUP BY area),
p AS (SELECT c.area AS href, d.area AS similar_href, sum(c.n * d.n) AS dot
      FROM c JOIN c d USING (style, hueco, step) WHERE c.area <> d.area GROUP BY ALL),
s AS (SELECT p.href, similar_href, dot / (x.size * y.size) AS similarity
      FROM p JOIN l x ON x.area = p.href JOIN l y ON y.area = similar_href)
SELECT s.href, CAST(row_number() OVER (PARTITION BY s.href ORDER BY round(similarity, 9) DESC, similar_href) AS INTEGER) AS rank,
       similar_href, a.name AS similar_name, similarity
FROM s JOIN a ON a.href = similar_href QUALIFY rank <= 10
"""


def link_mentioned_climbs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The routes of the same area that a description names, and how often.

    Names and descriptions meet on the area and two neighbouring words; only
    those pairs are compared in full.
    """
    rows = current_destinations(spark, base_dir, ["name", "is_area", "is_route", "hierarchy", "description"])
    rows = materialize(rows.select(
        "href", "name", "is_route", "hierarchy", tokens("name").alias("title"), tokens("description").alias("words"),
        F.when(F.col("is_area"), F.col("href")).otherwise(F.try_element_at("hierarchy", F.lit(-2))).alias("area")))
    pairs = F.array_distinct(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.slice("words", i, 2)))
    places = (rows.filter((F.size("words") > 1) & F.col("area").isNotNull())
              .select("href", "area", F.explode(pairs).alias("pair")))
    titles = (rows.filter(F.col("is_route") & (F.size("title") > 1))
              .select(F.col("href").alias("mentioned_href"), F.col("name").alias("mentioned_name"), "title",
                      F.slice("title", 1, 2).alias("pair"), F.explode(F.array_distinct("hierarchy")).alias("area")))
    met = places.join(titles, ["area", "pair"]).filter("href <> mentioned_href")
    begins = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: F.slice("words", i, F.size("title")) == F.col("title"))
    return (met.join(rows.select("href", "words"), "href").withColumn("n", F.size(begins).cast("long")).filter("n > 0")
            .select("href", "mentioned_href", "mentioned_name", "n"))


_WORDS = "regexp_extract_all(strip_accents(lower({})), '[\\p{{L}}\\p{{N}}_]{{2,}}')"

LINK_MENTIONED_CLIMBS_SQL = f"""
WITH c AS (SELECT href, name, is_route, hierarchy, {_WORDS.format('name')} AS title, {_WORDS.format('description')} AS words,
                  CASE WHEN is_area THEN href WHEN len(hierarchy) >= 2 THEN hierarchy[len(hierarchy) - 1] END AS area FROM {CURRENT_SQL})
SELECT d.href, r.href AS mentioned_href, r.name AS mentioned_name,
       len(list_filter(range(1, len(d.words) + 1), lambda i: d.words[i:i + len(r.title) - 1] = r.title)) AS n
FROM c d JOIN c r ON r.is_route AND len(r.title) >= 2 AND r.href <> d.href AND list_contains(r.hierarchy, d.area)
WHERE n > 0
"""


def build_area_guides(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """A guide for every area, written as a table: trail, sub-areas, styles and best-known routes beneath it."""
    labels = ["name", "rateYDS", "rateHueco"]
    rows = current_destinations(spark, base_dir, [*labels, "is_area", "is_route", "hierarchy", "children_href", "type",
                                                  "starvotes", "staraverage"])
    rows = materialize(cleaning.primary_category(cleaning.expand_type_descriptors(
        cleaning.coerce_catalog_types(rows, ["starvotes", "staraverage"]))))
    areas = rows.filter("is_area").select("href", "name", "hierarchy", "children_href")

    trail = areas.select("href", F.lit(True).alias("up"), F.posexplode(F.slice("hierarchy", 1, F.greatest(
        F.size("hierarchy") - 1, F.lit(0)))).alias("place", "other"))
    below = areas.select("href", F.lit(False).alias("up"), F.posexplode(F.array_distinct("children_href")).alias("place", "other"))
    named = rows.select(F.col("href").alias("other"), F.col("name").alias("label"), F.col("is_area").alias("wide"))
    entry = F.struct("place", "other", "label")
    lists = (trail.unionByName(below).join(named, "other").filter("up or wide").groupBy("href")
             .agg(F.sort_array(F.collect_list(F.when(F.col("up"), entry))).alias("trail"),
                  F.sort_array(F.collect_list(F.when(~F.col("up"), entry))).alias("areas")))

    climbs = (rows.filter("is_route").withColumn("area", F.explode(F.array_distinct("hierarchy"))).filter("area <> href")
              .join(areas.select(F.col("href").alias("area")), "area", "left_semi"))
    style = F.when(F.col("single_climb_type").isNotNull(), F.struct((-F.col("n")).alias("n"), "single_climb_type"))
    styles = (climbs.groupBy("area", "single_climb_type").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("area").agg(F.sum("n").alias("n_routes"), F.sort_array(F.collect_list(style)).alias("styles")))
    order = Window.partitionBy("area").orderBy(F.desc_nulls_last("starvotes"), F.desc_nulls_last("staraverage"),
                                               F.desc_nulls_last("feet"), "href")
    best = (climbs.filter(F.col("starvotes") >= MIN_VOTES).select("area", "href", *labels, F.row_number().over(order).alias("place"))
            .filter("place <= 10").groupBy("area").agg(F.sort_array(F.collect_list(F.struct("place", "href", *labels))).alias("best")))

    listed = lambda c, f, t: F.coalesce(F.transform(c, f), F.array()).cast(f"array<{t}>").alias(c)
    guides = (areas.select("href", "name").join(lists, "href", "left")
              .join(styles.withColumnRenamed("area", "href"), "href", "left").join(best.withColumnRenamed("area", "href"), "href", "left")
              .select("href", "name", listed("trail", lambda x: x["label"], "string"),
                      listed("areas", lambda x: F.struct(x["other"].alias("href"), x["label"].alias("name")),
                             "struct<href:string,name:string>"),
                      F.coalesce("n_routes", F.lit(0)).alias("n_routes"),
                      listed("styles", lambda x: F.struct(x["single_climb_type"].alias("style"), (-x["n"]).alias("n")),
                             "struct<style:string,n:bigint>"),
                      listed("best", lambda x: F.struct(x["href"].alias("href"), *[x[c].alias(c) for c in labels]),
                             "struct<href:string,name:string,rateYDS:string,rateHueco:string>")))
    return spark.read.parquet(write_table(guides, path or output_dir(spark, "area_guides", base_dir)))


BUILD_AREA_GUIDES_SQL = f"""
WITH cur AS {CURRENT_SQL}, a AS (SELECT * FROM cur WHERE is_area),
up AS (SELECT t.href, list(c.name ORDER BY t.i) AS trail
       FROM (SELECT href, unnest(hierarchy[:-2]) AS other, generate_subscripts(hierarchy[:-2], 1) AS i FROM a) t
       JOIN cur c ON c.href = t.other GROUP BY t.href),
kids AS (SELECT href, other, min(i) AS i FROM (SELECT href, unnest(children_href) AS other,
                generate_subscripts(children_href, 1) AS i FROM a) GROUP BY href, other),
down AS (SELECT k.href, list({{'href': c.href, 'name': c.name}} ORDER BY k.i) AS areas
         FROM kids k JOIN a c ON c.href = k.other GROUP BY k.href),
r AS (SELECT a.href AS area, c.href, c.name, c.rateYDS, c.rateHueco FROM a JOIN cur c
      ON c.is_route AND c.href <> a.href AND list_contains(c.hierarchy, a.href)),
n AS (SELECT area, count(*) AS n_routes FROM r GROUP BY area),
s AS (SELECT area, list({{'style': style, 'n': n}} ORDER BY n DESC, style) AS styles
      FROM (SELECT area, single_climb_type AS style, count(*) AS n FROM r JOIN ({PRIMARY_CATEGORY_SQL}) USING (href)
            WHERE single_climb_type IS NOT NULL GROUP BY ALL) GROUP BY area),
b AS (SELECT area, list({{'href': href, 'name': name, 'rateYDS': rateYDS, 'rateHueco': rateHueco}} ORDER BY sort_pos) AS best
      FROM (SELECT r.*, sort_pos FROM r JOIN ({VOTE_SHORTLIST_SQL}) USING (href)
            QUALIFY row_number() OVER (PARTITION BY area ORDER BY sort_pos) <= 10) GROUP BY area)
SELECT a.href, a.name, coalesce(trail, []) AS trail, coalesce(areas, []) AS areas, coalesce(n_routes, 0) AS n_routes,
       coalesce(styles, []) AS styles, coalesce(best, []) AS best
FROM a LEFT JOIN up USING (href) LEFT JOIN down USING (href) LEFT JOIN n ON n.area = a.href
LEFT JOIN s ON s.area = a.href LEFT JOIN b ON b.area = a.href
"""
