"""Report tables and shortlist indexes over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.operators import cleaning, hierarchy, reports
from cragweave.operators.joins import bounded_broadcast
from cragweave.plans import catalog as cat
from cragweave.plans.catalog import CURRENT_SQL, scored_rows, shortlist, shortlist_rows
from cragweave.plans.text import keywords
from cragweave.sources.tables import current_destinations, read_table, vocabulary


def _grades(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_destinations(spark, base_dir, ["rateYDS", "rateHueco"])
    return cleaning.normalize_grades(cur)


def half_step_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric YDS grades in half-grade bins labelled 5.4, 5.4+ ... 5.13+."""
    return reports.snap_histogram(_grades(spark, base_dir), "rateFloatYDS", reports.HALF_STEP_BINS)


def whole_step_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric Hueco grades in whole-grade bins labelled V0 ... V15."""
    return reports.snap_histogram(_grades(spark, base_dir), "rateFloatHueco", reports.WHOLE_STEP_BINS)


def first_ascent_timeline(spark: SparkSession, base_dir: str, since: int = 1940) -> DataFrame:
    """Rows per year of first ascent from ``since`` on."""
    cur = cleaning.extract_years(current_destinations(spark, base_dir, ["fa"]))
    return (cur.filter(F.col("fa_year") >= since).groupBy("fa_year")
            .agg(F.countDistinct("href").alias("n")))


FIRST_ASCENT_TIMELINE_SQL = f"""
SELECT fa_year, count(DISTINCT href) AS n FROM (
  SELECT href, CAST(nullif(regexp_extract(fa, '[0-9]{{4}}', 0), '') AS INTEGER) AS fa_year FROM {CURRENT_SQL})
WHERE fa_year >= 1940 GROUP BY fa_year
"""


def trend_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares lines of stars against views, length and grade per style."""
    df = scored_rows(spark, base_dir, ["page_views"])
    df = cleaning.coerce_catalog_types(df, ["page_views"])
    return reports.trend_lines(df, reports.TREND_PRESETS)


def median_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of the pooled numeric YDS and Hueco grades."""
    g = _grades(spark, base_dir)
    pooled = g.select(F.explode(F.array("rateFloatYDS", "rateFloatHueco")).alias("v")).filter(
        F.col("v").isNotNull())
    return pooled.agg(F.median("v").alias("median"))


def grade_label_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean combined grade per grade label (YDS labels win over Hueco ones)."""
    return reports.label_means(scored_rows(spark, base_dir), ["rateHueco", "rateYDS"], "grade")


def _shortlist(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    return shortlist(shortlist_rows(spark, base_dir, extra))


def category_index_of(short: DataFrame) -> DataFrame:
    """Style index from shortlisted rows with ``single_climb_type`` and ``sort_pos``."""
    s = short.filter(F.col("single_climb_type").isNotNull())
    return reports.positions_within(s, "single_climb_type", [F.col("sort_pos")]).select(
        "single_climb_type", "pos", "href")


def category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each style's shortlisted ids in shortlist order."""
    return category_index_of(cleaning.primary_category(_shortlist(spark, base_dir)))


def state_index_of(short: DataFrame, states: DataFrame) -> DataFrame:
    """State index from shortlisted rows with ``state_name`` and ``sort_pos``;
    ``states`` holds ``abbreviation`` and ``name``.  Empty states get one
    null row; roots that match no state are left out."""
    # the state dimension is a fixed list of a few dozen rows
    st = bounded_broadcast(states.select("abbreviation", F.col("name").alias("state_name")))
    hits = short.select("href", "sort_pos", "state_name").join(st, "state_name")
    listed = reports.positions_within(hits, "abbreviation", [F.col("sort_pos")])
    empty = (st.join(hits.select("abbreviation").distinct(), "abbreviation", "left_anti")
             .select("abbreviation", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("href")))
    return listed.select("abbreviation", "pos", "href").unionByName(empty)


def state_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's shortlisted ids in shortlist order; empty states get one null row."""
    cur = current_destinations(spark, base_dir, ["name", "hierarchy"])
    names = hierarchy.root_ancestor(cur).select("href", "state_name")
    s = _shortlist(spark, base_dir).join(names, "href")
    return state_index_of(s, read_table(spark, base_dir, "states"))


def word_index_of(short: DataFrame, vocab: DataFrame) -> DataFrame:
    """Word index from shortlisted rows with ``sort_pos``, ``tokens`` and
    ``parent_tokens``; every vocabulary term gets a row."""
    empty_list = F.array().cast("array<string>")
    entries = short.select("href", "sort_pos", F.posexplode(F.concat(
        F.coalesce("tokens", empty_list), F.coalesce("parent_tokens", empty_list))).alias("_k", "term"))
    listed = reports.positions_within(entries, "term", [F.col("sort_pos"), F.col("_k")])
    terms = vocab.select("term").distinct()
    empty = (terms.join(listed.select("term").distinct(), "term", "left_anti")
             .select("term", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("href")))
    return listed.select("term", "pos", "href").unionByName(empty)


def word_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vocabulary term's shortlisted ids whose own or parent keywords hold it."""
    cur = current_destinations(spark, base_dir, ["name", "hierarchy"])
    parents = hierarchy.ancestor_attributes(cur, 2).select("href", "parent_href")
    kw = keywords(spark, base_dir).select("href", "tokens")
    s = (_shortlist(spark, base_dir).select("href", "sort_pos")
         .join(parents, "href", "left")
         .join(kw, "href", "left")
         .join(kw.select(F.col("href").alias("parent_href"), F.col("tokens").alias("parent_tokens")),
               "parent_href", "left"))
    return word_index_of(s, vocabulary(spark, base_dir))


# Histograms and the median in SQL, over the numeric grades.
HALF_STEP_HISTOGRAM_SQL = f"""
WITH g AS ({cat.NORMALIZE_GRADES_SQL}),
b AS (SELECT href, rateFloatYDS AS v,
             CAST(least(greatest(ceil((rateFloatYDS - 5.0) / 0.5 - 0.5), 0), 19) AS INTEGER) AS i
      FROM g WHERE rateFloatYDS IS NOT NULL)
SELECT '5.' || CAST(4 + i // 2 AS VARCHAR) || CASE WHEN i % 2 = 1 THEN '+' ELSE '' END AS label,
       count(DISTINCT href) AS n, avg(v) AS mean_grade
FROM b GROUP BY i
"""

WHOLE_STEP_HISTOGRAM_SQL = f"""
WITH g AS ({cat.NORMALIZE_GRADES_SQL}),
b AS (SELECT href, rateFloatHueco AS v,
             CAST(least(greatest(ceil((rateFloatHueco - 1.0) / 1.0 - 0.5), 0), 15) AS INTEGER) AS i
      FROM g WHERE rateFloatHueco IS NOT NULL)
SELECT 'V' || CAST(i AS VARCHAR) AS label, count(DISTINCT href) AS n, avg(v) AS mean_grade
FROM b GROUP BY i
"""

MEDIAN_GRADE_SQL = f"""
WITH g AS ({cat.NORMALIZE_GRADES_SQL})
SELECT median(v) AS median FROM (SELECT rateFloatYDS AS v FROM g UNION ALL SELECT rateFloatHueco FROM g)
WHERE v IS NOT NULL
"""


def area_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current area: the routes anywhere beneath it, with their mean
    numeric YDS grade, mean stars and total votes.

    Each route lists its ancestors in its path, so one explode gives every
    (ancestor, route) pair and one aggregation rolls them up; each task
    combines its own rows per ancestor before the shuffle, so a region
    holding a large share of all routes costs one row per task.
    """
    cur = current_destinations(spark, base_dir, ["hierarchy", "is_area", "is_route", "rateYDS",
                                                 "staraverage", "starvotes"])
    cur = cleaning.normalize_grades(cleaning.coerce_catalog_types(cur, ["staraverage", "starvotes"]),
                                    {"rateFloatYDS": "rateYDS"})
    routes = cur.filter(F.col("is_route"))
    pairs = (routes.select("href", "rateFloatYDS", "staraverage", "starvotes",
                           F.explode(F.array_distinct("hierarchy")).alias("area"))
             .filter(F.col("area") != F.col("href")))
    rolled = pairs.groupBy("area").agg(F.countDistinct("href").alias("n_routes"),
                                       F.avg("rateFloatYDS").alias("mean_yds"),
                                       F.avg("staraverage").alias("mean_stars"),
                                       F.sum("starvotes").alias("total_votes"))
    areas = cur.filter(F.col("is_area")).select(F.col("href").alias("area"))
    return (areas.join(rolled, "area", "left")
            .select(F.col("area").alias("href"), F.coalesce("n_routes", F.lit(0)).cast("bigint").alias("n_routes"),
                    "mean_yds", "mean_stars", "total_votes"))


AREA_ROLLUP_SQL = f"""
WITH c AS (SELECT href, hierarchy, is_area, is_route, {cat._grade_sql('rateYDS')} AS y,
                  {cat._decimal_sql('staraverage')} AS stars, {cat._decimal_sql('starvotes')} AS votes
           FROM {CURRENT_SQL}),
p AS (SELECT DISTINCT c.href, u.area, c.y, c.stars, c.votes
      FROM c, unnest(c.hierarchy) AS u(area) WHERE c.is_route AND u.area <> c.href),
r AS (SELECT area, count(DISTINCT href) AS n_routes, avg(y) AS mean_yds, avg(stars) AS mean_stars,
             sum(votes) AS total_votes FROM p GROUP BY area)
SELECT c.href, CAST(coalesce(r.n_routes, 0) AS BIGINT) AS n_routes, r.mean_yds, r.mean_stars, r.total_votes
FROM c LEFT JOIN r ON r.area = c.href WHERE c.is_area
"""


GRADE_LABEL_MAP_SQL = f"""
WITH u AS ({cat.UNIFY_GRADE_SCALES_SQL}),
l AS (SELECT c.rateHueco, c.rateYDS, u.grade FROM {CURRENT_SQL} c JOIN u USING (href)),
m AS (SELECT 0 AS sys, rateHueco AS label, avg(grade) AS mean_grade FROM l WHERE rateHueco IS NOT NULL GROUP BY rateHueco
      UNION ALL
      SELECT 1, rateYDS, avg(grade) FROM l WHERE rateYDS IS NOT NULL GROUP BY rateYDS)
SELECT label, arg_max(mean_grade, sys) AS mean_grade FROM m GROUP BY label
"""

CATEGORY_INDEX_SQL = f"""
WITH s AS ({cat.VOTE_SHORTLIST_SQL}), t AS ({cat.PRIMARY_CATEGORY_SQL})
SELECT t.single_climb_type,
       CAST(row_number() OVER (PARTITION BY t.single_climb_type ORDER BY s.sort_pos) - 1 AS INTEGER) AS pos, s.href
FROM s JOIN t USING (href) WHERE t.single_climb_type IS NOT NULL
"""

STATE_INDEX_SQL = f"""
WITH s AS ({cat.VOTE_SHORTLIST_SQL}), r AS ({cat.ROOT_ANCESTOR_SQL}),
hits AS (SELECT st.abbreviation, s.href, s.sort_pos FROM s JOIN r USING (href) JOIN states st ON st.name = r.state_name)
SELECT abbreviation, CAST(row_number() OVER (PARTITION BY abbreviation ORDER BY sort_pos) - 1 AS INTEGER) AS pos, href
FROM hits
UNION ALL
SELECT abbreviation, NULL, NULL FROM states WHERE abbreviation NOT IN (SELECT abbreviation FROM hits)
"""

TREND_BY_CATEGORY_SQL = f"""
WITH u AS ({cat.UNIFY_GRADE_SCALES_SQL}), t AS ({cat.PRIMARY_CATEGORY_SQL}),
c AS (SELECT d.href, {cat._decimal_sql('d.page_views')} AS page_views, {cat._decimal_sql('d.staraverage')} AS y,
             {cat._decimal_sql('d.starvotes')} AS votes, x.feet, u.grade, t.max_type
      FROM {CURRENT_SQL} d JOIN u USING (href) JOIN t USING (href) JOIN ({cat.EXPAND_TYPE_DESCRIPTORS_SQL}) x USING (href)),
k AS (SELECT * FROM c WHERE votes > 3 AND max_type IS NOT NULL AND y IS NOT NULL),
pts AS (SELECT 'stars_by_log_views' AS preset, max_type, log10(page_views) AS x, y FROM k WHERE page_views > 0
        UNION ALL SELECT 'stars_by_log_feet', max_type, log10(feet), y FROM k WHERE feet > 5 AND feet < 2000
        UNION ALL SELECT 'stars_by_grade', max_type, grade, y FROM k WHERE grade IS NOT NULL)
SELECT preset, max_type, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS n
FROM pts GROUP BY preset, max_type
"""
