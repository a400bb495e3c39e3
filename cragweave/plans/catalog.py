"""Jobs that clean the extracted destination records into the catalog.

Each job takes ``(spark, base_dir)``: the folder holding the stored tables.
Every job starts from the current records (latest ``scraped_at`` per
``href``) and adds only the columns it returns, so the optimizer reads just
those columns from Parquet.  The ``*_SQL`` constants state the same results
in plain SQL over tables registered under their own names; the tests compare
each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cragweave.functions.parsing import parse_decimal
from cragweave.operators import cleaning, hierarchy
from cragweave.operators.ranking import global_position
from cragweave.operators.scaling import approx_ecdf_scale, ecdf_scale
from cragweave.session import output_dir
from cragweave.sources.sinks import write_table
from cragweave.sources.tables import current_destinations, materialize, read_table

# Current records in SQL: the latest scrape of each href.
CURRENT_SQL = ("(SELECT * FROM destinations QUALIFY row_number() OVER "
               "(PARTITION BY href ORDER BY scraped_at DESC) = 1)")

# Columns of the raw records that the clean catalog needs.
CATALOG_INPUT_COLUMNS = [
    "href", "name", "is_area", "is_route", "hierarchy", "children_href", "gps_coord",
    "page_views", "elevation", "staraverage", "starvotes", "starbest", "type",
    "rateYDS", "rateHueco",
]


def catalog(spark: SparkSession, base_dir: str, extra_columns: list[str] | None = None) -> DataFrame:
    """The clean catalog over current rows, as a lazy plan (all columns kept)."""
    cols = CATALOG_INPUT_COLUMNS + [c for c in (extra_columns or []) if c not in CATALOG_INPUT_COLUMNS]
    # the current rows feed the inheritance, scaling and root lookups: read and
    # deduplicate them once
    return cleaning.clean_catalog(materialize(current_destinations(spark, base_dir, cols)))


def scored_rows(spark: SparkSession, base_dir: str, extra_columns: list[str] | None = None,
                scales: dict[str, str] | None = None) -> DataFrame:
    """Current rows with casts, type columns, numeric grades, the combined
    ``grade`` and the requested percentile columns, but without the ancestor
    joins.  The recommender, search and report jobs start here."""
    scales = dict(scales or {})
    scales.setdefault("ratePCTYDS", "rateFloatYDS")
    scales.setdefault("ratePCTHueco", "rateFloatHueco")
    cols = ["type", "staraverage", "starvotes", "rateYDS", "rateHueco"] + list(extra_columns or [])
    df = current_destinations(spark, base_dir, cols)
    df = cleaning.coerce_catalog_types(df, ["staraverage", "starvotes"])
    df = cleaning.primary_category(cleaning.expand_type_descriptors(df))
    df = cleaning.normalize_grades(df)
    df = ecdf_scale(df, scales)
    return cleaning.unify_grade_scales(df)


def destination_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every crawled version of each record: its time span, the columns that
    changed since the version before, and the votes gained."""
    rows = read_table(spark, base_dir, "destinations").dropDuplicates(["href", "scraped_at"])
    order = Window.partitionBy("href").orderBy("scraped_at")
    names = sorted(c for c in rows.columns if c != "scraped_at")
    spans = rows.select("href", F.col("scraped_at").alias("valid_from"), F.lead("scraped_at").over(order).alias("valid_to"),
                        F.struct(*names).alias("now"), F.lag(F.struct(*names)).over(order).alias("then"))
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"then.{c}")), F.lit(c)) for c in names]
    changed = F.when(F.col("then").isNotNull(), F.array_compact(F.array(*differs)))
    return spans.select("href", "valid_from", "valid_to",
                        F.coalesce(changed, F.array().cast("array<string>")).alias("changed"),
                        (parse_decimal("now.starvotes") - parse_decimal("then.starvotes")).alias("votes_gained"))


def build_clean_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicate records, add every cleaned column and publish the catalog.

    The catalog is written partitioned by ``state_name`` (one folder per
    top-level region, so region filters prune files) and the written table
    is returned.
    """
    path = output_dir(spark, "clean_catalog", base_dir)
    rows = catalog(spark, base_dir).select(*cleaning.CLEAN_CATALOG_COLUMNS)
    # few files per region, with large regions split among tasks
    version = write_table(rows.hint("rebalance", F.col("state_name")), path, ["state_name"])
    return spark.read.parquet(version).select(*cleaning.CLEAN_CATALOG_COLUMNS)


def ancestor_attributes(spark: SparkSession, base_dir: str, depth: int = 2) -> DataFrame:
    """Id and name of the ancestor ``depth`` places from the end of each path."""
    cur = current_destinations(spark, base_dir, ["name", "hierarchy"])
    return hierarchy.ancestor_attributes(cur, depth).select("href", "parent_href", "parent_name")


ANCESTOR_ATTRIBUTES_SQL = f"""
WITH cur AS {CURRENT_SQL}
SELECT c.href,
       CASE WHEN len(c.hierarchy) >= 2 THEN c.hierarchy[len(c.hierarchy) - 1] END AS parent_href,
       p.name AS parent_name
FROM cur c LEFT JOIN cur p
  ON p.href = CASE WHEN len(c.hierarchy) >= 2 THEN c.hierarchy[len(c.hierarchy) - 1] END
"""


def root_ancestor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level region id and name of each row."""
    cur = current_destinations(spark, base_dir, ["name", "hierarchy"])
    return hierarchy.root_ancestor(cur).select("href", "state_href", "state_name")


ROOT_ANCESTOR_SQL = f"""
WITH cur AS {CURRENT_SQL}
SELECT c.href, c.hierarchy[1] AS state_href, p.name AS state_name
FROM cur c LEFT JOIN cur p ON p.href = c.hierarchy[1]
"""


def inherit_nearest_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest present coordinate from each row up to its top-level ancestor."""
    cur = current_destinations(spark, base_dir, ["hierarchy", "gps_coord"])
    return (hierarchy.inherit_nearest_value(cur, "gps_coord", "gps_coord_inferred")
            .select("href", "gps_coord_inferred"))


INHERIT_NEAREST_VALUE_SQL = f"""
WITH cur AS {CURRENT_SQL},
steps AS (
  SELECT c.href, u.pos, u.anc
  FROM cur c, unnest(c.hierarchy) WITH ORDINALITY AS u(anc, pos)
),
found AS (
  SELECT s.href, arg_max(a.gps_coord, s.pos) AS v
  FROM steps s JOIN cur a ON a.href = s.anc AND a.gps_coord IS NOT NULL
  GROUP BY s.href
)
SELECT c.href, f.v AS gps_coord_inferred FROM cur c LEFT JOIN found f USING (href)
"""


def tree_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth in the tree and number of listed child links."""
    cur = current_destinations(spark, base_dir, ["hierarchy", "children_href"])
    return hierarchy.tree_shape(cur).select("href", "tree_depth", "num_children")


TREE_SHAPE_SQL = f"""
SELECT href, CAST(len(hierarchy) AS INTEGER) AS tree_depth,
       CAST(coalesce(len(children_href), 0) AS INTEGER) AS num_children
FROM {CURRENT_SQL}
"""


def expand_type_descriptors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Style flags, pitches, feet and commitment read from the type text."""
    cur = current_destinations(spark, base_dir, ["type"])
    return cleaning.expand_type_descriptors(cur).select(
        "href", *cleaning.FLAG_COLUMNS, "pitches", "feet", "commitment")


def coerce_catalog_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric text fields as doubles; unreadable text as null."""
    cur = current_destinations(spark, base_dir, cleaning.NUMERIC_TEXT_COLUMNS)
    return cleaning.coerce_catalog_types(cur).select(
        "href", "page_views", "elevation", "staraverage", "starbest", "starvotes")


def _decimal_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
            f"THEN CAST(trim({c}, ' \t\n\r') AS DOUBLE) END")


COERCE_CATALOG_TYPES_SQL = f"""
SELECT href, {_decimal_sql('page_views')} AS page_views, {_decimal_sql('elevation')} AS elevation,
       {_decimal_sql('staraverage')} AS staraverage, {_decimal_sql('starbest')} AS starbest,
       {_decimal_sql('starvotes')} AS starvotes
FROM {CURRENT_SQL}
"""


def split_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latitude and longitude of each row's inherited coordinate."""
    cur = current_destinations(spark, base_dir, ["hierarchy", "gps_coord"])
    inh = hierarchy.inherit_nearest_value(cur, "gps_coord", "gps_coord_inferred")
    return cleaning.split_coordinates(inh).select("href", "latitude", "longitude")


def primary_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """One style per row in catalog priority, and one in report order."""
    cur = current_destinations(spark, base_dir, ["type"])
    return (cleaning.primary_category(cleaning.expand_type_descriptors(cur))
            .select("href", "single_climb_type", "max_type"))


def normalize_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric difficulty of the YDS and Hueco labels."""
    cur = current_destinations(spark, base_dir, ["rateYDS", "rateHueco"])
    return cleaning.normalize_grades(cur).select("href", "rateFloatYDS", "rateFloatHueco")


def extract_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year of the first ascent, read from free text."""
    cur = current_destinations(spark, base_dir, ["fa"])
    return cleaning.extract_years(cur).select("href", "fa_year")


EXTRACT_YEARS_SQL = f"""
SELECT href, CAST(nullif(regexp_extract(fa, '[0-9]{{4}}', 0), '') AS INTEGER) AS fa_year
FROM {CURRENT_SQL}
"""


def _scale_inputs(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    cur = current_destinations(spark, base_dir, ["type", "staraverage", "starvotes",
                                                 "rateYDS", "rateHueco"] + list(extra or []))
    df = cleaning.coerce_catalog_types(cur, ["staraverage", "starvotes"])
    return cleaning.normalize_grades(cleaning.expand_type_descriptors(df))


def ecdf_scale_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact percentile of feet, pitches, votes, stars and both numeric grades."""
    return ecdf_scale(_scale_inputs(spark, base_dir), cleaning.CATALOG_SCALES).select(
        "href", *cleaning.CATALOG_SCALES.keys())


def approx_ecdf_scale_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based percentile of votes and page views (error at most 0.001)."""
    cur = current_destinations(spark, base_dir, ["starvotes", "page_views"])
    df = cleaning.coerce_catalog_types(cur, ["starvotes", "page_views"])
    return approx_ecdf_scale(df, {"scaledStarvotes": "starvotes",
                                  "scaledPageViews": "page_views"}).select(
        "href", "scaledStarvotes", "scaledPageViews")


def unify_grade_scales(spark: SparkSession, base_dir: str) -> DataFrame:
    """``grade`` (null-skipping maximum of the YDS and Hueco percentiles) and
    ``grade_mean`` (null-skipping mean of the Hueco and numeric ZA percentiles)."""
    df = _scale_inputs(spark, base_dir, ["rateZA"]).withColumn("rateFloatZA", parse_decimal("rateZA"))
    scales = {"ratePCTYDS": "rateFloatYDS", "ratePCTHueco": "rateFloatHueco",
              "ratePCTZA": "rateFloatZA"}
    df = cleaning.unify_grade_scales(ecdf_scale(df, scales))
    present = (F.col("ratePCTHueco").isNotNull().cast("int")
               + F.col("ratePCTZA").isNotNull().cast("int"))
    total = F.coalesce(F.col("ratePCTHueco"), F.lit(0.0)) + F.coalesce(F.col("ratePCTZA"), F.lit(0.0))
    return df.select("href", "grade", F.try_divide(total, present).alias("grade_mean"))


def select_graded_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with at least one grade label, with just the label columns."""
    cur = current_destinations(spark, base_dir, ["rateYDS", "rateHueco", "rateFrench", "rateZA"])
    return cleaning.select_graded_rows(cur.drop("scraped_at")).select(
        "href", "rateYDS", "rateHueco", "rateFrench", "rateZA")


SELECT_GRADED_ROWS_SQL = f"""
SELECT href, rateYDS, rateHueco, rateFrench, rateZA FROM {CURRENT_SQL}
WHERE rateYDS IS NOT NULL OR rateHueco IS NOT NULL OR rateFrench IS NOT NULL OR rateZA IS NOT NULL
"""


def merge_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """All text sections of a row joined into one document."""
    cur = current_destinations(spark, base_dir,
                               ["description", "getting_there", "protection", "location"])
    return cleaning.merge_text_columns(cur).select("href", "text")


MERGE_TEXT_COLUMNS_SQL = f"""
SELECT href, concat_ws(chr(10), description, getting_there, protection, location) AS text
FROM {CURRENT_SQL}
"""


def shortlist(rows: DataFrame, min_votes: float = 3) -> DataFrame:
    """Rows with ``starvotes >= min_votes`` and their 1-based ``sort_pos``.

    The order (votes, stars, feet descending with nulls last, then href) is a
    range-partitioned sort; positions come from per-partition offsets.
    """
    order = [F.desc_nulls_last("starvotes"), F.desc_nulls_last("staraverage"),
             F.desc_nulls_last("feet"), F.asc("href")]
    return global_position(rows.filter(F.col("starvotes") >= min_votes), order, "sort_pos")


def shortlist_rows(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Current rows with the columns the shortlist sorts on, plus ``extra``."""
    cur = current_destinations(spark, base_dir, ["staraverage", "starvotes", "type"] + list(extra or []))
    return cleaning.expand_type_descriptors(
        cleaning.coerce_catalog_types(cur, ["staraverage", "starvotes"]))


def vote_shortlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-voted routes in vote, star and length order."""
    return shortlist(shortlist_rows(spark, base_dir)).select(
        "href", "sort_pos", "starvotes", "staraverage", "feet")


def top_voted(rows: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` rows with most votes (nulls last, ties by href), ``rank`` 1..n.

    A top-n sort: each task keeps its own best n before one merge of at most
    n rows per task, so the final ranking window sees at most n rows.
    """
    order = [F.desc_nulls_last("starvotes"), F.asc("href")]
    return (rows.orderBy(*order).limit(n)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))


def most_voted_origins(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` most voted rows, as recommendation origins."""
    cur = current_destinations(spark, base_dir, ["starvotes"])
    return top_voted(cleaning.coerce_catalog_types(cur, ["starvotes"]), n).select(
        "href", "rank", "starvotes")


MOST_VOTED_ORIGINS_SQL = f"""
WITH c AS (SELECT href, {_decimal_sql('starvotes')} AS starvotes FROM {CURRENT_SQL})
SELECT href, CAST(rank AS INTEGER) AS rank, starvotes FROM (
  SELECT href, starvotes, row_number() OVER (ORDER BY starvotes DESC NULLS LAST, href) AS rank FROM c)
WHERE rank <= 1000
"""


# Type descriptors in SQL: pieces of the type text split on ', '.
def _type_sql(t: str = "type") -> str:
    p = f"string_split({t}, ', ')"
    flags = ",\n       ".join(f"coalesce(list_contains({p}, '{w}'), false) AS {w.lower()}"
                              for w in ["Boulder", "Trad", "Sport", "TR", "Aid", "Ice", "Mixed", "Alpine", "Chipped"])

    def last(pat: str) -> str:
        return f"list_filter({p}, lambda x: regexp_matches(x, '{pat}'))[-1]"

    feet_piece = last("^[0-9]+''")
    return (f"{flags},\n"
            f"       CAST(nullif(regexp_extract({last('^[0-9]+ pitch')}, '^([0-9]+) pitch', 1), '') AS DOUBLE) AS pitches,\n"
            f"       CAST(nullif(regexp_extract({feet_piece}, '^([0-9]+)''', 1), '') AS DOUBLE) AS feet,\n"
            f"       string_split({last('Grade [IV]+')}, ' ')[-1] AS commitment")


EXPAND_TYPE_DESCRIPTORS_SQL = f"SELECT href, {_type_sql()} FROM {CURRENT_SQL}"

PRIMARY_CATEGORY_SQL = f"""
WITH t AS ({EXPAND_TYPE_DESCRIPTORS_SQL})
SELECT href,
       CASE WHEN mixed THEN 'mixed' WHEN ice THEN 'ice' WHEN aid THEN 'aid' WHEN tr THEN 'tr'
            WHEN alpine THEN 'alpine' WHEN trad THEN 'trad' WHEN sport THEN 'sport'
            WHEN chipped THEN 'chipped' WHEN boulder THEN 'boulder' END AS single_climb_type,
       CASE WHEN trad THEN 'trad' WHEN tr THEN 'tr' WHEN sport THEN 'sport' WHEN boulder THEN 'boulder' END AS max_type
FROM t
"""

VOTE_SHORTLIST_SQL = f"""
WITH c AS (SELECT href, {_decimal_sql('starvotes')} AS starvotes, {_decimal_sql('staraverage')} AS staraverage,
                  {_type_sql()} FROM {CURRENT_SQL})
SELECT href, row_number() OVER (ORDER BY starvotes DESC NULLS LAST, staraverage DESC NULLS LAST,
                                feet DESC NULLS LAST, href) AS sort_pos, starvotes, staraverage, feet
FROM c WHERE starvotes >= 3
"""


def _grade_sql(c: str) -> str:
    """Numeric difficulty of a grade label in SQL (the rules of ``grade_to_number``)."""
    r = f"(CASE WHEN starts_with({c}, 'V') THEN substr({c}, 2) WHEN starts_with({c}, '5.') THEN substr({c}, 3) ELSE {c} END)"
    dec = "'^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'"

    def num(x: str) -> str:
        return f"(CASE WHEN regexp_matches({x}, {dec}) THEN CAST(trim({x}) AS DOUBLE) END)"

    def count(ch: str) -> str:
        return f"(length({r}) - length(replace({r}, '{ch}', '')))"

    letters = (f"(({count('a')} * -0.5 + {count('b')} * -0.25 + {count('c')} * 0.25 + {count('d')} * 0.5)"
               f" / ({count('a')} + {count('b')} + {count('c')} + {count('d')}))")
    by_letter = f"({num(f'regexp_replace({r}, ' + chr(39) + '^[abcd/]+|[abcd/]+$' + chr(39) + ', ' + chr(39) + chr(39) + ', ' + chr(39) + 'g' + chr(39) + ')')} + {letters})"
    by_sign = f"({num(f'substr({r}, 1, length({r}) - 1)')} + CASE WHEN ends_with({r}, '+') THEN 0.5 ELSE -0.5 END)"
    nums = f"regexp_extract_all({r}, '[0-9]+')"
    by_range = f"((CAST({nums}[1] AS DOUBLE) + CAST({nums}[2] AS DOUBLE)) / 2.0)"
    plain = num(f"regexp_replace({r}, '^[+\\-/]+|[+\\-/]+$', '', 'g')")
    core = (f"CASE WHEN regexp_matches({r}, '[abcd]$') THEN {by_letter} "
            f"WHEN regexp_matches({r}, '[+-]$') THEN {by_sign} "
            f"WHEN regexp_matches({r}, '[0-9]+[- ]+[0-9]+') THEN {by_range} "
            f"WHEN regexp_matches({r}, '[0-9]') THEN {plain} END")
    return (f"(CASE WHEN {c} IS NULL THEN NULL WHEN {r} IN ('-easy', '3rd', '4th', 'Easy 5th') THEN 0.0 "
            f"ELSE 1.0 + ({core}) END)")


NORMALIZE_GRADES_SQL = f"""
SELECT href, {_grade_sql('rateYDS')} AS rateFloatYDS, {_grade_sql('rateHueco')} AS rateFloatHueco
FROM {CURRENT_SQL}
"""


def _ecdf_sql(x: str) -> str:
    """Share of non-null values at or below ``x`` (null stays null)."""
    return (f"CASE WHEN {x} IS NOT NULL THEN count({x}) OVER (ORDER BY {x} NULLS LAST RANGE BETWEEN "
            f"UNBOUNDED PRECEDING AND CURRENT ROW) / count({x}) OVER () END")


_SCALE_INPUTS_SQL = f"""(SELECT href, {_decimal_sql('staraverage')} AS staraverage, {_decimal_sql('starvotes')} AS starvotes,
       {_type_sql()}, {_grade_sql('rateYDS')} AS rateFloatYDS, {_grade_sql('rateHueco')} AS rateFloatHueco,
       {_decimal_sql('rateZA')} AS rateFloatZA
FROM {CURRENT_SQL})"""

ECDF_SCALE_SQL = f"""
WITH s AS {_SCALE_INPUTS_SQL},
f AS (SELECT href, {_ecdf_sql('feet')} AS scaledFeet FROM s),
p AS (SELECT href, {_ecdf_sql('pitches')} AS scaledPitches FROM s),
v AS (SELECT href, {_ecdf_sql('starvotes')} AS scaledStarvotes FROM s),
a AS (SELECT href, {_ecdf_sql('staraverage')} AS scaledStaraverage FROM s),
y AS (SELECT href, {_ecdf_sql('rateFloatYDS')} AS ratePCTYDS FROM s),
h AS (SELECT href, {_ecdf_sql('rateFloatHueco')} AS ratePCTHueco FROM s)
SELECT * FROM f JOIN p USING (href) JOIN v USING (href) JOIN a USING (href) JOIN y USING (href) JOIN h USING (href)
"""

UNIFY_GRADE_SCALES_SQL = f"""
WITH s AS {_SCALE_INPUTS_SQL},
y AS (SELECT href, {_ecdf_sql('rateFloatYDS')} AS py FROM s),
h AS (SELECT href, {_ecdf_sql('rateFloatHueco')} AS ph FROM s),
z AS (SELECT href, {_ecdf_sql('rateFloatZA')} AS pz FROM s)
SELECT href,
       CASE WHEN py IS NULL THEN ph WHEN ph IS NULL THEN py ELSE greatest(py, ph) END AS grade,
       CASE WHEN ph IS NULL AND pz IS NULL THEN NULL
            ELSE (coalesce(ph, 0) + coalesce(pz, 0)) / ((ph IS NOT NULL)::INT + (pz IS NOT NULL)::INT) END AS grade_mean
FROM y JOIN h USING (href) JOIN z USING (href)
"""


SPLIT_COORDINATES_SQL = f"""
WITH i AS ({INHERIT_NEAREST_VALUE_SQL}),
p AS (SELECT href, regexp_split_to_array(gps_coord_inferred, ',\\s*') AS parts FROM i)
SELECT href,
       CASE WHEN len(parts) >= 2 THEN {_decimal_sql('parts[1]')} END AS latitude,
       CASE WHEN len(parts) >= 2 THEN {_decimal_sql('parts[2]')} END AS longitude
FROM p
"""
