"""Jobs that show what to mend: contradictions in the catalog's tree, and words missing from the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.functions.text import tokens
from cragweave.operators.joins import bounded_broadcast
from cragweave.plans.catalog import CURRENT_SQL
from cragweave.plans.search import REQUESTS_SQL, search_requests
from cragweave.plans.text import VOCAB_SQL
from cragweave.sources.tables import current_destinations, materialize, read_table, vocabulary, word_list


def tree_problems(rows: DataFrame) -> DataFrame:
    """``(problem, href, other_href)``: where the links and paths of ``rows`` contradict each other.

    ``rows`` holds ``href``, ``hierarchy`` and ``children_href``, one row per
    id.  Parents are matched with their links by (parent, child), so a parent
    with very many children is never gathered in one place.
    """
    path = F.array_compact("hierarchy")
    known = rows.select("href", F.coalesce(path, F.array().cast("array<string>")).alias("path"),
                        F.try_element_at(path, F.lit(-2)).alias("parent"))
    links = (rows.select(F.col("href").alias("lister"), F.explode("children_href").alias("listed")).filter("listed is not null")
             .groupBy("lister", "listed").agg(F.count(F.lit(1)).alias("times")))
    has_row = F.col("href").isNotNull()
    downward = (links.join(known, F.col("listed") == F.col("href"), "left")
                .select(F.col("lister").alias("href"), F.col("listed").alias("other_href"), F.explode(F.array_compact(F.array(
                    F.when(~has_row, "missing child"), F.when(F.col("times") > 1, "repeated child"),
                    F.when(has_row & ~F.col("parent").eqNullSafe(F.col("lister")), "misplaced child")))).alias("problem")))
    above = known.select(F.col("href").alias("above"), F.col("path").alias("above_path"))
    found, listed = F.col("above").isNotNull(), F.col("times").isNotNull()
    upward = (known.filter("parent is not null").join(above, F.col("parent") == F.col("above"), "left")
              .join(links, (F.col("parent") == F.col("lister")) & (F.col("href") == F.col("listed")), "left")
              .select("href", F.col("parent").alias("other_href"), F.explode(F.array_compact(F.array(
                  F.when(~found, "missing parent"), F.when(found & ~listed, "unlisted"),
                  F.when(found & (F.col("path") != F.concat("above_path", F.array("href"))), "broken path")))).alias("problem")))
    tops = (known.filter(F.col("parent").isNull() & (F.col("path") != F.array("href")))
            .select("href", F.col("href").alias("other_href"), F.lit("broken path").alias("problem")))
    return downward.unionByName(upward).unionByName(tops).select("problem", "href", "other_href")


def check_catalog_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every link and path of the current records that contradicts another record."""
    return tree_problems(materialize(current_destinations(spark, base_dir, ["hierarchy", "children_href"])))


CHECK_CATALOG_TREE_SQL = f"""
WITH k AS (SELECT href, coalesce(list_filter(hierarchy, lambda x: x IS NOT NULL), []) AS path,
                  list_filter(children_href, lambda x: x IS NOT NULL) AS kids FROM {CURRENT_SQL}),
c AS (SELECT href, path, kids, CASE WHEN len(path) >= 2 THEN path[len(path) - 1] END AS parent FROM k),
l AS (SELECT href AS a, listed AS b, count(*) AS n FROM (SELECT href, unnest(kids) AS listed FROM c) GROUP BY ALL)
SELECT 'missing child' AS problem, a AS href, b AS other_href FROM l WHERE b NOT IN (SELECT href FROM c)
UNION ALL SELECT 'repeated child', a, b FROM l WHERE n > 1
UNION ALL SELECT 'misplaced child', a, b FROM l JOIN c ON c.href = b WHERE parent IS DISTINCT FROM a
UNION ALL SELECT 'missing parent', href, parent FROM c WHERE parent IS NOT NULL AND parent NOT IN (SELECT href FROM c)
UNION ALL SELECT 'unlisted', c.href, c.parent FROM c JOIN c p ON p.href = c.parent WHERE NOT coalesce(list_contains(p.kids, c.href), false)
UNION ALL SELECT 'broken path', c.href, c.parent FROM c JOIN c p ON p.href = c.parent WHERE c.path <> list_append(p.path, c.href)
UNION ALL SELECT 'broken path', href, href FROM c WHERE parent IS NULL AND path <> [href]
"""


def missing_search_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of the search requests that are neither stop words nor vocabulary
    terms, with the numbers of requests and of descriptions that hold them."""
    # the state dimension and both word lists are fixed tables
    states = [r.abbreviation for r in read_table(spark, base_dir, "states").select("abbreviation").distinct().collect()]
    known = (word_list(spark, base_dir, "stop").select("word")
             .unionByName(vocabulary(spark, base_dir).select(F.col("term").alias("word"))).distinct())
    pieces = F.filter(F.split("text", r"\s+"), lambda p: ~p.isin(states))
    asked = (search_requests(spark, base_dir).select(F.array_join(pieces, " ").alias("text"))
             .select(tokens("text").alias("words")).select(F.explode(F.array_distinct("words")).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n_requests"))
             .join(bounded_broadcast(known), "word", "left_anti"))
    asked = materialize(asked)
    held = (current_destinations(spark, base_dir, ["description"]).select(tokens("description").alias("words"))
            .select(F.explode(F.array_distinct("words")).alias("word")).join(asked, "word", "left_semi")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_rows")))
    return asked.join(held, "word", "left").select("word", "n_requests", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


_WORDS = "list_distinct(regexp_extract_all(strip_accents(lower({})), '[\\p{{L}}\\p{{N}}_]{{2,}}'))"
_PIECES = ("array_to_string(list_filter(regexp_split_to_array(text, '\\s+'), "
           "lambda p: NOT list_contains(codes, p)), ' ')")

MISSING_SEARCH_WORDS_SQL = f"""
WITH p AS (SELECT {_PIECES} AS rest FROM {REQUESTS_SQL}, (SELECT list(abbreviation) AS codes FROM states)),
a AS (SELECT word, count(*) AS n_requests FROM (SELECT unnest({_WORDS.format('rest')}) AS word FROM p) GROUP BY word),
d AS (SELECT word, count(*) AS n_rows FROM (SELECT unnest({_WORDS.format('description')}) AS word FROM {CURRENT_SQL}) GROUP BY word)
SELECT word, n_requests, coalesce(n_rows, 0) AS n_rows FROM a LEFT JOIN d USING (word)
WHERE word NOT IN (SELECT word FROM word_lists WHERE list_name = 'stop') AND word NOT IN (SELECT term FROM {VOCAB_SQL})
"""
