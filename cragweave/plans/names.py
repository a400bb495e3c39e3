"""Jobs that prepare route names for name generation and sample new names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.operators import sequences as S
from cragweave.sources.tables import current_destinations, read_table


def clean_name_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned route names."""
    cur = current_destinations(spark, base_dir, ["name", "is_route"]).filter(F.col("is_route"))
    return S.clean_names(cur)


def character_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct corpus characters with ids, counts and the corpus length."""
    return S.char_vocabulary(clean_name_corpus(spark, base_dir))


def training_windows(spark: SparkSession, base_dir: str, length: int = 24, stride: int = 3) -> DataFrame:
    """Encoded fixed-length windows of the corpus with next-character targets."""
    names = clean_name_corpus(spark, base_dir)
    return S.windows(names, S.char_vocabulary(names), length, stride)


def next_character_model(spark: SparkSession, base_dir: str, order: int = 3,
                         temperature: float = 0.8) -> DataFrame:
    """Next-character probabilities from counts, sharpened by a temperature."""
    return S.next_char_counts(clean_name_corpus(spark, base_dir), order, temperature)


def generate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new name for every row of ``name_seeds``, sampled from the count model.

    Sampled names already in the corpus are marked.
    """
    names = clean_name_corpus(spark, base_dir)
    out = S.continue_seeds(S.next_char_counts(names), read_table(spark, base_dir, "name_seeds"))
    known = names.select(F.col("name"), F.lit(True).alias("in_corpus"))
    return (out.join(known, "name", "left")
            .select("seed_id", "name", F.coalesce("in_corpus", F.lit(False)).alias("in_corpus")))


CLEAN_NAME_CORPUS_SQL = """
SELECT DISTINCT trim(regexp_replace(lower(name), ' +', ' ', 'g')) AS name
FROM (SELECT * FROM destinations QUALIFY row_number() OVER (PARTITION BY href ORDER BY scraped_at DESC) = 1)
WHERE is_route AND name IS NOT NULL AND regexp_matches(name, '^[A-Za-z0-9 !@#$%^&*_\\-]+$')
  AND trim(regexp_replace(lower(name), ' +', ' ', 'g')) <> ''
"""

CHARACTER_VOCABULARY_SQL = f"""
WITH n AS ({CLEAN_NAME_CORPUS_SQL}),
c AS (SELECT unnest(string_split(name, '')) AS ch FROM n UNION ALL SELECT chr(10) FROM n),
g AS (SELECT ch, count(*) AS n FROM c GROUP BY ch)
SELECT CAST(row_number() OVER (ORDER BY ch COLLATE C) - 1 AS INTEGER) AS char_id, ch AS char, n,
       (SELECT CAST(sum(length(name) + 1) AS BIGINT) FROM n) AS corpus_length
FROM g
"""

NEXT_CHARACTER_MODEL_SQL = f"""
WITH n AS ({CLEAN_NAME_CORPUS_SQL}),
s AS (SELECT repeat(chr(10), 3) || name || chr(10) AS s FROM n),
i AS (SELECT s, unnest(range(4, length(s) + 1)) AS i FROM s),
c AS (SELECT substr(s, i - 3, 3) AS context, substr(s, i, 1) AS next_char, count(*) AS count FROM i GROUP BY ALL),
p AS (SELECT *, count / sum(count) OVER (PARTITION BY context) AS p FROM c)
SELECT context, next_char, count, p, pow(p, 1 / 0.8) / sum(pow(p, 1 / 0.8)) OVER (PARTITION BY context) AS q FROM p
"""
