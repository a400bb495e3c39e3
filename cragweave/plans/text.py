"""Jobs that turn current descriptions into text features.

Documents are the ``description`` of current records; ``N`` counts every
current record, empty descriptions included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cragweave.operators import hierarchy, text
from cragweave.plans.catalog import CURRENT_SQL
from cragweave.session import output_dir
from cragweave.sources.sinks import new_version_dir
from cragweave.sources.tables import current_destinations, row_count, vocabulary, word_values

# SQL pieces for the statements below: the vocabulary list and token counts.
VOCAB_SQL = """(SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS term_id, word AS term
 FROM (SELECT DISTINCT list_name, line_no, word FROM word_lists WHERE list_name = 'vocab')
 WHERE NOT regexp_matches(word, '^\\s*$'))"""

COUNTS_SQL = f"""(SELECT href, term, count(*) AS n FROM (
  SELECT href, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term
  FROM (SELECT href, regexp_extract_all(strip_accents(lower(description)), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS t
        FROM {CURRENT_SQL})) GROUP BY href, term)"""


def documents(spark: SparkSession, base_dir: str, text_col: str = "description") -> DataFrame:
    return current_destinations(spark, base_dir, [text_col]).select("href", text_col)


def term_counts(spark: SparkSession, base_dir: str, use_stop_words: bool = False) -> DataFrame:
    """Unigram and bigram counts of each current description."""
    stop = word_values(spark, base_dir, "stop") if use_stop_words else None
    return text.term_counts(documents(spark, base_dir), stop_words=stop).select("href", "term", "n")


TERM_COUNTS_SQL = f"SELECT href, term, n FROM {COUNTS_SQL}"


def learn_vocabulary(spark: SparkSession, base_dir: str, min_df: float = 0.01,
                     max_df: float | None = 0.2, use_stop_words: bool = False) -> DataFrame:
    """Terms whose document share lies in ``[min_df, max_df]``, alphabetically."""
    docs = documents(spark, base_dir)
    stop = word_values(spark, base_dir, "stop") if use_stop_words else None
    counts = text.document_terms(docs, stop_words=stop)
    return text.vocabulary_by_share(counts, row_count(docs), min_df, max_df)


LEARN_VOCABULARY_SQL = f"""
WITH c AS {COUNTS_SQL}, n AS (SELECT count(*) AS n FROM {CURRENT_SQL}),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY term COLLATE C) - 1 AS INTEGER) AS term_id, term, df
FROM d, n WHERE df / n.n >= 0.01 AND df / n.n <= 0.2
"""


def curate_bigram_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned terms (share at least 0.001) kept by an allow-list: listed
    unigrams, and bigrams of two different listed words; renumbered."""
    cand = learn_vocabulary(spark, base_dir, min_df=0.001, max_df=None)
    allow = (vocabulary(spark, base_dir, "allow").select(F.col("term").alias("_w")).distinct())
    words = cand.withColumn("_p", F.split("term", " "))
    a1 = allow.withColumnRenamed("_w", "_w1")
    a2 = allow.withColumnRenamed("_w", "_w2")
    j = (words.join(a1, F.element_at("_p", 1) == F.col("_w1"), "left")
         .join(a2, F.try_element_at("_p", F.lit(2)) == F.col("_w2"), "left"))
    keep = F.when(F.size("_p") == 1, F.col("_w1").isNotNull()).otherwise(
        (F.size("_p") == 2) & F.col("_w1").isNotNull() & F.col("_w2").isNotNull()
        & (F.col("_w1") != F.col("_w2")))
    return (j.filter(keep)
            .select((F.row_number().over(Window.orderBy("term_id")) - 1).cast("int").alias("term_id"),
                    "term"))


def fixed_weights(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current descriptions, and their weighted vocabulary terms, a row per document."""
    docs = documents(spark, base_dir)
    return docs, text.document_weights(text.document_terms(docs), vocabulary(spark, base_dir), row_count(docs))


def tfidf_fixed_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed TF-IDF over the fixed vocabulary, unit length per document."""
    return text.by_term(fixed_weights(spark, base_dir)[1])


TFIDF_FIXED_VOCABULARY_SQL = f"""
WITH c AS (SELECT * FROM {COUNTS_SQL} WHERE term IN (SELECT term FROM {VOCAB_SQL})),
n AS (SELECT count(*) AS n FROM {CURRENT_SQL}),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
r AS (SELECT href, term, c.n * (ln((1 + n.n) / (1 + df)) + 1) AS raw FROM c JOIN d USING (term), n)
SELECT href, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY href)) AS weight FROM r
"""


def sublinear_weights(spark: SparkSession, base_dir: str, min_df: float = 0.01, max_df: float = 0.2) -> DataFrame:
    """The result of ``tfidf_sublinear``, a row per document."""
    docs = documents(spark, base_dir)
    counts = text.document_terms(docs, stop_words=word_values(spark, base_dir, "stop"))
    n = row_count(docs)
    vocab = text.vocabulary_by_share(counts, n, min_df, max_df)
    return text.document_weights(counts, vocab, n, sublinear=True)


def tfidf_sublinear(spark: SparkSession, base_dir: str, min_df: float = 0.01,
                    max_df: float = 0.2) -> DataFrame:
    """Sublinear TF-IDF over a vocabulary learned without stop words."""
    return text.by_term(sublinear_weights(spark, base_dir, min_df, max_df))


def query_idf_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unsmoothed idf of every vocabulary row, for weighting queries."""
    docs = documents(spark, base_dir)
    return text.query_idf(vocabulary(spark, base_dir), text.term_counts(docs), row_count(docs))


QUERY_IDF_TABLE_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM {CURRENT_SQL}),
d AS (SELECT term, count(*) AS df FROM {COUNTS_SQL} GROUP BY term)
SELECT v.term_id, v.term, ln(n.n / greatest(coalesce(d.df, 0), 1)) AS idf
FROM {VOCAB_SQL} v LEFT JOIN d USING (term), n
"""


def keywords(spark: SparkSession, base_dir: str, weighted: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """``(href, tokens, keyword)`` for every current row; ``weighted`` is ``fixed_weights`` if the caller has it."""
    docs, w = weighted or fixed_weights(spark, base_dir)
    return text.ranked_terms(w, docs)


def rank_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms of each row by weight and its top-twenty keyword string."""
    return keywords(spark, base_dir).select("href", "tokens", "keyword")


RANK_KEYWORDS_SQL = f"""
WITH w AS ({TFIDF_FIXED_VOCABULARY_SQL}),
l AS (SELECT href, list(term ORDER BY weight DESC, term COLLATE C DESC) AS tokens FROM w GROUP BY href)
SELECT c.href, coalesce(l.tokens, []) AS tokens,
       coalesce(array_to_string(l.tokens[1:20], '  '), '') AS keyword
FROM {CURRENT_SQL} c LEFT JOIN l USING (href)
"""


def term_list_io(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the vocabulary as a one-term-per-line text file and read it back.

    The file is written in ``term_id`` order as a single text file (the list
    is a fixed configuration table); reading splits the whole file on
    newlines, so line positions become ids again without a global window.
    """
    path = new_version_dir(path or output_dir(spark, "vocabulary", base_dir))
    vocab = vocabulary(spark, base_dir)
    vocab.orderBy("term_id").select("term").coalesce(1).write.mode("errorifexists").text(path)
    return read_term_list(spark, path)


def read_term_list(spark: SparkSession, path: str) -> DataFrame:
    """``(term_id, term)`` from a one-term-per-line text file."""
    whole = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace("value", r"\n$", ""), "\n")
    return (whole.select(F.posexplode(lines).alias("term_id", "term"))
            .filter(~F.col("term").rlike(r"^\s*$"))
            .select(F.col("term_id").cast("int"), "term"))


def blend_sparse_vectors(spark: SparkSession, base_dir: str, own_weight: float = 1.618) -> DataFrame:
    """Each row's TF-IDF weights blended with its parent's in term space."""
    cur = current_destinations(spark, base_dir, ["name", "hierarchy", "description"])
    docs = cur.select("href", "description")
    w = text.document_weights(text.document_terms(docs), vocabulary(spark, base_dir), row_count(docs))
    parents = hierarchy.ancestor_attributes(cur, 2).select("href", "parent_href", "parent_name")
    # a parent without a current row contributes nothing
    parents = parents.withColumn("parent_href", F.when(F.col("parent_name").isNotNull()
                                                       | F.col("parent_href").isNull(),
                                                       F.col("parent_href")))
    return text.blend_sparse(w, parents.select("href", "parent_href"), own_weight)


def term_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negated sums of TF-IDF products of term pairs (bounds 0.01 to 0.1)."""
    return text.cooccurrence(sublinear_weights(spark, base_dir, 0.01, 0.1))
