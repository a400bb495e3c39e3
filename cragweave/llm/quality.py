"""Keep documents that read like trusted text, after plain rules on form."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.llm.common import read, staged, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
BUCKETS = 10_000
MIN_LOG_RATIO = -0.08
TRUSTED_DOCS = 200_000


def _covered(windows: Column) -> Column:
    """How many words lie in windows that start at any of the places ``windows``, in order."""
    step = lambda s, at: F.struct((at + WINDOW).alias("end"),
                                  (s["n"] + at + WINDOW - F.greatest(s["end"], at)).alias("n"))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(windows, start, step, lambda s: s["n"])


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures of form, and ``_hashes``, the hashed words of every row of ``docs``.

    All of it is computed inside the row.  Columns that several later ones
    read are separate steps, so that each is evaluated once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.translate(x, BLANKS, "") != "")
    first = (docs.select("doc_id", text.alias("text"))
             .withColumns({"_words": words(F.col("text")), "_lines": lines, "_solid": F.translate("text", BLANKS, "")})
             .select("doc_id", F.size("_words").cast("long").alias("n_words"),
                     F.length("_solid").cast("long").alias("word_chars"),
                     (F.length("_solid") - F.length(F.translate("_solid", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                     (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                     F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes")))
    places = F.sequence(F.lit(1), F.size("_hashes") - (WINDOW - 1))
    hashed = F.transform(places, lambda i: F.xxhash64(F.slice("_hashes", i, F.lit(WINDOW))))
    windows = first.withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, hashed))
    numbered = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = windows.withColumn("_sorted", F.when(repeats, numbered)).drop("_windows")
    equal = F.zip_with("_sorted", F.slice("_sorted", 2, F.size("_sorted")),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    found = F.array_sort(F.array_distinct(F.flatten(F.filter(equal, F.isnotnull))))
    return (ordered.withColumn("n_repeat_words", F.coalesce(_covered(found), F.lit(0)).cast("long"))
            .drop("_sorted"))


def _buckets(hashes: Column, n: int) -> Column:
    """Single words and pairs of neighbours, hashed into ``n`` buckets."""
    pairs = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(n)).cast("int")),
                    F.transform(F.filter(pairs, F.isnotnull), lambda h: F.pmod(h, F.lit(n)).cast("int")))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per bucket, the log of its share in the trusted documents over that in all of ``docs``.

    Both are multinomials over hashed words and word pairs with one added
    count per bucket.  Every document counts for the corpus, and every one in
    ``trusted (doc_id)``, a table small enough to broadcast, for the trusted text.
    """
    hashes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    known = F.broadcast(trusted.select(F.col("doc_id").alias("_trusted")))
    marked = (docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("_trusted"), "left")
              .select(F.col("_trusted").isNotNull().alias("good"), hashes.alias("h")))
    rows = (marked.select("good", F.explode(_buckets(F.col("h"), buckets)).alias("b"))
            .groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good")).collect())
    n, good = sum(r["n"] for r in rows) + buckets, sum(r["good"] for r in rows) + buckets
    out = [math.log(n / good)] * buckets
    for r in rows:
        out[r["b"]] = math.log((r["good"] + 1) / good) - math.log((r["n"] + 1) / n)
    return out


def quality_verdicts(docs: DataFrame, labels: DataFrame, min_log_ratio: float = MIN_LOG_RATIO,
                     buckets: int = BUCKETS, max_trusted: int = TRUSTED_DOCS) -> DataFrame:
    """Measures and verdict per row of ``docs``.

    ``base_failed``: under 20 words, or over 30 % of the words in runs of
    eight that the text repeats.  Others are kept if the mean log-likelihood
    ratio of their words and word pairs, trusted text against the whole
    corpus, is at least ``min_log_ratio``.  Trusted are up to ``max_trusted``
    documents that ``labels`` call good, chosen by hash of the id; without any,
    the ratio is left out.  Null texts count as empty.
    """
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    trusted = staged(good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted), "trusted")
    ratios = [0.0] * buckets if trusted.isEmpty() else log_ratios(docs, trusted, buckets)
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    full = measured(docs).withColumn("_buckets", _buckets(F.col("_hashes"), buckets))
    total = F.aggregate("_buckets", F.lit(0.0), lambda s, b: s + F.get(table, b))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (full.withColumn("log_ratio", total / F.greatest(F.size("_buckets"), F.lit(1)))
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)).alias("kept"), "log_ratio"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return quality_verdicts(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
