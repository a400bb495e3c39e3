"""Find benchmark items in training documents, also edited or paraphrased ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.llm.common import read, staged

GRAM_WORDS = 4
MIN_SCORE = 0.5
FILTER_BITS = 24
CACHED_WORDS = 500_000
MATCH, MISMATCH, GAP = 2, 1, 1


class WordIds(dict):
    """64-bit ids of words, by their letters and digits alone, in either case; 0 for a word without any.

    Words are separated by ASCII blanks.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        letters = "".join(filter(str.isalnum, word.decode("utf-8", "surrogatepass").casefold()))
        n = self[word] = xxhash.xxh64_intdigest(letters.encode("utf-8", "surrogatepass")) if letters else 0
        return n

    def of(self, text: str | None) -> np.ndarray:
        found = (text or "").encode("utf-8", "surrogatepass").lower().split()
        ids = np.fromiter(map(self.__getitem__, found), np.uint64, len(found))
        return ids[ids != 0]


def grams(ids: np.ndarray, n: int = GRAM_WORDS) -> np.ndarray:
    """One 64-bit hash per run of ``n`` words; none for fewer words."""
    out = np.zeros(max(0, len(ids) - n + 1), np.uint64)
    for k in range(n):
        out = (out ^ ids[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman over words: the best local score, and where it begins and ends in ``passage``."""
    def best(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
        ramp = GAP * np.arange(len(b) + 1)
        row, top, end = np.zeros(len(b) + 1, np.int64), 0, 0
        for word in a:
            new = np.maximum(row - GAP, 0)
            np.maximum(new[1:], row[:-1] + np.where(b == word, MATCH, -MISMATCH), out=new[1:])
            row = np.maximum.accumulate(new + ramp) - ramp
            if row.max() > top:
                top, end = int(row.max()), int(row.argmax())
        return top, end

    score, end = best(item, passage)
    return score, end - best(item[::-1], passage[:end][::-1])[1], end


def most_points(item: np.ndarray, passage: np.ndarray) -> int:
    """A score that ``align`` cannot exceed: words match wherever ``passage`` has them, in any order."""
    sums = np.cumsum(np.where(np.isin(item, passage), MATCH, -min(MISMATCH, GAP)))
    return int((sums - np.minimum.accumulate(np.append(0, sums))[:-1]).max(initial=0))


def _gram_filter(item_grams: DataFrame) -> np.ndarray:
    """A bit per hash prefix that occurs among ``item_grams (gram)``: 2 MB, however many items there are."""
    slot = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    found = (item_grams.groupBy(F.shiftright(slot, 6).alias("i"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - FILTER_BITS}) & 63 as int))"))
                  .alias("bits")).collect())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for i, bits in found:
        table[i] = bits
    return table.view(np.uint64)


def _passages(docs: DataFrame, table: np.ndarray, reach: int) -> DataFrame:
    """``(passage, doc_id, start, words, grams)``: where documents share n-grams
    with any item, with ``reach`` words on either side."""
    sent = docs.sparkSession.sparkContext.broadcast(table)
    ids = WordIds()
    kind = "array<struct<start:int,words:array<long>,grams:array<long>>>"

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        bits, out = sent.value, []
        for text in texts:
            found, words = [], ids.of(text.as_py())
            all_grams = grams(words)
            slots = all_grams >> np.uint64(64 - FILTER_BITS)
            hits = np.flatnonzero(bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))
            for part in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * reach) + 1) if len(hits) else ():
                start = max(0, int(part[0]) - reach)
                found.append({"start": start, "words": words[start:part[-1] + GRAM_WORDS + reach].view(np.int64),
                              "grams": all_grams[part].view(np.int64)})
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("words", pa.list_(pa.int64())),
                                                 ("grams", pa.list_(pa.int64()))])))

    return (docs.select("doc_id", F.explode(find("text")).alias("p")).select("doc_id", "p.*")
            .withColumn("passage", F.monotonically_increasing_id()))


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``(doc_id, item_id, score, first_word, n_words)``: documents of ``docs``
    (doc_id, text) that contain an item of ``items`` (item_id, text).

    Every passage that shares a run of four words with an item is aligned with
    it, however common the run; only pairs whose shared words cannot reach
    ``min_score`` are left out.  The score is the share of the best possible
    one, 1 for a verbatim copy.  The best passage per document and item is returned from
    ``min_score`` on.  Items under four words, null and empty texts match
    nothing; repeated documents or items give one row per pair of ids.
    Punctuation and case make no difference; ``first_word`` and ``n_words``
    count words with a letter or digit.
    """
    ids = WordIds()

    @F.arrow_udf("struct<words:array<long>,grams:array<long>>")
    def cut(texts: pa.Array) -> pa.Array:
        each = [ids.of(t.as_py()) for t in texts]
        return pa.array([{"words": x.view(np.int64), "grams": grams(x).view(np.int64)} for x in each],
                        pa.struct([("words", pa.list_(pa.int64())), ("grams", pa.list_(pa.int64()))]))

    known = staged(items.select("item_id", cut("text").alias("c")).select("item_id", "c.*").distinct(), "items")
    item_grams = known.select("item_id", F.explode(F.array_distinct("grams")).alias("gram"))
    reach = known.agg(F.max(F.size("words"))).first()[0] or 0
    passages = staged(_passages(docs, _gram_filter(item_grams), reach), "passages")

    pairs = (passages.select("passage", F.explode(F.array_distinct("grams")).alias("gram")).join(item_grams, "gram")
             .select("passage", "item_id").distinct())

    @F.arrow_udf("struct<score:double,first_word:int,n_words:int>")
    def score(item: pa.Array, passage: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(item, passage):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            able = most_points(a, b) >= min_score * MATCH * len(a)
            points, begin, end = align(a, b) if able else (0, 0, 0)
            out.append({"score": points / (MATCH * len(a)), "first_word": begin, "n_words": end - begin})
        return pa.array(out, pa.struct([("score", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())]))

    aligned = (pairs.join(passages.select("passage", "doc_id", "start", F.col("words").alias("text_words")), "passage")
               .join(known.select("item_id", "words"), "item_id")
               .select("doc_id", "item_id", "start", score("words", "text_words").alias("s"))
               .filter(F.col("s.score") >= min_score))
    top = F.max(F.struct("s.score", -(F.col("start") + F.col("s.first_word")), "s.n_words"))
    return (aligned.groupBy("doc_id", "item_id").agg(top.alias("t"))
            .select("doc_id", "item_id", F.col("t.score").alias("score"), (-F.col("t.col2")).alias("first_word"),
                    F.col("t.n_words").alias("n_words")))


def without_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the documents that contain an item; rows without a ``doc_id`` stay."""
    found = staged(find_leaks(docs, items, min_score).select(F.col("doc_id").alias("_leaked")).distinct(), "leaked")
    return docs.join(found, docs.doc_id == found["_leaked"], "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that contain items of the benchmark."""
    return find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
