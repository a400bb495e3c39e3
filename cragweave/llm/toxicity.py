"""Toxic documents and their offending sentences, learned from document labels alone."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.llm.common import read, staged

SLOTS = 1 << 20
STEM = 5
SENTENCE = re.compile(r"[^.!?\n]+")
SENTENCE_WORDS = 40
MARKS = ".,;:!?\"'()[]{}|#*$%&<>-"
TRAIN_DOCS = 2000
MIN_DOCS = 5
MIN_RATIO = 3
TOXIC_SHARE = 0.2
CACHED_WORDS = 300_000
FOLDS = 5


def _slots(word: str) -> tuple[int, int]:
    """Hashed features of a word: itself and its first letters, which compounds share."""
    word = word.strip(MARKS)
    return xxhash.xxh3_64_intdigest(word) % SLOTS, xxhash.xxh3_64_intdigest("^" + word[:STEM]) % SLOTS


def sentences(text: str) -> list[tuple[int, int, list[str]]]:
    """``(start, end, words)`` per sentence; very long ones count as several of ``SENTENCE_WORDS`` words."""
    out = []
    for m in SENTENCE.finditer(text):
        words = m[0].lower().split()
        out += [(*m.span(), words[i:i + SENTENCE_WORDS]) for i in range(0, len(words), SENTENCE_WORDS)]
    return out


def held_out(doc_id: Column) -> Column:
    """Documents that training never sees: one in five, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def fit(features: np.ndarray, sentence: np.ndarray, doc: np.ndarray, toxic: np.ndarray,
        steps: int = 200, rate: float = 0.3, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights per feature slot and the bias of a sentence.

    A sentence is toxic with probability s = sigmoid(bias + its weights), a
    document with 1 - product(1 - s) (noisy-or), so a single bad sentence is
    enough and the labels of documents teach which ones are bad.
    ``features[i]`` lies in sentence ``sentence[i]``, that in document
    ``doc[sentence[i]]``.  Minimises the mean log loss by gradient steps with
    adaptive rates; toxic documents weigh ``TOXIC_SHARE`` in total.
    """
    kept, index = np.unique(features, return_inverse=True)
    weights, bias, n = np.zeros(len(kept)), -5.0, len(toxic)
    balance = np.where(toxic, TOXIC_SHARE / max(1, toxic.sum()), (1 - TOXIC_SHARE) / max(1, (~toxic).sum()))
    first, second = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(sentence, weights[index], len(doc))
        total = np.bincount(doc, _softplus(z), n)
        slope = balance * np.where(toxic, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1)
        g = slope[doc] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(index, g[sentence], len(kept)) + decay * weights, g.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        weights -= move[:-1]
        bias -= 0.1 * move[-1]
    table = np.zeros(SLOTS, np.float32)
    table[kept] = weights
    return table, float(bias)


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAIN_DOCS) -> tuple[np.ndarray, float]:
    """Fit on up to ``max_docs`` labelled documents of each label, chosen by hash; held-out ones are never read.

    Only features in ``MIN_DOCS`` of these documents or more count, and only
    those ``MIN_RATIO`` times as frequent in toxic ones as in others: what makes
    a sentence clean is the absence of such words.
    Without labels of both kinds, every document scores as clean.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").filter(~held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("_id")
    sample = known.filter("toxic = 1").orderBy(order, "_id").limit(max_docs).union(
        known.filter("toxic = 0").orderBy(order, "_id").limit(max_docs))

    @F.arrow_udf("array<array<int>>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([[sorted({s for w in words for s in _slots(w)}) for _, _, words in sentences(t.as_py() or "")]
                         for t in texts], pa.list_(pa.list_(pa.int32())))

    # At most 2 * max_docs ids.
    table = docs.select("doc_id", "text").join(F.broadcast(staged(sample, "training-ids")), F.col("doc_id") == F.col("_id")).select(
        F.col("toxic").cast("boolean").alias("toxic"), features("text").alias("f")).toArrow()
    toxic = table["toxic"].to_numpy()
    if len(set(toxic.tolist())) < 2:
        return np.zeros(SLOTS, np.float32), -20.0
    per_doc = table["f"].combine_chunks()
    doc = np.repeat(np.arange(len(toxic)), per_doc.value_lengths().to_numpy())
    per_sentence = per_doc.flatten()
    sentence = np.repeat(np.arange(len(doc)), per_sentence.value_lengths().to_numpy())
    slots = per_sentence.flatten().to_numpy()
    toxic = toxic.astype(bool)
    slot, where = np.divmod(np.unique(slots.astype(np.int64) * len(toxic) + doc[sentence]), len(toxic))
    bad, good = (np.bincount(slot[toxic[where] == x], minlength=SLOTS) for x in (True, False))
    telling = (bad + 0.5) / (toxic.sum() + 1) > MIN_RATIO * (good + 0.5) / ((~toxic).sum() + 1)
    kept = ((bad + good >= MIN_DOCS) & telling)[slots]
    return fit(slots[kept], sentence[kept], doc, toxic)


class _Weights(dict):
    def __init__(self, table: np.ndarray):
        self.table = table

    def __missing__(self, word: str) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        a, b = _slots(word)
        w = self[word] = float(self.table[a]) + float(self.table[b])
        return w


def scored(docs: DataFrame, model: tuple[np.ndarray, float]) -> Column:
    """A column over ``docs.text``: ``struct<score, offending>``; offending: the
    ``start``, ``end`` and ``score`` of each sentence that is toxic by itself."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    cache: list[_Weights] = []
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf("struct<score:double,offending:array<struct<start:int,end:int,score:double>>>")
    def score(texts: pa.Array) -> pa.Array:
        table, bias = sent.value
        if not cache:
            cache.append(_Weights(table))
        weight, out = cache[0].__getitem__, []
        for text in texts:
            clean, bad = 0.0, []
            for start, end, words in sentences(text.as_py() or ""):
                z = bias + sum(map(weight, set(words)))
                clean -= math.log1p(math.exp(min(z, 500)))
                if z >= 0:
                    bad.append({"start": start, "end": end, "score": 1 / (1 + math.exp(-z))})
            out.append({"score": -math.expm1(clean), "offending": bad})
        return pa.array(out, pa.struct([("score", pa.float64()), ("offending", spans)]))

    return score("text")


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_docs: int = TRAIN_DOCS) -> DataFrame:
    """``(doc_id, held_out, score, predicted, offending)`` per row of ``docs``.

    Null and empty texts have no sentence and score 0.  Repeated rows are scored each.
    """
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        scored(docs, train(docs, labels, max_docs)).alias("s"))
            .select("doc_id", "held_out", "s.score", (F.col("s.score") >= 0.5).cast("int").alias("predicted"), "s.offending"))


def without_toxic(docs: DataFrame, labels: DataFrame, max_docs: int = TRAIN_DOCS) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more."""
    return docs.filter(scored(docs, train(docs, labels, max_docs))["score"] < 0.5)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, with its offending sentences."""
    return toxicity_scores(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
