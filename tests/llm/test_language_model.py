"""The word model against plain counts, and what it gains from context."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cragweave.llm import language_model

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _tokens(text: str | None) -> list[str]:
    return [*WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]


@pytest.mark.parametrize("source", ["odd", "stored"])
def test_base_scores(spark, small_dir, source):
    odd = [(1, None), (2, ""), (3, "One one ONE \x1c É é"), (4, "x" * 90 + " tail"), (5, "x" * 90), (None, "one"), (7, "one two"),
           (7, "one two"), (8, "only here " * 3000), *((i, f"common {i}") for i in range(20, 60))]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet") if source == "stored" else spark.createDataFrame(
        odd, "doc_id long, text string").selectExpr("*", "doc_id as row", "text as ids", "1 as held_out")
    rows = [(r.doc_id, _tokens(r.text), r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
            for r in docs.collect()]
    counts = Counter(w for _, found, held in rows if not held for w in found)
    n, v = counts.total(), len(counts)
    expected = sorted((str(i), held, len(found), sum(counts[w] > 0 for w in found), n,
                       sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in found)) for i, found, held in rows)
    scores = language_model.log_probabilities(docs, rounds=2).collect()
    found = sorted((str(r.doc_id), *r[1:6]) for r in scores)
    assert [f[:5] for f in found] == [e[:5] for e in expected]
    assert [f[5] for f in found] == pytest.approx([e[5] for e in expected], rel=1e-9, abs=1e-9)
    assert all(r.score < 1e-6 for r in scores)


def test_context_helps_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    follows = rng.integers(0, 50, (50, 2))
    rows = []
    for i in range(3000):
        word, text = int(rng.integers(50)), []
        for _ in range(40):
            text.append(f"w{word}")
            word = int(follows[word, rng.integers(2)])
        rows.append((i, " ".join(text)))
    found = language_model.log_probabilities(spark.createDataFrame(rows, "doc_id long, text string")).filter("held_out")
    base, score = found.selectExpr("sum(base_score)", "sum(score)").first()
    assert score > 0.6 * base


def test_context_foretells_words_beyond_the_frequent_ones(spark):
    # 3,000 equally common words, more than have an id of their own, each always followed by the same one
    follows = np.random.default_rng(5).permutation(3000)
    rows = []
    for i in range(4000):
        at, text = i * 7 % 3000, []
        for _ in range(40):
            text.append(f"w{at}")
            at = int(follows[at])
        rows.append((i, " ".join(text)))
    found = language_model.log_probabilities(spark.createDataFrame(rows, "doc_id long, text string")).filter("held_out")
    base, score = found.selectExpr("sum(base_score)", "sum(score)").first()
    assert score > 0.5 * base


def test_probabilities_sum_to_one():
    words = language_model.Vocabulary([b"", b"a", b"b"], np.array([5, 4, 0]), 2, 12, 4)
    model = language_model.Model.of(words)
    rng = np.random.default_rng(2)
    model = model._replace(classes=rng.normal(size=model.classes.shape).astype(np.float32),
                           members=rng.normal(size=model.members.shape).astype(np.float32))
    ids = np.arange(3, dtype=np.uint16)
    contexts = np.full((2, 3), 77, np.uint64)
    chosen = [p[np.arange(3), choice] for _, p, choice in model.odds().steps(contexts, ids)]
    assert (chosen[0] * chosen[1]).sum() == pytest.approx(1, abs=1e-5)


def test_no_documents(spark):
    assert language_model.log_probabilities(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
