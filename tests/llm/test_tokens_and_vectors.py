"""Token alignment and whitening against plain versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cragweave.llm import token_alignment, whitening


def _files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


TEXTS = [None, "", " ", "one", "a  b\t\tc \n\n d", "''s it's  ", "▁ changed by one side", "<s> </s> <0x0A> <|endoftext|>",
         "é ﬁ ½ \x00 q", "a" * 900, "日本語 テスト。 　 x", "}\r\n  return;\r\n", "line\n", "ᲀ ՘ \U00010940 newer letters",
         "the same words, the same words", "the same words, the same words", "don't  stop   \n\n now "]


def _plain(rows: list[tuple]) -> list[tuple]:
    """Byte by byte: which token of either side covers it."""
    files = _files()
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    found, holders = [], Counter()
    for doc_id, text in rows:
        ids, groups = ([], []), []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            names = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]], [
                bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in ((i, b.id_to_piece(i)) for i in ids[1])]
            if any(b"".join(n) != (" " + text).encode() for n in names):
                ids = [], []
        links = []
        if ids[0]:
            cover = [[k for k, n in enumerate(side) for _ in n] for side in names]
            links = [(ids[0][i], ids[1][j]) for i, j in sorted(set(zip(*cover)))]
            start = 0
            for at in range(1, len(cover[0]) + 1):
                if at == len(cover[0]) or all(c[at] != c[at - 1] for c in cover):
                    groups.append("|".join(",".join(str(i[k]) for k in sorted(set(c[start:at]))) for i, c in zip(ids, cover)))
                    start = at
        holders.update(set(links))
        found.append((doc_id, len(ids[0]), len(ids[1]), len(groups), links, ";".join(groups)))
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    return [(i, n_a, n_b, n, len(links), groups, sum(holders[k] == best[k[0]] for k in links), sum(holders[k] for k in links))
            for i, n_a, n_b, n, links, groups in found]


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_alignment_of_tokens(spark, small_dir, frequent):
    stored = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    rows = [*((-i, t) for i, t in enumerate(TEXTS)), *map(tuple, stored), (None, "no id"), (0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id as row", "text as pairs")
    aligned = token_alignment.staged(token_alignment.aligned_tokens(docs, *_files()).selectExpr(
        "*", "monotonically_increasing_id() as row"), "aligned")
    found = token_alignment.with_pair_counts(aligned, frequent)
    assert Counter(map(tuple, found.collect())) == Counter(_plain(rows))


def test_alignment_of_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.aligned_tokens(empty, *_files()).selectExpr("*", "1L as row")
    assert token_alignment.with_pair_counts(aligned).isEmpty()


def _spread(name: str) -> np.ndarray:
    rng = np.random.default_rng(3)
    turned = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    return {
        "noise": rng.normal(size=(300, 40)),
        "graded": rng.normal(size=(300, 40)) * 10.0 ** -np.arange(40),
        "of rank three": rng.normal(size=(300, 3)) @ rng.normal(size=(3, 40)),
        "equal values": np.diag([5.0] * 9 + [4.0] * 9 + [1.0] * 22) @ turned,
        "nearly equal values": np.diag([*(5 + 1e-9 * np.arange(9)), *rng.uniform(1, 2, 31)]) @ turned,
        "apart": np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]),
        "one column": rng.normal(size=(9, 1)),
        "nothing": np.zeros((5, 4)),
    }[name]


@pytest.mark.parametrize("name", ["noise", "graded", "of rank three", "equal values", "nearly equal values", "apart",
                                  "one column", "nothing"])
def test_directions(name):
    rows = _spread(name)
    r = np.linalg.qr(np.vstack([rows, np.zeros((rows.shape[1],) * 2)]), mode="r")
    squares, vectors = whitening.directions(r)
    real = np.linalg.svd(rows, compute_uv=False) ** 2
    real = real[real > 1e-22 * real[0]][:16]
    assert squares == pytest.approx(real, rel=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(len(real))).max(initial=0) < 1e-11
    assert np.abs(rows.T @ (rows @ vectors) - vectors * squares).max(initial=0) <= 1e-13 * real.max(initial=1)


def test_whitened_embeddings(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[7].tolist()) for i in range(300)]
    odd = [(2000, None), (2001, [1.0] * 19 + [None]), (2002, [1.0] * 19 + [float("nan")]), (2003, [float("-inf")] * 20),
           (2004, []), (2005, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "vec_id as x", "1 as n")
    x = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000 for i, v in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, turn = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = defaultdict(dict)
    for r in whitening.whiten(frame).collect():
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum()) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        found[r.vec_id][r.component] = r.whitened
    assert found.keys() == x.keys() and all(f.keys() == set(range(1, 17)) for f in found.values())
    for k in range(1, 17):
        real = {i: (v - sums / n) @ turn[:, -k] / values[-k] ** 0.5 for i, v in x.items()}
        sign = np.sign(real[3] * found[3][k])
        assert [sign * found[i][k] for i in x] == pytest.approx(list(real.values()), abs=1e-8)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]])
def test_vectors_without_spread_have_no_components(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitening.whiten(frame).isEmpty()


def test_deviations_stay_exact_beyond_doubles():
    model = whitening.Whitening(np.array([3, 0]), 10**6, np.zeros(0), 0.0, np.zeros((2, 0)))
    x = np.array([[3000, 1], [10**6, 0]])
    assert whitening._deviations(x, model).to_pylist() == [(3000 * 10**6 - 3) ** 2 + 10**12, None]
