"""Site boilerplate and trusted-text ratios against plain versions, and documents with unusual extra columns."""

from __future__ import annotations

import math
import random
import struct
from collections import Counter, defaultdict

import pytest
import xxhash

from cragweave.llm import decontaminate, line_frequency, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _line(seed: int, words: int = 10) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(words))


def _cut(pages: dict[int, list[str]]) -> dict[int, str]:
    """Plain version for one site whose pages repeat no line and have none blank."""
    distinct = {tuple(p) for p in pages.values()}
    n = Counter(x for p in distinct for x in set(p))
    weight, found = {}, defaultdict(float)
    for p in distinct:
        own = sorted(((n[x], len(x)) for x in p if 2 * n[x] <= len(distinct)))
        total, seen, alike = sum(c for _, c in own), 0, 1
        for often, chars in own:
            if seen >= total / 4:
                break
            seen, alike = seen + chars, often
        weight[p] = 1 / alike
        for x in p:
            found[x] += weight[p]
    gone = {x for x, w in found.items() if w >= 5 - 1e-6 and w > 0.01 * sum(weight.values())}
    return {i: "\n".join(x for x in p if x not in gone) for i, p in pages.items()}


@pytest.mark.parametrize("frame", [1, 4, 19])
@pytest.mark.parametrize("copies", [0, 90])
def test_frames_of_any_share_are_cut(spark, frame, copies):
    """Frames of 50, 80 and 95 % of a page, without and with a third of the site being near copies."""
    menu = [_line(k) for k in range(frame)]
    pages = {i: [*menu, _line(1000 + i, 9) + " x"] for i in range(200)}
    article = [_line(9000 + k) for k in range(9)]
    for i in range(200, 200 + copies):
        pages[i] = [*menu, *article[:i % 9], _line(1000 + i), *article[i % 9 + 1:]]
    for i in range(4):
        pages[i * 40].append("References")
    docs = spark.createDataFrame([(i, "\n".join(p), "en", "site", 0) for i, p in pages.items()], SCHEMA)
    found = {r.doc_id: r.text for r in line_frequency.drop_boilerplate(docs).collect()}
    assert found == _cut(pages) == {i: "\n".join(p[frame:]) for i, p in pages.items()}


def test_log_ratio(spark):
    rows = [(i, " ".join(random.Random(i).choices("alpha beta gamma delta epsilon zeta".split(), k=25 + i % 3))) for i in range(60)]
    rows += [(100, None), (101, "one"), (5, rows[5][1])]
    good, n = {i for i in range(60) if i % 3 == 0}, 97

    def buckets(text):
        unsigned = [xxhash.xxh64_intdigest(w, 42) for w in (text or "").split()]
        pairs = [xxhash.xxh64_intdigest(struct.pack("<Q", b), xxhash.xxh64_intdigest(struct.pack("<Q", a), 42))
                 for a, b in zip(unsigned, unsigned[1:])]
        return [(h - (h >> 63 << 64)) % n for h in unsigned + pairs]

    whole = Counter(b for _, t in rows for b in buckets(t))
    trusted = Counter(b for i, t in rows if i in good for b in buckets(t))
    share = lambda c, b: math.log((c[b] + 1) / (c.total() + n))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in good)) for i in range(60)] + [(0, 1), (None, 1)], "doc_id long, quality int")
    for r in quality.quality_verdicts(docs, labels, buckets=n).collect():
        mine = buckets(dict(rows)[r.doc_id])
        expected = sum(share(trusted, b) - share(whole, b) for b in mine) / max(1, len(mine))
        assert r.log_ratio == pytest.approx(expected, abs=1e-5)


def test_extra_columns_do_not_clash(spark):
    texts = [f"menu\nstory {i} with words" + (" nasty slur" if i % 4 == 0 else "") for i in range(80)]
    docs = spark.createDataFrame([(i, t, "en", "site", len(t)) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int")
    odd = docs.selectExpr("*", *[f"doc_id as `{c}`" for c in
                                 ("toxic", "_id", "_lines", "_kept", "_site", "_text", "n_lines_cut", "_trusted", "doc", "a.b")])
    plain = line_frequency.drop_boilerplate(docs, count="n_lines_cut")
    found = line_frequency.drop_boilerplate(odd, count="n_lines_cut")
    assert sorted(found.select(plain.columns).collect()) == sorted(plain.collect())
    assert set(found.columns) == set(odd.columns) and found.filter("_kept <> doc_id or `a.b` <> doc_id").isEmpty()
    kept = toxicity.without_toxic(odd, labels)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [i for i in range(80) if i % 4]
    assert quality.quality_verdicts(odd, labels).count() == 80


def test_no_documents(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert line_frequency.drop_boilerplate(docs, count="cut").isEmpty()
    assert toxicity.toxicity_scores(docs, labels).isEmpty() and quality.quality_verdicts(docs, labels).isEmpty()


def test_benchmark_items_are_found_without_their_punctuation(spark):
    item = "Which of the following, according to the text, explains why the river froze?"
    docs = {1: item, 2: item.replace(",", "").rstrip("?"), 3: " ".join("*" + w for w in item.upper().split()), 4: item.replace(" ", " - "),
            5: "Which of the following birds sings at night in the garden?"}
    found = decontaminate.find_leaks(spark.createDataFrame([(i, f"{_line(i)} {t} {_line(-i)}") for i, t in docs.items()], "doc_id long, text string"),
                                     spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.score, r.first_word, r.n_words) for r in found} == {(i, 1.0, 10, 13) for i in (1, 2, 3, 4)}
