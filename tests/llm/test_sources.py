"""Benchmark leaks, toxicity and web archives on rows whose answers are known."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import zstandard

from cragweave.llm import decontaminate, toxicity, warc


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("bcdlmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n)]


def test_leaks_are_found_when_copied_or_edited(spark):
    rng = random.Random(3)
    items = {i: _words(rng, rng.randint(12, 50)) for i in range(20)}
    docs, expected = [(900, None), (901, ""), (902, "short")], set()
    for i in range(120):
        text = _words(rng, 300)
        if i % 3 == 0:
            item = items[i % 20][:]
            if i % 2:  # every seventh word is replaced, one is lost
                item[5::7] = _words(rng, len(item[5::7]))
                del item[3]
            at = rng.randrange(300)
            text[at:at] = [w.upper() for w in item]
            expected.add((i, i % 20))
        docs.append((i, " ".join(text)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(50, None), (51, "too short")],
                                  "item_id long, text string")
    found = decontaminate.find_leaks(frame, tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    text = dict(docs)
    for r in found:
        if r.score == 1:
            run = text[r.doc_id].lower().split()[r.first_word:r.first_word + r.n_words]
            assert run == items[r.item_id]
    kept = {r.doc_id for r in decontaminate.without_leaks(frame, tests).collect()}
    assert kept == set(text) - {i for i, _ in expected}
    assert decontaminate.find_leaks(frame, tests.limit(0)).isEmpty() and decontaminate.find_leaks(frame.limit(0), tests).isEmpty()


def test_leaks_are_found_in_a_large_group_of_edited_copies(spark):
    rng = random.Random(5)
    item = _words(rng, 20)
    edited = [w + "x" if k in (4, 8, 12) else w for k, w in enumerate(item)]
    docs = [(i, " ".join(_words(rng, 10) + (edited if i else item) + _words(rng, 10))) for i in range(300)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.score for r in found} == {i: 0.775 if i else 1.0 for i in range(300)}


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(1)
    for _ in range(60):
        a, b = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(1, 20))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = max(0, table[i, j] + (2 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        score, begin, end = decontaminate.align(a, b)
        assert decontaminate.most_points(a, b) >= score == table.max() and 0 <= begin <= end <= len(b)


def _labelled(spark, n: int = 600):
    # Insults made up for the test.
    rng, rows, labels = random.Random(8), [], []
    for i in range(n):
        words, toxic = _words(rng, rng.randint(20, 150)), rng.random() < 0.2
        for _ in range(rng.randint(2, 4) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["zounder", "qualkish", "xiffy"]))
        rows.append((i, "".join(w + (". " if k % 9 == 8 else " ") for k, w in enumerate(words))))
        labels.append((i, 1, int(toxic)))
    return (spark.createDataFrame([*rows, (n, None), (n + 1, "")], "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {i: t for i, _, t in labels}, dict(rows))


def test_toxicity_of_documents_never_seen(spark):
    docs, labels, toxic, text = _labelled(spark)
    found = toxicity.toxicity_scores(docs, labels).collect()
    assert len(found) == 602 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id in toxic]
    assert len(unseen) > 80 and np.mean([r.predicted == toxic[r.doc_id] for r in unseen]) > 0.97
    spans = [(text[r.doc_id][s.start:s.end]) for r in unseen for s in r.offending if toxic[r.doc_id]]
    assert spans and np.mean([any(w in s for w in ("zounder", "qualkish", "xiffy")) for s in spans]) > 0.95


def test_toxicity_without_labels(spark):
    docs, labels, _, _ = _labelled(spark, 20)
    assert {r.predicted for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0}
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 22


def _pages(spark):
    long = "<p>" + "page text " * 40 + "é</p>"
    rows = [(i, f"https://example.org/{i}?a b", f"<html>{i}{long}") for i in range(5, 60)]
    rows += [(70, "u", long), (3, None, long), (71, "v\r\nWARC-Type: x", long), (72, "w", "tiny"), (73, "w", "tiny"),
             (74, "x", None), (75, "x", ""), (None, "y", long), (76, "z", "WARC/1.1\r\n\r\n" * 50_000), (70, "u", long)]
    return spark.createDataFrame(rows, "page_id long, url string, html string"), rows


def test_archives_round_trip(spark, scratch_dir):
    pages, rows = _pages(spark)
    path = scratch_dir + "/archives"
    warc.write_archives(pages.coalesce(2), path)
    first: dict = {}
    for i, _, html in rows:
        if len((html or "").encode()) >= 100 and i is not None:
            first[html] = min(i, first.get(html, i))
    expected = []
    for i, _, html in rows:
        data, of = (html or "").encode(), first.get(html)
        again = i is not None and of is not None and i > of
        expected.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", of if again else None))
    assert Counter(map(tuple, warc.read_archives(spark, path).drop("url").collect())) == Counter(expected)


def test_archives_of_an_empty_table(spark, scratch_dir):
    pages, _ = _pages(spark)
    warc.write_archives(pages.limit(0), scratch_dir + "/none")
    assert warc.read_archives(spark, scratch_dir + "/none").isEmpty()


def test_records_are_frames_of_their_own():
    made = [f"record {i} with much shared text {i * 7919 % 1000} and more shared text".encode() * 3 for i in range(5000)]
    frames = list(warc.compressed(iter(made)))
    assert frames[0][:4] == (0x184D2A5D).to_bytes(4, "little") and len(frames) == len(made)
    size = int.from_bytes(frames[0][4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(frames[0][8:8 + size]))
    assert reader.decompress(frames[4000]) == made[4000]


@pytest.mark.parametrize("text", ["", "no end", "A. B! C?\nD"])
def test_sentences_cover_all_words(text):
    assert sum((w for _, _, w in toxicity.sentences(text)), []) == text.lower().replace(".", "").replace(
        "!", "").replace("?", "").split()
