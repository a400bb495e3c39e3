"""Reports, search, pages, trees, names, SVD and the page store."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from cragweave.operators import  sequences, text
from cragweave.plans import names, reports as R
from cragweave.streaming.pages import read_page_store, upsert_pages
from tests.oracle import assert_same, duck


def test_timeline_matches_sql(spark, small_dir):
    assert_same(R.first_ascent_timeline(spark, small_dir), duck(small_dir), R.FIRST_ASCENT_TIMELINE_SQL)


def test_median_matches_numpy(spark, small_dir):
    got = R.median_grade(spark, small_dir).first()["median"]
    vals = [v for r in R._grades(spark, small_dir).collect() for v in (r.rateFloatYDS, r.rateFloatHueco)
            if v is not None]
    assert got == pytest.approx(float(np.median(vals)))


def _doc(href, kids=()):
    d = {"href": href, "name": href.upper(), "is_area": bool(kids), "is_route": not kids}
    if kids:
        d["children"] = list(kids)
    return d


def test_windows_offsets(spark):
    # 31-character corpus: names of 9 and 21 characters plus two newlines
    names = spark.createDataFrame([("a" * 9,), ("b" * 20,)], "name string")
    vocab = sequences.char_vocabulary(names)
    assert vocab.first()["corpus_length"] == 31
    w = sequences.windows(names, vocab, 24, 3).orderBy("offset").collect()
    assert [r.offset for r in w] == [0, 3, 6]
    ids = {r.char: r.char_id for r in vocab.collect()}
    assert w[0].context[:9] == [ids["a"]] * 9 and w[0].context[9] == ids["\n"]
    assert w[2].target == ids["\n"] and w[2].context[-1] == ids["b"]


def test_count_model_sums_to_one(spark):
    names = spark.createDataFrame([("ab",), ("ac",)], "name string")
    m = sequences.next_char_counts(names, 3, 0.8)
    sums = {r.context: r.s for r in m.groupBy("context").agg(F.sum("q").alias("s")).collect()}
    assert all(abs(v - 1) < 1e-12 for v in sums.values())
    row = m.filter((F.col("context") == "\n\na") & (F.col("next_char") == "b")).first()
    assert row.p == pytest.approx(0.5) and row.q == pytest.approx(0.5)


def test_page_store_keeps_latest_good(spark, scratch_dir):
    import datetime as dt
    t = [dt.datetime(2020, 1, d) for d in (1, 2, 3)]
    rows = [("a", t[0], 200, "<p>1</p>"), ("a", t[0], 200, "<p>1</p>"), ("a", t[1], 500, None),
            ("a", t[2], 200, ""), ("b", t[0], 404, None)]
    df = spark.createDataFrame(rows, "href string, fetched_at timestamp, status int, html string")
    upsert_pages(df, scratch_dir)
    got = read_page_store(spark, scratch_dir).collect()
    assert len(got) == 1 and got[0].href == "a" and got[0].html == "<p>1</p>"
    assert got[0].n_fetches == 3 and got[0].last_status == 200


def test_keyword_variant_all_terms_ascending_ties(spark):
    w = spark.createDataFrame([("1", "crack", 0.5), ("1", "roof", 0.5), ("1", "slab", 0.7)],
                              "href string, term string, weight double")
    docs = spark.createDataFrame([("1",)], "href string")
    r = text.ranked_terms(w, docs, top=None, sep=" ", ties_descending=False).first()
    assert r.tokens == ["slab", "crack", "roof"] and r.keyword == "slab crack roof"


def test_shifted_target_windows(spark):
    names = spark.createDataFrame([("abcd",), ("efg",)], "name string")
    vocab = sequences.char_vocabulary(names)
    ids = {r.char: r.char_id for r in vocab.collect()}
    # the corpus "abcd\nefg\n" has 9 characters: windows of 3 plus one need s + 3 < 9
    w = sequences.windows(names, vocab, 3, 3, shifted_targets=True).orderBy("offset").collect()
    assert [r.offset for r in w] == [0, 3]
    assert w[0].context == [ids["a"], ids["b"], ids["c"]] and w[0].target == [ids["b"], ids["c"], ids["d"]]


def test_every_name_seed_is_continued(spark, small_dir):
    seeds = {r.seed_id: r.seed for r in spark.read.parquet(f"{small_dir}/name_seeds.parquet").collect()}
    found = names.generate_names(spark, small_dir).collect()
    assert sorted(r.seed_id for r in found) == sorted(seeds)
    assert all(r.name.startswith(" ".join(seeds[r.seed_id].lower().split())) and r.name for r in found)


def test_odd_name_seeds(spark):
    model = sequences.next_char_counts(spark.createDataFrame([("red rock",)], "name string"))
    seeds = {1: "", 2: None, 3: "  RED  ", 4: "r\u00e9ed", 5: "zzz", 6: "red", 7: "red"}
    found = sequences.continue_seeds(model, spark.createDataFrame(list(seeds.items()), "seed_id long, seed string"))
    assert dict(map(tuple, found.collect())) == {1: "red rock", 2: "red rock", 3: "red rock", 4: "r\u00e9ed rock", 5: "zzz",
                                                 6: "red rock", 7: "red rock"}
