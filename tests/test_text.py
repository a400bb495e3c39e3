"""Text features against plain SQL and the worked three-document case."""

import os

import pytest

from cragweave.operators import text
from cragweave.plans import text as T
from cragweave.sources.tables import row_count
from tests.oracle import assert_same, duck

SQL_CASES = ["term_counts", "learn_vocabulary", "tfidf_fixed_vocabulary", "query_idf_table",
             "rank_keywords"]


@pytest.mark.parametrize("name", SQL_CASES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_text_job_matches_sql(spark, name, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(T, name)(spark, base), duck(base), getattr(T, name.upper() + "_SQL"))


@pytest.fixture()
def three_docs(spark):
    docs = spark.createDataFrame([("1", "crack crack roof"), ("2", "crack slab"), ("3", "")],
                                 "href string, description string")
    vocab = spark.createDataFrame([(0, "crack"), (1, "roof"), (2, "slab"), (3, "jug")],
                                  "term_id int, term string")
    return docs, vocab


def test_tokens_fold_accents(spark):
    docs = spark.createDataFrame([("1", "Café a 5.10b top-rope")], "href string, description string")
    got = {r.term for r in text.term_counts(docs).collect()}
    assert got == {"cafe", "10b", "top", "rope", "cafe 10b", "10b top", "top rope"}


def test_tfidf_worked_case(spark, three_docs):
    docs, vocab = three_docs
    counts = text.term_counts(docs)
    w = {(r.href, r.term): r.weight for r in text.tfidf(counts, vocab, row_count(docs)).collect()}
    assert w[("1", "crack")] == pytest.approx(0.835592, abs=1e-6)
    assert w[("1", "roof")] == pytest.approx(0.549351, abs=1e-6)
    assert w[("2", "crack")] == pytest.approx(0.605349, abs=1e-6)
    assert w[("2", "slab")] == pytest.approx(0.795961, abs=1e-6)
    assert not any(k[0] == "3" for k in w)
    s = {(r.href, r.term): r.weight
         for r in text.tfidf(counts, vocab, row_count(docs), sublinear=True).collect()}
    assert s[("1", "crack")] == pytest.approx(0.789807, abs=1e-6)
    assert s[("1", "roof")] == pytest.approx(0.613356, abs=1e-6)
    idf = {r.term: r.idf for r in text.query_idf(vocab, counts, row_count(docs)).collect()}
    assert idf["crack"] == pytest.approx(0.405465, abs=1e-6)
    assert idf["roof"] == pytest.approx(1.098612, abs=1e-6)
    assert idf["jug"] == pytest.approx(1.098612, abs=1e-6)


def test_keyword_ties_and_separator(spark):
    w = spark.createDataFrame([("1", "crack", 0.5), ("1", "roof", 0.5), ("1", "slab", 0.7)],
                              "href string, term string, weight double")
    docs = spark.createDataFrame([("1",), ("2",)], "href string")
    got = {r.href: (r.tokens, r.keyword) for r in text.ranked_terms(w, docs).collect()}
    assert got["1"] == (["slab", "roof", "crack"], "slab  roof  crack")
    assert got["2"] == ([], "")


def test_sparse_blend_case(spark):
    w = spark.createDataFrame([("p", "a", 1.0), ("c", "b", 1.0)], "href string, term string, weight double")
    parents = spark.createDataFrame([("p", None), ("c", "p")], "href string, parent_href string")
    got = {(r.href, r.term): r.weight for r in text.blend_sparse(w, parents).collect()}
    assert got[("c", "a")] == pytest.approx(0.525739, abs=1e-6)
    assert got[("c", "b")] == pytest.approx(0.850646, abs=1e-6)
    assert got[("p", "a")] == pytest.approx(1.0)


def test_term_list_round_trip(spark, small_dir, scratch_dir):
    from cragweave.sources.tables import vocabulary
    back = T.term_list_io(spark, small_dir, scratch_dir + "/vocab")
    want = vocabulary(spark, small_dir)
    assert sorted(back.collect()) == sorted(want.collect())
    folder = os.path.join(scratch_dir, "vocab", os.listdir(scratch_dir + "/vocab")[0])
    lines = open([os.path.join(folder, f) for f in os.listdir(folder)
                  if f.startswith("part-")][0]).read().split("\n")
    assert lines[:3] == [r.term for r in want.orderBy("term_id").limit(3).collect()]


def test_cooccurrence_matches_brute_force(spark):
    w = spark.createDataFrame([("1", "a", 0.6), ("1", "b", 0.8), ("2", "a", 1.0)],
                              "href string, term string, weight double")
    got = {(r.term_a, r.term_b): r.value for r in text.cooccurrence(w).collect()}
    assert got == pytest.approx({("a", "a"): -(0.36 + 1.0), ("a", "b"): -0.48, ("b", "b"): -0.64})


def test_terms_are_counted_within_their_row(spark):
    docs = spark.createDataFrame([("1", "to be or not to be"), ("2", None), ("3", ""), (None, "One one ONE"), ("5", "a b")],
                                 "href string, description string")
    counts = text.term_counts(docs)
    assert "Aggregate" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.href, r.term, r.n) for r in counts.collect()} == {
        ("1", "to", 2), ("1", "be", 2), ("1", "or", 1), ("1", "not", 1), ("1", "to be", 2), ("1", "be or", 1), ("1", "or not", 1),
        ("1", "not to", 1), (None, "one", 3), (None, "one one", 2)}


def test_terms_are_weighted_and_paired_within_their_row(spark, three_docs):
    docs, vocab = three_docs
    weights = text.document_weights(text.document_terms(docs), vocab, row_count(docs), sublinear=True)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert not any(step in plan(text.by_term(weights)) for step in ["Window", "Aggregate", "Join"])
    assert "Join" not in plan(text.cooccurrence(weights))
    got = {r.href: {t.term: t.weight for t in r.terms} for r in weights.collect()}
    assert got["1"] == pytest.approx({"crack": 0.789807, "roof": 0.613356}, abs=1e-6)
    assert got["3"] == {}


def test_blending_shuffles_rows_and_not_terms(spark, three_docs):
    docs, vocab = three_docs
    weights = text.document_weights(text.document_terms(docs), vocab, row_count(docs))
    parents = spark.createDataFrame([("1", None), ("2", "1"), ("3", "1")], "href string, parent_href string")
    blended = text.blend_sparse(weights, parents)
    assert not any(step in blended._jdf.queryExecution().optimizedPlan().toString() for step in ["Window", "Aggregate", "Union"])
    got = {(r.href, r.term): r.weight for r in blended.collect()}
    own = {(r.href, r.term): r.weight for r in text.by_term(weights).collect()}
    # a row without terms of its own has its parent's, one without a parent keeps its own
    assert {t: w for (h, t), w in got.items() if h == "3"} == pytest.approx({t: w for (h, t), w in own.items() if h == "1"})
    assert {t: w for (h, t), w in got.items() if h == "1"} == pytest.approx({t: w for (h, t), w in own.items() if h == "1"})
