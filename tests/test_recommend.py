"""Recommendation: the vectorised top-k against the expression scorer and the worked case."""

import pytest
from pyspark.sql import functions as F

from cragweave.operators import recommend as rec

FEATURE_SCHEMA = ("href string, boulder int, sport int, trad int, aid int, alpine int, ice int, "
                  "feet double, pitches double, grade double, stars double, votes double, vec array<double>")


def test_worked_case(spark):
    rows = [("1", 0, 0, 1, 0, 0, 0, 1.0, 1.0, 1 / 3, 1 / 3, 1 / 3, [1.0, 0.0]),
            ("2", 0, 0, 1, 0, 0, 0, 1.0, 1.0, 2 / 3, 1.0, 1.0, [1.0, 0.0]),
            ("3", 1, 0, 0, 0, 0, 0, None, None, 1.0, 2 / 3, 2 / 3, [0.0, 1.0])]
    f = spark.createDataFrame(rows, FEATURE_SCHEMA)
    origins = rec.origin_features(f, spark.createDataFrame([("1",)], "href string"), 21)
    got = rec.with_best(rec.block_top_k(f, origins, rec.CATALOG_WEIGHTS)).orderBy("rank").collect()
    assert [r.href for r in got] == ["2", "1", "3"]
    assert [r.best for r in got] == [100, 88, 22]
    assert got[0]["sum"] == pytest.approx(78.0) and got[2]["sum"] == pytest.approx(17.333333, abs=1e-6)
    brute = rec.recommend(f, spark.createDataFrame([("1",)], "href string"), 20).orderBy("rank").collect()
    assert [(r.href, r.best) for r in brute] == [(r.href, r.best) for r in got]


def test_asymmetric_similarity_case(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.5, 0.7), (0.5, 0.3)], "i double, c double")
    got = [r.s for r in df.select(rec.asymmetric_similarity(F.col("i"), F.col("c")).alias("s")).collect()]
    assert got == pytest.approx([1.0, 0.32768, 0.64])
