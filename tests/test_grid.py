"""Pair scoring copies its rows seldom."""

import pandas as pd

from cragweave.operators.joins import scoring_grid


def test_rows_are_not_copied_for_a_few_thousand_others(spark):
    rows = spark.range(100).selectExpr("id AS href")
    others = spark.range(10_000).selectExpr("id AS query_id")

    def sizes(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n_left": [len(left)], "pairs": [len(left) * len(right)]})

    got = scoring_grid(rows, "href", others, "query_id").applyInPandas(sizes, "n_left long, pairs long").toPandas()
    assert got["n_left"].sum() == 100
    assert got["pairs"].sum() == 100 * 10_000
