"""The inverted index in blocks against dense products."""

import numpy as np
import pandas as pd
import pytest

from cragweave.operators import joins

TERMS = 40


def made_up(rng, rows, most):
    terms = [None if i % 17 == 0 else rng.choice(TERMS, rng.integers(0, most), replace=False) for i in range(rows)]
    return terms, [None if t is None else np.round(rng.random(len(t)), 1) for t in terms]


def dense(terms, weights):
    out = np.zeros((len(terms), TERMS))
    for i, t in enumerate(terms):
        if t is not None:
            out[i, t] = weights[i]
    return out


def test_groups_that_return_every_pair_stay_small(spark):
    rows, queries = spark.range(20000).withColumnRenamed("id", "href"), spark.range(2000).withColumnRenamed("id", "query_id")
    pairs = joins.scoring_grid(rows, "href", queries, "query_id", every_pair=True).applyInPandas(
        lambda a, b: pd.DataFrame({"n": [len(a) * len(b)]}), "n long").collect()
    assert sum(r.n for r in pairs) == 20000 * 2000 and max(r.n for r in pairs) < 1_500_000
