"""Pages are parsed a bounded number at a time."""

import pandas as pd

from cragweave.operators.extract import PAGES_AT_ONCE, page_fragments


def test_large_batches_give_small_tables():
    n = 3 * PAGES_AT_ONCE + 1
    # pages made up for this test
    pages = pd.DataFrame({"href": [str(i) for i in range(n)], "fetched_at": pd.Timestamp("2020-01-01"),
                          "html": [f"<h1>Wall {i}</h1>" for i in range(n)]})
    parts = list(page_fragments(iter([pages])))
    assert max(map(len, parts)) <= PAGES_AT_ONCE
    got = pd.concat(parts)
    assert list(got["href"]) == list(pages["href"])
    assert list(got["h1"]) == [f"Wall {i}" for i in range(n)]
