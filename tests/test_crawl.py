"""Trees, crawls, saved tables and the page stream on small inputs whose answers are known."""

from __future__ import annotations

import glob
import json
import os
from datetime import datetime, timedelta

import numpy as np
import pytest

from cragweave.functions.parsing import coordinate_columns
from cragweave.operators import joins, recommend
from cragweave.plans import catalog
from cragweave.streaming.pages import run_page_store

T0 = datetime(2020, 1, 1)
PAGE = "href string, url string, fetched_at timestamp, status int, html string"


def _area(links: list[str], kind: str = "Area", name: str = "Spot") -> str:
    items = "".join(f'<a href="/v/x/{i}">x</a>' for i in links)
    return (f'<html><body><div id="viewerLeftNavColContent">{items}</div><h1>{name}&nbsp;</h1>'
            f'<div id="youContainer">You &amp; This {kind}</div></body></html>')


def test_page_stream_goes_on_after_a_lost_commit(spark, scratch_dir):
    source, target = scratch_dir + "/fetches", scratch_dir + "/store"
    rows = [("a", "u", T0, 200, "old"), ("a", "u", T0, 200, "old"), ("b", "u", T0, 404, None),
            ("a", "u", T0 + timedelta(days=2), 500, ""), ("a", "u", T0 + timedelta(days=1), 200, "new")]
    for row in rows[:3]:
        spark.createDataFrame([row], PAGE).coalesce(1).write.mode("append").parquet(source)
    run_page_store(spark, source, target)
    last = max(glob.glob(target + "/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for name in (os.path.basename(last), f".{os.path.basename(last)}.crc"):  # as if the run had stopped before it
        os.rename(f"{target}/checkpoint/commits/{name}", f"{scratch_dir}/lost-{name}")
    for row in rows[3:]:
        spark.createDataFrame([row], PAGE).coalesce(1).write.mode("append").parquet(source)
    for _ in range(2):
        found = [tuple(r) for r in run_page_store(spark, source, target).collect()]
        assert found == [("a", T0 + timedelta(days=1), "new", 3, 500)]


def test_history_of_versions(spark, small_dir):
    rows = {}
    for r in spark.read.parquet(f"{small_dir}/destinations.parquet").collect():
        rows.setdefault(r.href, {})[r.scraped_at] = r.asDict()
    number = lambda x: None if x is None else float(x)
    expected = set()
    for href, versions in rows.items():
        times, before = sorted(versions), None
        for t, until in zip(times, [*times[1:], None]):
            now = versions[t]
            changed = [c for c in sorted(now) if before and c != "scraped_at" and now[c] != before[c]]
            votes = [number(v["starvotes"]) for v in (now, before or {"starvotes": None})]
            expected.add((href, t, until, tuple(changed), None if None in votes else votes[0] - votes[1]))
            before = now
    found = {(r.href, r.valid_from, r.valid_to, tuple(r.changed), r.votes_gained)
             for r in catalog.destination_history(spark, small_dir).collect()}
    assert found == expected and any(c for _, _, _, c, _ in found)


def test_coordinates_need_two_pieces(spark):
    rows = spark.createDataFrame([(t,) for t in ["39.7, -105", "39.7,-105", "39.7", "see map", "x, 5", None]], "c string")
    assert [tuple(r) for r in rows.select(*[v.alias(k) for k, v in coordinate_columns("c").items()]).collect()] == [
        (39.7, -105.0), (39.7, -105.0), (None, None), (None, None), (None, 5.0), (None, None)]


@pytest.fixture()
def tiny_cells(monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 60)
    monkeypatch.setattr(joins, "SLICE_ROWS", 3)
