"""The merged catalog, neighbouring areas, enriched rows and trending requests."""

import os
from datetime import date, datetime

import numpy as np
import pytest

from cragweave.operators import nearest
from cragweave.plans import  places, text
from cragweave.streaming import requests
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(places.nearby_areas, places.NEARBY_AREAS_SQL),
                                     (requests.trending_destinations, requests.TRENDING_DESTINATIONS_SQL)])
def test_job_matches_sql(spark, scale, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), duck(base), sql)


def test_nearest_places_equal_brute_force_across_all_cell_widths(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_POINTS", 8)
    rng = np.random.default_rng(3)
    town = np.round(rng.normal([46, 7], 0.01, (60, 2)), 3)
    spread = np.column_stack([rng.uniform(-90, 90, 25), rng.uniform(-180, 180, 25)])
    at = np.vstack([town, spread, [[10, 179.5], [10, -179.5], [90, 0], [90, 120]], np.full((15, 2), 5.0)])
    rows = [(f"{i:03}", f"n{i}", float(a), float(b)) for i, (a, b) in enumerate(at)]
    got = nearest.nearest_places(spark.createDataFrame(rows, "id string, name string, lat double, lon double"), 4)
    lat, lon = np.radians(at).T
    h = (np.sin((lat[:, None] - lat) / 2) ** 2
         + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2)
    km = np.round(2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(h))), 6)
    want = {(rows[i][0], rank + 1): rows[j][0] for i in range(len(rows))
            for rank, j in enumerate(sorted((j for j in range(len(rows)) if j != i), key=lambda j: (km[i, j], j))[:4])}
    assert {(r["id"], r["rank"]): r["near_id"] for r in got.collect()} == want


def test_nearest_places_of_none_and_of_one(spark):
    schema = "id string, name string, lat double, lon double"
    assert nearest.nearest_places(spark.createDataFrame([], schema)).count() == 0
    assert nearest.nearest_places(spark.createDataFrame([("a", None, 1.0, 2.0)], schema)).count() == 0


def test_requests_count_once_however_often_the_stream_runs(spark, scratch_dir):
    schema = "request_id long, href string, requested_at timestamp"
    source, target = f"{scratch_dir}/in", f"{scratch_dir}/out"
    names = spark.createDataFrame([("1", "One"), ("2", "Two")], "href string, name string")
    may, june = datetime(2020, 5, 31, 23, 59), datetime(2020, 6, 1)

    def run(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        found = requests.most_requested(requests.count_requests(spark, source, target), names)
        return sorted(tuple(r) for r in found.collect())

    first = run([(1, " 1", may), (2, "2\t", may), (3, "2", june), (4, "unknown", june)])
    assert first == [(date(2020, 5, 1), 1, "1", "One", 1), (date(2020, 5, 1), 2, "2", "Two", 1), (date(2020, 6, 1), 1, "2", "Two", 1)]
    requests.add_requests(spark.read.parquet(source), f"{target}/requests")  # a batch repeated after a stop
    late = run([(2, "2", may), (5, "2", may)])
    assert late[:2] == [(date(2020, 5, 1), 1, "2", "Two", 2), (date(2020, 5, 1), 2, "1", "One", 1)]
