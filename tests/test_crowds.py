"""Crowds around points against plain searches, and what finding hot spots writes."""

import random
from pathlib import Path

import numpy as np

from geotrends.operators import crowds
from geotrends.plans.hot_spots import hot_spots
from tests.test_moves_and_nearest import km


def test_counts_match_distances_also_of_a_tight_group_at_the_edge(monkeypatch):
    monkeypatch.setattr(crowds, "MEASURED_AT_ONCE", 500)
    r = np.random.default_rng(3)
    up = crowds.EARTH_RADIUS_KM
    spread = r.uniform(-25, 25, (2, 3000))
    tight = np.array([[10.0], [0.0]]) + r.normal(0, 0.01, (2, 1000))
    x, y = np.concatenate([spread, tight], axis=1)
    others = np.stack([x, np.sqrt(up ** 2 - x ** 2 - y ** 2), y])
    centres = np.concatenate([[[0.0], [up], [0.0]], others[:, ::7]], axis=1)
    n = r.integers(1, 9, x.size)
    apart = ((centres[:, :, None] - others[:, None, :]) ** 2).sum(axis=0)
    for reach in (0.5, 10.0, 60.0):
        assert (crowds.within(centres, others, n, reach) == ((apart <= reach ** 2) * n).sum(axis=1)).all()


def test_crowds_are_the_same_when_blocks_are_counted_in_parts(spark):
    r = random.Random(5)
    points = {(round(lat + r.uniform(-0.2, 0.2), 3), round(r.uniform(-0.2, 0.2), 3)): r.randint(1, 5) for lat in (0.0, 60.0) for _ in range(250)}
    points |= {(round(r.uniform(89.9, 90), 3), round(r.uniform(-180, 180), 3)): 2 for _ in range(60)}
    want = {p: sum(n for q, n in points.items() if km(p, q) <= 10) for p in points}
    rows = spark.createDataFrame([(*p, n) for p, n in points.items()], "lat double, lon double, n long")
    for most_points in (40, 100_000):
        got = crowds.crowded(rows, 10.0, 60, most_points).collect()
        assert sorted(((x.lat, x.lon), x.crowd) for x in got) == sorted((p, c) for p, c in want.items() if c >= 60)


def test_many_near_points_are_not_written_as_pairs(spark):
    r = random.Random(6)
    docs = spark.createDataFrame([(f"{r.uniform(0, 0.5):.5f},{r.uniform(0, 0.5):.5f}",) for _ in range(5000)], "location string")
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def written() -> int:
        return sum(p.stat().st_size for p in folder.rglob("part-*"))

    before = written()
    assert [x.n_rows for x in hot_spots(docs).collect()] == [5000]
    assert written() - before < 400 * 5000
