"""Impossible moves and nearest documents against plain Python on small made-up rows."""

import math
import random
from datetime import datetime, timedelta

import pytest

from geotrends.operators.moves import consecutive, impossible_moves
from geotrends.plans.nearest import nearest_docs_per_place


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, half)))


def test_impossible_moves_match_plain_python(spark):
    r, t = random.Random(2), datetime(2024, 1, 1)
    posts = [(i, t + timedelta(seconds=r.choice([0, 60, 3000, 9000]) * r.randrange(40)), 7 if i % 3 else r.randrange(4),
              (r.choice([37.7, 37.75, 40.7, -89.9]), r.choice([-122.4, -122.0, 179.9, -179.9]))) for i in range(400)]
    rows = [(i, at, user, point) for i, at, user, point in posts] + [(i, at + timedelta(days=1), user, (0.0, 0.0)) for i, at, user, _ in posts[:50]]
    rows += [(999, t, 7, None), (998, t, 7, (math.nan, 0.0)), (997, t, 7, (91.0, 0.0))]
    statuses = spark.createDataFrame(rows, "id long, created_at timestamp, user_id long, geo struct<lat:double,lon:double>")
    want = []
    for user in {p[2] for p in posts}:
        own = sorted((at, i, point) for i, at, u, point in posts if u == user)
        for (at, i, a), (later, j, b) in zip(own, own[1:]):
            far, seconds = km(a, b), (later - at).total_seconds()
            if far > 1 and far > 1000 * seconds / 3600:
                want.append((user, i, j, pytest.approx(far), seconds))
    got = sorted(tuple(x) for x in impossible_moves(statuses.repartition(5)).collect())
    assert got == sorted(want, key=lambda w: w[:3]) and len(got) > 50


def test_each_status_follows_the_one_before_it_after_one_exchange_of_all(spark):
    """Made-up statuses with null authors, times and ids, equal times and gaps of many hours."""
    r, t = random.Random(3), datetime(2024, 1, 1)
    rows = [(i, r.choice([None, 1, 2, 2, 2]), None if i % 11 == 0 else t + timedelta(minutes=r.randrange(0, 9000, 20)), float(i), 0.0) for i in range(400)]
    rows += [(None, 2, t + timedelta(minutes=40), 0.5, 0.5), (900, 3, t, 1.0, 1.0)]
    want = []
    for user in (None, 1, 2, 3):
        own = sorted((x for x in rows if x[1] == user), key=lambda x: (x[2] is not None, x[2] or t, x[0] is not None, x[0] or 0))
        want += [(user, a[0], b[0], b[3]) for a, b in zip(own, own[1:])]
    found = consecutive(spark.createDataFrame(rows, "id long, user_id long, created_at timestamp, lat double, lon double").repartition(5))
    got = [(x.user_id, x.before.id, x.after.id, x.after.lat) for x in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    sent = [line for line in plan if "Exchange hashpartitioning" in line]
    assert len([line for line in sent if "ReusedExchange" not in line]) == 2  # all by author and hour, then the ends by author


def test_nearest_documents_match_all_distances(spark):
    r = random.Random(4)
    spots = [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(300)] + [(48.85, 2.35)] * 200 + [(90.0, 10.0), (-90.0, 0.0), (10.0, 180.0)]
    docs = [(str(i % 400), f"{lat},{lon}") for i, (lat, lon) in enumerate(spots)] + [("bad", "x"), ("none", None)]
    centres = [(1, 48.85, 2.35, None), (2, 90.0, 0.0, -1.0), (3, 0.0, -180.0, 5.0), (4, math.nan, 0.0, 5.0), (5, -75.0, 100.0, math.inf), (6, 91.0, 0.0, 1.0)]
    want = []
    for place, lat, lon, _ in centres:
        if -90 <= lat <= 90:
            best = {}
            for i, point in enumerate(spots):
                best[str(i % 400)] = min(best.get(str(i % 400), math.inf), round(km((lat, lon), point), 6))
            want += [(place, n, doc, pytest.approx(d, abs=2e-6)) for n, (d, doc) in enumerate(sorted((d, doc) for doc, d in best.items())[:40], 1)]
    places = spark.createDataFrame(centres, "place_id long, lat double, lon double, km double")
    found = nearest_docs_per_place(spark.createDataFrame(docs, "docid string, location string"), places)
    assert sorted(tuple(x) for x in found.collect()) == want
    few = nearest_docs_per_place(spark.createDataFrame(docs[:3], "docid string, location string"), places)
    assert few.count() == 12
    assert nearest_docs_per_place(spark.createDataFrame(docs[-2:], "docid string, location string"), places).count() == 0
