"""Hot spots and sets of tags against plain searches over small made-up rows."""

import random
from itertools import combinations

import pytest

from geotrends.plans.hot_spots import hot_spots
from geotrends.plans.tag_sets import tag_sets
from tests.test_moves_and_nearest import km


def plain_spots(points, one_in):
    crowd = {p: sum(km(p, q) <= 10 for q in points) for p in set(points)}
    dense = {p for p, n in crowd.items() if n * one_in >= len(points)}
    spots = []
    while dense:
        todo, spot = [dense.pop()], set()
        while todo:
            at = todo.pop()
            spot.add(at)
            near = {q for q in dense if km(at, q) <= 10}
            dense -= near
            todo += near
        top = min(spot, key=lambda p: (-crowd[p], p))
        spots.append((*top, pytest.approx(max(km(top, p) for p in spot), abs=1e-9), crowd[top], sum(p in spot for p in points)))
    return sorted(spots, key=lambda s: s[:2])


def test_spots_match_all_pairs_also_at_poles_and_antimeridian(spark):
    r = random.Random(8)
    points = [(37.7, -122.4)] * 300
    for lat, lon, n, spread in [(37.75, -122.3, 200, 0.2), (0.0, 180.0, 60, 0.06), (0.0, -180.0, 60, 0.06), (51.5, 0.0, 150, 0.1), (-33.9, 151.2, 8, 0.01)]:
        points += [(lat + r.uniform(-spread, spread), max(-180.0, min(180.0, lon + r.uniform(-spread, spread)))) for _ in range(n)]
    points += [(89.95 + r.uniform(0, 0.05), r.uniform(-180, 180)) for _ in range(60)] + [(r.uniform(-80, 80), r.uniform(-180, 180)) for _ in range(200)]
    points += [(10.0 + i * 0.08, 20.0) for i in range(30) for _ in range(12)]  # a chain of points 9 km apart
    points += [(-0.0, 50.0)] * 20 + [(0.0, 50.0)] * 20
    docs = spark.createDataFrame([(f"{lat!r},{lon!r}",) for lat, lon in points] + [("x",), (None,)], "location string").repartition(6)
    want = plain_spots([(lat + 0.0, lon + 0.0) for lat, lon in points], 40)
    got = sorted(tuple(x) for x in hot_spots(docs, one_in=40).collect())
    assert got == want and len(got) >= 5
    assert hot_spots(docs.limit(0)).count() == 0


def plain_sets(baskets, least):
    sets = {}
    for size in range(2, 7):
        for basket in baskets:
            for items in combinations(sorted(basket), size):
                sets.setdefault(items, sum(set(items) <= b for b in baskets))
    sets = {s: n for s, n in sets.items() if n >= least}
    return sorted((" ".join(s), n) for s, n in sets.items() if not any(n == m and set(s) < set(t) for t, m in sets.items()))


@pytest.mark.parametrize("seed", range(3))
def test_tag_sets_match_plain_counts(spark, seed):
    r = random.Random(seed)
    names = ["a", "B", "é", "b", "z", "(null)", "q"]
    baskets = [{t for t in names if r.random() < 0.15 + 0.1 * names.index(t)} for _ in range(150)] + [{"spam", "buy", "now"}] * 80
    rows = [(" ".join([*b, *list(b)[:1], ""]),) for b in baskets] + [("",), (None,), (" ",)]
    got = tag_sets(spark.createDataFrame(rows, "hashTags string").repartition(4))
    assert sorted(tuple(x) for x in got.collect()) == plain_sets(baskets, 5)


def test_a_long_tag_list_used_often_is_one_set(spark):
    tags = " ".join(f"t{i:02}" for i in range(60))
    got = tag_sets(spark.createDataFrame([(tags,)] * 50 + [("t01 t02",)] * 9, "hashTags string")).collect()
    assert sorted((len(r.tags.split()), r.cnt) for r in got) == [(2, 59), (60, 50)]
    assert tag_sets(spark.createDataFrame([], "hashTags string")).count() == 0
