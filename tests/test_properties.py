"""Properties: the box never drops a match, the grid join equals brute force, counts add up."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geotrends.functions.geo import EARTH_RADIUS_KM, radius_box
from geotrends.operators.nearby import join_places
from geotrends.plans import reports
from geotrends.schemas import PLACES
from geotrends.sources.tables import read_table
from tests.conftest import data_root, no_broadcast


def haversine(lat, lon, lat0, lon0):
    a = (math.sin(math.radians(lat - lat0) / 2) ** 2
         + math.cos(math.radians(lat0)) * math.cos(math.radians(lat)) * math.sin(math.radians(lon - lon0) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, a)))


def in_box(box, lat, lon):
    if not box.lat_lo <= lat <= box.lat_hi:
        return False
    return box.lon_ranges is None or any(lo <= lon <= hi for lo, hi in box.lon_ranges)


lats = st.floats(-90, 90, allow_nan=False)
lons = st.floats(-180, 180, allow_nan=False)


@settings(max_examples=3000, deadline=None)
@given(lats, lons, st.floats(0, 3000, allow_nan=False), st.floats(0, 1), st.floats(0, 2 * math.pi))
def test_box_never_drops_a_point_in_the_radius(lat0, lon0, km, frac, bearing):
    # A point at distance frac * km along a bearing, built with the spherical direct formula.
    d = frac * km / EARTH_RADIUS_KM
    p0, l0 = math.radians(lat0), math.radians(lon0)
    p = math.asin(max(-1.0, min(1.0, math.sin(p0) * math.cos(d) + math.cos(p0) * math.sin(d) * math.cos(bearing))))
    lam = l0 + math.atan2(math.sin(bearing) * math.sin(d) * math.cos(p0), math.cos(d) - math.sin(p0) * math.sin(p))
    lat, lon = math.degrees(p), (math.degrees(lam) + 180) % 360 - 180
    if haversine(lat, lon, lat0, lon0) <= km:
        assert in_box(radius_box(lat0, lon0, km), lat, lon)


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(7)
    special = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (89.99, 179.99), (-0.0, 0.0)]
    points = special + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(3000)]
    centres = [(1, 0.0, 179.9, 300.0), (2, 89.5, 10.0, 200.0), (3, -89.9, -170.0, 50.0), (4, 10.0, 20.0, 0.0),
               (5, 0.0, 0.0, 20100.0), (6, 45.0, -179.5, 1500.0), (7, -30.0, 60.0, 2500.0)]
    centres += [(10 + i, rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(0, 4000)) for i in range(20)]
    pts = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(points)], "pid int, lat double, lon double")
    places = spark.createDataFrame([(i, "c", a, b, k) for i, a, b, k in centres], PLACES)
    got = {(r.place_id, r.pid) for r in join_places(pts, places).collect()}
    want = {(i, pid) for i, a, b, k in centres for pid, (lat, lon) in enumerate(points) if haversine(lat, lon, a, b) <= k}
    assert got == want
    # Too many centre cells to broadcast: the same pairs through a shuffle join.
    with no_broadcast(spark):
        shuffled = join_places(pts, places, broadcast_limit=0)
        assert {(r.place_id, r.pid) for r in shuffled.collect()} == want
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()


def test_counts_sum_to_token_total_and_ignore_partitioning(spark):
    docs = read_table(spark, f"{data_root()}/odd", "docs")
    counts = reports.word_counts(docs)
    total = counts.agg(F.sum("cnt")).first()[0]
    from geotrends.operators.tokens import word_tokens
    assert total == word_tokens(docs).count()
    again = reports.word_counts(docs.repartition(13, "message"))
    assert counts.exceptAll(again).count() == 0 and again.exceptAll(counts).count() == 0
