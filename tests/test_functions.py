"""Column helpers on hand-made edge cases (all inputs are made up for the test)."""

import math

import pytest
from pyspark.sql import functions as F

from geotrends.functions import (
    format_location,
    haversine_km,
    join_tags,
    key_hash_sampled,
    parse_id,
    parse_location,
    radius_box,
    split_tokens,
)


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col(schema.split()[0])).alias("r")).first().r


@pytest.mark.parametrize("text,tokens", [
    ("", [""]),
    (" ", []),
    ("   ", []),
    (" a", ["", "a"]),
    ("a  a ", ["a", "", "a"]),
    ("a\na", ["a\na"]),
    ("a\t b", ["a\t", "b"]),
    ("x y z", ["x y", "z"]),
    ("(null) Hello", ["(null)", "Hello"]),
])
def test_split_tokens(spark, text, tokens):
    assert one(spark, split_tokens, text) == tokens


@pytest.mark.parametrize("text,value", [
    ("12", 12), ("+12", 12), ("-3", -3), ("0012", 12), ("9223372036854775807", 9223372036854775807),
    ("", None), (" 12", None), ("12\n", None), ("1.5", None), ("abc", None), ("0x1f", None),
    ("9223372036854775808", None), ("１２", None), ("12 ", None),
])
def test_parse_id(spark, text, value):
    assert one(spark, parse_id, text) == value


@pytest.mark.parametrize("text,point", [
    ("1.0E-4,37.0", (0.0001, 37.0)),
    ("37.7749,-122.4194", (37.7749, -122.4194)),
    ("-0.0,180", (-0.0, 180.0)),
    ("+1e1,-1E+1", (10.0, -10.0)),
    ("90,-180", (90.0, -180.0)),
    ("abc", None), ("12.5", None), ("NaN,0", None), ("Infinity,0.0", None), ("91,0", None),
    ("1,2,3", None), (" 37.1,-122.2", None), ("37.1;-122.2", None), ("", None), (",", None),
    ("1E400,0", None), ("0,180.5", None),
])
def test_parse_location(spark, text, point):
    got = one(spark, parse_location, text)
    assert (None if got is None else (got.lat, got.lon)) == point


def test_format_location_uses_jvm_doubles(spark):
    rows = [((0.0001, 37.0),), ((-0.0, 1.2345678e7),), ((float("nan"), 1.0),), ((None, 1.0),), (None,)]
    df = spark.createDataFrame(rows, "geo struct<lat:double,lon:double>")
    got = [r.r for r in df.select(format_location(F.col("geo")).alias("r")).collect()]
    assert got == ["1.0E-4,37.0", "-0.0,1.2345678E7", "NaN,1.0", None, None]


def test_join_tags(spark):
    df = spark.createDataFrame([(["Spark", "spark", ""],), ([],), (None,), (["a b", "(null)"],)],
                               "t array<string>")
    got = [r.r for r in df.select(join_tags(F.col("t")).alias("r")).collect()]
    assert got == ["Spark spark ", "", "", "a b (null)"]


@pytest.mark.parametrize("a,b,km", [
    ((37.8044, -122.2712), (37.7749, -122.4194), 13.430),
    ((0.0, 179.9), (0.0, 180.0), 11.120),
    ((0.0, -179.9), (0.0, 180.0), 11.120),
    ((89.9, 180.0), (89.9, 0.0), 22.239),
])
def test_haversine_golden(spark, a, b, km):
    df = spark.createDataFrame([a], "lat double, lon double")
    got = df.select(haversine_km(F.col("lat"), F.col("lon"), *b).alias("d")).first().d
    assert round(got, 3) == km


def test_haversine_null_point_is_null(spark):
    df = spark.createDataFrame([(None, 1.0)], "lat double, lon double")
    assert df.select(haversine_km(F.col("lat"), F.col("lon"), 0.0, 0.0).alias("d")).first().d is None


def test_key_hash_matches_md5_rule(spark):
    import hashlib

    keys = ["2184114093537888256", "", "abc", "+12", "été"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.s for r in df.select("k", key_hash_sampled(F.col("k"), 42, 0.5).alias("s")).collect()}
    for k in keys:
        value = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16)
        assert got[k] == (value < 0.5 * 2**32)


def test_radius_box_rejects_bad_centres():
    for lat, lon, km in [(91, 0, 1), (0, 181, 1), (0, 0, -1), (math.nan, 0, 1), (0, 0, math.inf)]:
        with pytest.raises(ValueError):
            radius_box(lat, lon, km)


def test_radius_box_wraps_and_opens_at_poles():
    assert radius_box(0.0, 180.0, 20.0).lon_ranges[1][0] == -180.0
    assert radius_box(89.9, 0.0, 30.0).lon_ranges is None
    assert radius_box(0.0, 0.0, 20100.0).lon_ranges is None
