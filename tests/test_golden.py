"""Hand-sized statuses through documents, radius filters, the place join and rankings.

All rows are made up for the test: points at a report centre, on the antimeridian, near
a pole and without coordinates, an id above 2^53, a literal '(null)' token, repeated
and case-variant tags.
"""

import pytest
from pyspark.sql import functions as F

from geotrends.operators.documents import to_docs
from geotrends.operators.nearby import docs_near_places, near_docs
from geotrends.plans import reports
from geotrends.schemas import PLACES, STATUSES

GOLDEN = [
    (1, "hello spark", ["spark", "data"], (37.7749, -122.4194)),
    (2, "hello  world ", [], (37.8044, -122.2712)),
    (3, "no place", ["spark"], None),
    (4, "far away", ["spark"], (40.7128, -74.006)),
    (5, "(null) Hello", ["Spark", "spark", "spark"], (37.7749, -122.4194)),
    (6, "east", ["edge"], (0.0, 179.9)),
    (7, "west", ["edge"], (0.0, -179.9)),
    (8, "pole", ["ice"], (89.9, 180.0)),
    (9007199254740993, "", [], (0.0001, 37.0)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, None, None, 1, t, h, None if g is None else {"lat": g[0], "lon": g[1]}, "en")
            for i, t, h, g in GOLDEN]
    return to_docs(spark.createDataFrame(rows, STATUSES))


def ids(df):
    return sorted(r.docid for r in df.select("docid").collect())


def test_documents(docs):
    got = {r.docid: (r.message, r.hashTags, r.location) for r in docs.collect()}
    assert got["9007199254740993"] == ("", "", "1.0E-4,37.0")
    assert got["3"] == ("no place", "spark", None)
    assert got["5"] == ("(null) Hello", "Spark spark spark", "37.7749,-122.4194")
    assert got["2"][1] == ""


@pytest.mark.parametrize("centre,km,expected", [
    ((37.7749, -122.4194), 50, ["1", "2", "5"]),
    ((37.7749, -122.4194), 0, ["1", "5"]),
    ((0.0, 180.0), 20, ["6", "7"]),
    ((89.9, 0.0), 30, ["8"]),
    ((0.0, 0.0), 20100, ["1", "2", "4", "5", "6", "7", "8", "9007199254740993"]),
])
def test_radius(docs, centre, km, expected):
    assert ids(near_docs(docs, *centre, km)) == expected


def test_place_join_matches_radius(spark, docs):
    places = spark.createDataFrame([
        (1, "sf", 37.7749, -122.4194, 50.0), (2, "sf0", 37.7749, -122.4194, 0.0),
        (3, "dateline", 0.0, 180.0, 20.0), (4, "pole", 89.9, 0.0, 30.0), (5, "earth", 0.0, 0.0, 20100.0),
        (6, "bad lat", 95.0, 0.0, 10.0), (7, "bad km", 0.0, 0.0, -1.0), (8, "nan", float("nan"), 0.0, 1.0),
        (9, "no km", 0.0, 0.0, None), (10, "inf km", 0.0, 0.0, float("inf")),
    ], PLACES)
    pairs = docs_near_places(docs, places)
    got = {}
    for r in pairs.collect():
        got.setdefault(r.place_id, []).append(r.docid)
    assert {k: sorted(v) for k, v in got.items()} == {
        1: ["1", "2", "5"], 2: ["1", "5"], 3: ["6", "7"], 4: ["8"],
        5: ["1", "2", "4", "5", "6", "7", "8", "9007199254740993"],
    }
    counts = {r.place_id: (r.n_rows, r.n_docids) for r in reports.nearby_counts_per_place(docs, places).collect()}
    assert counts == {1: (3, 3), 2: (2, 2), 3: (2, 2), 4: (1, 1), 5: (8, 8)}


def test_rankings(docs):
    near = near_docs(docs, 37.7749, -122.4194, 50)
    tags = [(r.tag, r.cnt) for r in reports.top_tags(near).collect()]
    assert tags == [("spark", 3), ("", 1), ("Spark", 1), ("data", 1)]
    words = [(r.word, r.cnt) for r in reports.top_words(near).collect()]
    assert words == [("spark", 4), ("", 2), ("37.7749,-122.4194", 2), ("hello", 2), ("1", 1), ("2", 1),
                     ("37.8044,-122.2712", 1), ("5", 1), ("Hello", 1), ("Spark", 1), ("data", 1), ("world", 1)]


def test_location_report_sections(docs):
    report = reports.location_report(docs, 37.7749, -122.4194, 50)
    lines = {(r.section, r.pos): r.line for r in report.collect()}
    assert lines[("top tags", 1)] == "spark,3"
    assert lines[("top words", 3)] == "37.7749,-122.4194,2"
    assert lines[("top NC", 3)] == "37.7749,-122.4194"
    assert len([k for k in lines if k[0] == "top NC"]) == 12


def test_null_hashtags_count_as_empty_tag(spark):
    docs = spark.createDataFrame([("1", "m", None, "1.0,1.0"), ("2", "m", "   ", "1.0,1.0")],
                                 "docid string, message string, hashTags string, location string")
    assert [(r.tag, r.cnt) for r in reports.tag_counts(docs).collect()] == [("", 1)]
    words = {r.word: r.cnt for r in reports.word_counts(docs).collect()}
    assert "" not in words and words["m"] == 2


def test_preview_lines(docs):
    lines = reports.preview_lines(docs.where(F.col("docid") == "3"), 5)
    assert sorted(lines) == ["docid:3", "hashTags:spark", "message:no place"]


def test_drop_empty_and_extra_predicate(docs):
    near = near_docs(docs, 37.7749, -122.4194, 50, query=F.col("message").contains("hello"))
    assert ids(near) == ["1", "2"]
    tags = [(r.tag, r.cnt) for r in reports.top_tags(near, drop_empty=True).collect()]
    assert tags == [("data", 1), ("spark", 1)]
