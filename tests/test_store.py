"""One document store through appends, compaction and replacement; rankings by author."""

import pytest

from geotrends.plans import maintenance, reports
from geotrends.schemas import STATUSES
from geotrends.sources.tables import DocStore, WriteStore

DOC = "docid string, message string, hashTags string, location string"


def rows(spark, *ids):
    return spark.createDataFrame([(i, f"text {i}", "", None) for i in ids], DOC)


def ids(df):
    return sorted(r.docid for r in df.collect())


def test_appends_after_compaction_keep_all_rows(spark, tmp_path):
    store = DocStore(spark, str(tmp_path / "a")).create()
    assert spark.read.parquet(store.path).columns[:5] == ["docid", "message", "hashTags", "location", "write_id"]
    store.append(rows(spark, "1", "2"), "live-0")
    store.append(rows(spark, "3"), "live-1")
    maintenance.compact_docs(store.read(), str(tmp_path / "b"))
    compacted = DocStore(spark, str(tmp_path / "b"))
    compacted.append(rows(spark, "4"), "live-2")
    compacted.append(rows(spark, "3"), "live-1")  # a repeated micro-batch
    assert ids(compacted.read()) == ["1", "2", "3", "4"]
    assert ids(compacted.read_writes("live-1")) == ["3"]
    assert ids(compacted.read_prefix("live-")) == ["1", "2", "3", "4"]


def test_rows_with_their_own_write_ids_are_not_stored_again_after_compaction(spark, tmp_path):
    tagged = rows(spark, "1", "2", "3").selectExpr("*", "concat('round-', docid) AS write_id")
    DocStore(spark, str(tmp_path / "a")).append(tagged.where("docid < 3"))
    maintenance.compact_docs(DocStore(spark, str(tmp_path / "a")).read(), str(tmp_path / "b"))
    compacted = DocStore(spark, str(tmp_path / "b"))
    compacted.append(tagged)
    assert ids(compacted.read()) == ["1", "2", "3"]
    with pytest.raises(ValueError):
        maintenance.backfill_docs(spark.createDataFrame([], STATUSES), compacted, "round-1")


def test_a_rerun_without_rows_clears_its_write_id(spark, tmp_path):
    store = WriteStore(spark, str(tmp_path / "a"))
    store.append(rows(spark, "1"), "x")
    store.append(rows(spark, "2"), "y")
    store.append(rows(spark), "x")
    assert ids(store.read()) == ["2"]


def test_top_tags_of_each_author(spark):
    # A busy account that posts one tag, and a quiet one; made up for the test.
    near, far = (37.7749, -122.4194), (0.0, 0.0)
    posts = [(1, ["spam"], near)] * 500 + [(1, ["a", "b"], near), (2, ["b", "a"], near), (2, ["a"], near), (2, ["z"], far), (3, None, near)]
    statuses = spark.createDataFrame(posts, "user_id long, hashtags array<string>, geo struct<lat:double,lon:double>")
    got = [tuple(r) for r in reports.top_tags_per_user_nearby(statuses, k=2).orderBy("user_id", "rank").collect()]
    assert got == [(1, 1, "spam", 500), (1, 2, "a", 1), (2, 1, "a", 2), (2, 2, "b", 1), (3, 1, "", 1)]
