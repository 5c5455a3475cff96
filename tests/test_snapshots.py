"""A store that is compacted while it is written, and one that follows a feed of changes."""

import tempfile
from datetime import datetime, timedelta

import pytest
from geotrends.schemas import CHANGES
from geotrends.streaming import changes
from tests.test_store import ids, rows


def test_newest_version_shows_in_any_order_of_landing(spark):
    """Made-up versions: edits, a deletion, a late older version, ties and a redelivery."""
    t = datetime(2024, 5, 1)

    def version(i, minutes, text, deleted=False):
        at = t + timedelta(minutes=minutes)
        return (i, t, at, 1, text, None if deleted else ["a", None, "b"], None, "en", at, deleted)

    landed = [[version(1, 0, "one"), version(2, 0, "two"), version(5, 9, None, True)],
              [version(1, 5, "one, edited"), version(2, 7, None, True), version(4, 1, "b"), version(4, 1, "c"), version(4, 1, None)],
              [version(2, 3, "late"), version(1, 5, "one, edited"), version(6, 1, "x"), version(6, 1, None, True)]]
    docs = rows(spark, "1", "+2", "02", " 2", "3", "99999999999999999999", "5")
    want = ["1 one, edited a b", "4 c a b", *[f"{i} text {i} " for i in (" 2", "3", "99999999999999999999")]]
    for order in ([0, 1, 2], [2, 1, 0]):
        folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
        store = changes.VersionStore(spark, folder + "/versions")
        for part in order:
            spark.createDataFrame(landed[part], CHANGES).coalesce(1).write.mode("append").parquet(folder + "/landing")
            changes.follow_changes(spark, folder + "/landing", store, folder + "/checkpoint", available_now=True).awaitTermination()
            now = changes.current_docs(docs, store.read())
            assert now.where("docid IN ('1', '4', '6')").count() == now.where("docid IN ('1', '4', '6')").select("docid").distinct().count()
        got = sorted(f"{r.docid} {r.message} {r.hashTags}" for r in changes.current_docs(docs, store.read()).collect())
        assert got == sorted(want)
