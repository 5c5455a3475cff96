"""Shards by histogram sort: whole, gapless and near-equal."""

from collections import defaultdict

from pyspark.sql import functions as F

from geotrends.llm.sharding import shard_by_bytes
from tests.llm.rows import clashing, documents, odd_texts, prose


def by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    return shards


def test_shards_are_near_equal_and_gapless(spark):
    texts = [prose(i, 5 + (i * 37) % 200) for i in range(3000)]
    docs = documents(spark, texts)
    for shards in (1, 7, 20):
        found = by_shard(shard_by_bytes(docs, shards).collect())
        assert sorted(found) == list(range(shards))
        sizes = [sum(r["size"] for r in rows) for rows in found.values()]
        largest = max(len(t) for t in texts) + 16
        assert max(sizes) - min(sizes) <= 2 * largest
        for rows in found.values():
            assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        assert sorted(r["doc_id"] for rows in found.values() for r in rows) == sorted(r.doc_id for r in docs.collect())


def test_odd_rows_ties_and_clashing_names(spark):
    docs = clashing(documents(spark, odd_texts() * 3), "sort_key", "piece", "first_slot", "shard", "size")
    docs = docs.union(docs.where("doc_id % 2 = 0")).union(docs.where("n_chars < 90").withColumn("doc_id", F.lit(None).cast("long")))
    rows = shard_by_bytes(docs, 5).collect()
    assert len(rows) == docs.count()
    assert all(r["size"] == len((r.text or "").encode()) + 16 for r in rows)
    for own in by_shard(rows).values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    assert shard_by_bytes(docs.limit(0), 5).count() == 0
