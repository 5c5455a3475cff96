"""Refresh laws: hits plus rejects equal the sample, retries are idempotent, replace keeps the rest."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geotrends.functions import key_hash_sampled, parse_id
from geotrends.operators.refresh import lookup_current
from geotrends.plans import refresh
from geotrends.sources.tables import DocStore, RecordRejectStore, RecordStore, RejectStore, read_table
from tests.conftest import data_root, no_broadcast


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    root = f"{data_root()}/{request.param}"
    return read_table(spark, root, "docs"), read_table(spark, root, "latest_statuses"), read_table(
        spark, root, "index_records")


def fresh(name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def test_hits_plus_rejects_equal_sample_and_retry_is_idempotent(spark, tables):
    docs, latest, _ = tables
    out = fresh("refresh")
    store, rejects = DocStore(spark, f"{out}/docs"), RejectStore(spark, f"{out}/rejects")
    first = refresh.refresh_docs(docs, latest, store, rejects, "r1", seed=42, fraction=0.1)
    sampled = docs.where(key_hash_sampled(F.col("docid"), 42, 0.1)).count()
    assert first.n_refreshed + first.rejects.count() == sampled
    assert len(first.preview) > 0
    ids = latest.select(F.col("id").cast("string").alias("docid"))
    assert first.refreshed.join(ids, "docid", "left_anti").count() == 0
    reasons = {r.reason for r in first.rejects.select("reason").distinct().collect()}
    assert reasons <= {"invalid_id", "not_found"}
    # A retry of the same run reads the store too but excludes its own write id.
    again = refresh.refresh_docs(docs.unionByName(store.read()), latest, store, rejects, "r1", seed=42, fraction=0.1)
    assert again.n_refreshed == first.n_refreshed and store.read().count() == first.n_refreshed


def test_replace_mode(spark, tables):
    docs, latest, _ = tables
    out = fresh("replace")
    table, n_ids = refresh.refresh_docs_replace(docs, latest, f"{out}/docs", RejectStore(spark, f"{out}/rej"),
                                                "r1", seed=42, fraction=0.1)
    fresh_rows = table.where(F.col("write_id") == "refresh-r1")
    assert fresh_rows.count() == n_ids == fresh_rows.select("docid").distinct().count()
    hit = fresh_rows.select(F.col("docid").cast("long").alias("id"))
    kept = table.where(F.col("write_id") != "refresh-r1")
    keyed = docs.withColumn("id", parse_id(F.col("docid")))
    assert kept.count() == keyed.join(hit, "id", "left_anti").count()
    assert kept.withColumn("id", parse_id(F.col("docid"))).join(hit, "id", "left_semi").count() == 0


def test_replace_mode_without_broadcast_keeps_a_hot_id_whole(spark, tables):
    docs, latest, _ = tables
    base = docs.select("docid", "message", "hashTags", "location", "write_id")
    n = base.count()
    # Made-up skew: the docid of one row repeated until it holds a third of the rows.
    hot_id = base.where(parse_id(F.col("docid")).isNotNull()).select("docid").first()[0]
    hot = spark.range(n // 2).select(F.lit(hot_id).alias("docid"), F.lit("m").alias("message"),
                                     F.lit("").alias("hashTags"), F.lit(None).cast("string").alias("location"),
                                     F.lit("given").alias("write_id"))
    skewed = base.unionByName(hot)

    def run(name, **kw):
        out = fresh(name)
        table, n_ids = refresh.refresh_docs_replace(skewed, latest, f"{out}/docs", RejectStore(spark, f"{out}/rej"),
                                                    "r1", seed=None, fraction=1.0, **kw)
        return Counter(tuple(r) for r in table.collect()), n_ids

    want = run("replace-bc")
    with no_broadcast(spark):
        got = run("replace-shuffle", broadcast_keys_limit=0)
    assert got == want
    # Replace mode leaves one row per refreshed id, so the hot id appears once or, when
    # it is not a current status, in all its copies.
    hot_rows = sum(c for row, c in got[0].items() if row[0] == hot_id)
    assert hot_rows == 1 or hot_rows >= n // 2


def test_records_refresh(spark, tables):
    _, latest, records = tables
    out = fresh("records")
    result = refresh.refresh_records(records, latest, RecordStore(spark, f"{out}/rec"),
                                     RecordRejectStore(spark, f"{out}/rej"), "r1", seed=42, fraction=0.1)
    docid = F.coalesce(F.try_element_at("fields", F.lit("docid")), F.lit(""))
    sampled = records.where(key_hash_sampled(docid, 42, 0.1)).count()
    assert result.n_refreshed + result.rejects.count() == sampled
    keys = result.refreshed.select(F.explode(F.map_keys("fields")).alias("k")).distinct().collect()
    assert {r.k for r in keys} <= {"docid", "message", "hashTags", "location"}


def test_unseeded_sample_is_a_sample(spark, tables):
    docs, _, _ = tables
    n = docs.count()
    p = 0.05
    got = refresh.sample_docs(docs, fraction=p).count()
    assert abs(got - p * n) <= 5 * (p * n) ** 0.5 + 1


def test_sweep_resumes_after_the_last_finished_round(spark, tables):
    docs, latest, _ = tables
    out = fresh("sweep")
    store, rejects = DocStore(spark, f"{out}/docs"), RejectStore(spark, f"{out}/rej")
    schedule = refresh.refresh_sweep(docs, latest, store, rejects, f"{out}/progress", "s", rows_per_job=1000)
    written = store.read().count() + rejects.read().count()
    again = refresh.refresh_sweep(docs, latest, store, rejects, f"{out}/progress", "s", rows_per_job=1000)
    assert store.read().count() + rejects.read().count() == written
    assert schedule.count() == docs.select("docid").distinct().count() == again.count()
    sampled_rows = docs.join(schedule.where(F.col("first_round").isNotNull()), "docid").count()
    assert written == sampled_rows
    # The dry run computes the same schedule without refreshing anything.
    dry = refresh.sweep_schedule(docs, fraction=0.1, max_rounds=200)
    assert Counter(tuple(r) for r in dry.collect()) == Counter(tuple(r) for r in schedule.collect())


def test_sweep_refreshes_documents_stored_after_it_began(spark, tables):
    docs, latest, _ = tables
    out = fresh("sweep-late")
    store, rejects = DocStore(spark, f"{out}/docs"), RejectStore(spark, f"{out}/rej")
    # Half of the docids are there at first; the others are stored before the restart.
    early = docs.where(F.crc32("docid") % 2 == 0)
    refresh.refresh_sweep(early, latest, store, rejects, f"{out}/progress", "s", max_rounds=30)
    refresh.refresh_sweep(docs, latest, store, rejects, f"{out}/progress", "s", max_rounds=30)
    schedule = refresh.sweep_schedule(docs, max_rounds=30).where("first_round IS NOT NULL")
    assert store.read().count() + rejects.read().count() == docs.join(schedule, "docid").count()


def test_rejects_read_each_table_once(spark, tables):
    docs, latest, _ = tables
    plan = refresh.refresh_rejects(docs, latest)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2 and plan.count("Join ") == 1


def test_lookup_without_broadcast_matches_broadcast_with_a_hot_id(spark, tables):
    docs, latest, _ = tables
    base = docs.select("docid", "message", "hashTags", "location")
    hot_id = latest.where(F.col("id").isNotNull()).select(F.col("id").cast("string")).first()[0]
    n = base.count()
    # Made-up skew: one existing id repeated until it holds a third of the rows, plus
    # rows whose docid is null, blank or not a number.
    hot = spark.range(n // 2).select(F.lit(hot_id).alias("docid"), F.lit("m").alias("message"),
                                     F.lit("").alias("hashTags"), F.lit(None).cast("string").alias("location"))
    odd = spark.createDataFrame([(None, "m", "", None), ("", "m", "", None), ("12x", "m", "", None)],
                                "docid string, message string, hashTags string, location string")
    sample = base.unionByName(hot).unionByName(odd).cache()
    cols = ["docid", "_id", "outcome", "_cur_docid", "_cur_message", "_cur_hashTags", "_cur_location"]

    def rows(df):
        return Counter(tuple(r) for r in df.select(*cols).collect())

    with no_broadcast(spark):
        shuffled = lookup_current(sample, latest, F.col("docid"), broadcast_keys_limit=0)
        got = rows(shuffled)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
    want = rows(lookup_current(sample, latest, F.col("docid")))
    assert got == want
    assert sum(c for row, c in got.items() if row[0] == hot_id and row[2] == "refreshed") >= n // 2
    assert sum(c for row, c in got.items() if row[2] == "invalid_id") >= 3
    sample.unpersist()
