"""Backfill, compaction and data checks keep rows exactly."""

import tempfile

import pytest
from pyspark.sql import functions as F

from geotrends.operators.documents import to_docs
from geotrends.operators.nearby import near_docs
from geotrends.operators.quality import quarantine_statuses
from geotrends.plans import maintenance
from geotrends.schemas import DOC_FIELDS
from geotrends.sources.tables import DocStore, Storage, read_table
from tests.conftest import data_root, session_conf
from tests.test_streaming import multiset


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return f"{data_root()}/{request.param}"


def test_backfill_replaces_only_its_write_id(spark, root):
    statuses = read_table(spark, root, "statuses")
    store = DocStore(spark, tempfile.mkdtemp(prefix="backfill-", dir="/tmp") + "/docs")
    store.append(to_docs(statuses.limit(5)), "other")
    for _ in range(2):
        stored = maintenance.backfill_docs(statuses, store, "backfill-1")
    assert multiset(stored.drop("write_id")) == multiset(to_docs(statuses))
    assert store.read_writes("other").count() == 5


def test_compaction_keeps_every_row_and_enables_skipping(spark, root):
    docs = read_table(spark, root, "docs")
    path = tempfile.mkdtemp(prefix="compact-", dir="/tmp") + "/docs"
    compacted = maintenance.compact_docs(docs, path, rows_per_file=1000)
    assert multiset(maintenance.compacted_docs(compacted)) == multiset(docs)
    assert len(compacted.inputFiles()) >= docs.count() // 1000
    raw_near = near_docs(docs, 37.7749, -122.4194, 50).select(*docs.columns)
    fast_near = near_docs(compacted, 37.7749, -122.4194, 50).select(*docs.columns)
    assert multiset(fast_near) == multiset(raw_near)
    plan = fast_near._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lat)" in plan or "GreaterThanOrEqual(lat" in plan


def test_compaction_splits_copies_of_one_row(spark, root):
    docs = read_table(spark, root, "docs")
    n = docs.count()
    # Made-up skew: one document near San Francisco copied until it holds a third of the rows.
    copies = spark.range(n // 2).select(F.lit("1").alias("docid"), F.lit("hot").alias("message"),
                                        F.lit("sf").alias("hashTags"), F.lit("37.7749,-122.4194").alias("location"),
                                        F.lit("w").alias("write_id"))
    skewed = docs.unionByName(copies)
    path = tempfile.mkdtemp(prefix="compact-", dir="/tmp") + "/docs"
    compacted = maintenance.compact_docs(skewed, path, rows_per_file=max(1, n // 6))
    assert multiset(maintenance.compacted_docs(compacted)) == multiset(skewed)
    # Files of one write task share its part number; the copies must come from several tasks.
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    tasks = compacted.where(F.col("message") == "hot").select(task.alias("task")).distinct().count()
    assert tasks >= 2


def test_compaction_never_writes_in_place(spark, root):
    docs = read_table(spark, root, "docs")
    path = tempfile.mkdtemp(prefix="compact-", dir="/tmp") + "/docs"
    maintenance.compact_docs(docs.limit(10), path)
    with pytest.raises(Exception):
        maintenance.compact_docs(docs.limit(10), path)


def test_quarantine_splits_statuses(spark, root):
    statuses = read_table(spark, root, "statuses")
    passed, rejected = quarantine_statuses(statuses)
    assert passed.count() + rejected.count() == statuses.count()
    assert passed.where(F.col("geo").isNotNull() & F.col("geo.lat").isNull()).count() == 0


def test_store_keeps_points_for_radius_scans(spark, root, tmp_path):
    docs = read_table(spark, root, "docs")
    store = DocStore(spark, str(tmp_path / "docs"))
    store.append(docs.where(F.col("write_id") < "refresh-05"), "new")
    # A folder written by another tool, without the point columns.
    docs.where(F.col("write_id") >= "refresh-05").write.parquet(str(tmp_path / "docs" / "batch=old"))
    stored = store.read(stored_columns=True)
    assert store.read().columns == ["docid", "message", "hashTags", "location", "write_id"]
    got = near_docs(stored, 37.7749, -122.4194, 50).select("docid", "message", "hashTags", "location")
    want = near_docs(docs, 37.7749, -122.4194, 50).select("docid", "message", "hashTags", "location")
    assert multiset(got) == multiset(want)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        fresh = near_docs(store.read(stored_columns=True), 37.7749, -122.4194, 50)
        plan = fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(lat" in pushed and "IsNull(point_parsed)" in pushed
    from geotrends.plans import reports
    places = read_table(spark, root, "places")
    assert multiset(reports.place_docs(stored, places)) == multiset(reports.place_docs(docs, places))


def test_arrival_delay_profile_matches_exact_figures(spark, root):
    import numpy as np

    statuses = read_table(spark, root, "statuses")
    got = {r.day: r for r in maintenance.arrival_delay_profile(statuses).collect()}
    pdf = statuses.select(F.to_date("received_at").alias("day"),
                          ((F.unix_micros("received_at") - F.unix_micros("created_at")) / 1e6).alias("d")).toPandas()
    for day, group in pdf.groupby("day"):
        row = got[day]
        values = np.sort(group["d"].to_numpy())
        assert row.n_rows == len(values) and row.n_late == int((values > 3600).sum())
        assert row.max_delay_s == values[-1]
        for q, value in ((0.5, row.p50_delay_s), (0.99, row.p99_delay_s)):
            rank = np.searchsorted(values, value, side="right") / len(values)
            assert abs(rank - q) <= 0.01 + 1 / len(values)


def test_store_splits_a_write_id_holding_copies_of_one_row(spark, root, tmp_path):
    docs = read_table(spark, root, "docs").select(*DOC_FIELDS)
    n = docs.count()
    # Made-up skew: one document copied until its write id holds a third of the rows,
    # next to the given rows spread over a few other write ids.
    copies = spark.range(0, n // 2, 1, 8).select(
        F.lit("1").alias("docid"), F.lit("hot").alias("message"), F.lit("sf").alias("hashTags"),
        F.lit("37.7749,-122.4194").alias("location"), F.lit("w-hot").alias("write_id"))
    rows = docs.withColumn("write_id", F.concat(F.lit("w-"), (F.xxhash64("docid") % 3).cast("string")))
    rows = rows.unionByName(copies)
    store = DocStore(spark, str(tmp_path / "docs"))
    # Small test data would otherwise be merged into one write task.
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for _ in range(2):  # a rerun replaces the same write ids
            store.append(rows)
    assert multiset(store.read()) == multiset(rows)
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    tasks = store.read().where(F.col("write_id") == "w-hot").select(task.alias("t")).distinct().count()
    assert tasks >= 2


def test_compaction_sizes_files_by_bytes(spark, root):
    docs = read_table(spark, root, "docs")
    total = maintenance.input_bytes(docs)
    assert total > 0
    path = tempfile.mkdtemp(prefix="compact-", dir="/tmp") + "/docs"
    compacted = maintenance.compact_docs(docs, path, target_file_bytes=max(1, total // 4))
    assert multiset(maintenance.compacted_docs(compacted)) == multiset(docs)
    # About four files of the input's bytes per row each; compression makes them vary.
    assert 2 <= len(compacted.inputFiles()) <= 8


DOC_ROW = "docid string, message string, hashTags string, location string, write_id string"


def test_purge_removes_only_documents_of_deleted_statuses(spark):
    docs = spark.createDataFrame([("1", "here", "", None, "w"), ("+1", "here", "", None, "w"), ("2", "gone", "", None, "w"),
                                  ("2", "gone", "", None, "w"), ("x", "no id", None, None, "w")], DOC_ROW)
    latest = spark.createDataFrame([(1,), (3,)], "id long")
    out = tempfile.mkdtemp(prefix="purge-", dir="/tmp")
    kept, n_removed = maintenance.purge_deleted_docs(docs, latest, f"{out}/docs", f"{out}/removed")
    assert sorted(r.docid for r in kept.collect()) == ["+1", "1", "x"]
    assert n_removed == 2
    assert [tuple(r) for r in spark.read.parquet(f"{out}/removed").collect()] == [("2",), ("2",)]
    again, n_removed = maintenance.purge_deleted_docs(kept, latest, f"{out}/again", f"{out}/removed-again")
    assert n_removed == 0 and multiset(again) == multiset(kept)


def test_copies_in_other_formats_keep_text_and_nulls(spark):
    # Made-up texts that careless formats change.
    texts = ["", " a ", "tab\tline\r\nend\u2028", '"quoted\\"', "007", "\u00a0e\u0301\U0001f600", None]
    docs = spark.createDataFrame([(str(i), t, t, None, "w") for i, t in enumerate([*texts, "007", None])], DOC_ROW)
    out = tempfile.mkdtemp(prefix="copy-", dir="/tmp")
    places = [Storage(f"{out}/a"), Storage(f"{out}/b", "json", {"compression": "gzip"}), Storage(f"{out}/c", "orc")]
    places[0].write(docs)
    for source, target in zip(places, places[1:]):
        assert multiset(maintenance.copy_table(spark, source, target)) == multiset(docs)
