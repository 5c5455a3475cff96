"""Streams over a landing folder of several files equal the batch results, also after a restart."""

import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from geotrends.operators.documents import to_docs
from geotrends.plans import reports
from geotrends.schemas import STATUSES
from geotrends.sources.tables import DocStore, read_table
from geotrends.streaming import bursts, ingest, live
from tests.conftest import data_root


def land(spark, root, parts=3):
    """Split a status table into ``parts`` files by received_at, in landing order."""
    statuses = read_table(spark, root, "statuses")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    ranked = statuses.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "id")))
    for part in range(1, parts + 1):
        (ranked.where(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("append").parquet(landing))
    return landing, statuses


def multiset(df):
    return sorted((tuple((v is None, v if v is not None else "") for v in r) for r in df.collect()))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark):
    root = f"{data_root()}/{request.param}"
    landing, statuses = land(spark, root)
    return root, landing, statuses


def test_ingest_live_equals_batch_and_restart_adds_nothing(spark, landed):
    _, landing, statuses = landed
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    store = DocStore(spark, f"{out}/docs")
    for _ in range(2):  # the second run restarts from the checkpoint
        q = ingest.ingest_live(spark, landing, store, f"{out}/chk", stream_name="t",
                               available_now=True, max_files_per_trigger=1, preview_rows=2)
        q.awaitTermination()
    stored = store.read()
    assert stored.select("write_id").distinct().count() == 3
    assert multiset(stored.drop("write_id")) == multiset(to_docs(statuses))


def test_replayed_batch_replaces_its_rows(spark):
    store = DocStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/docs")
    rows = spark.createDataFrame([("1", "a", "", None)], "docid string, message string, hashTags string, location string")
    store.append(rows, "live-0")
    store.append(rows, "live-0")
    store.append(rows, "live-1")
    assert store.read().count() == 2


def test_ingest_dedup_equals_batch(spark, landed):
    _, landing, statuses = landed
    out = tempfile.mkdtemp(prefix="dedup-", dir="/tmp")
    store = DocStore(spark, f"{out}/docs")
    for _ in range(2):
        q = ingest.ingest_dedup(spark, landing, store, f"{out}/chk", stream_name="d",
                                available_now=True, max_files_per_trigger=1)
        q.awaitTermination()
    stored = store.read().drop("write_id")
    prepared = statuses.select(
        "received_at", F.col("id").cast("string").alias("docid"), F.col("text").alias("message"),
        F.coalesce(F.array_join("hashtags", " "), F.lit("")).alias("hashTags"),
        F.concat(F.col("geo.lat").cast("string"), F.lit(","), F.col("geo.lon").cast("string")).alias("location"))
    order = Window.partitionBy("docid").orderBy(
        F.col("received_at").asc_nulls_first(), F.col("message").asc_nulls_first(),
        F.col("hashTags").asc_nulls_first(), F.col("location").asc_nulls_first())
    expected = prepared.withColumn("rn", F.row_number().over(order)).where("rn = 1").drop("rn", "received_at")
    assert stored.count() == stored.select("docid").distinct().count()
    assert multiset(stored) == multiset(expected)


def test_stream_top_tags_equals_batch(spark, landed):
    _, landing, statuses = landed
    out = tempfile.mkdtemp(prefix="toptags-", dir="/tmp")
    for _ in range(2):
        q = live.stream_top_tags_nearby(spark, landing, f"{out}/rank", f"{out}/chk", available_now=True,
                                        max_files_per_trigger=1)
        q.awaitTermination()
    got = [tuple(r) for r in live.read_snapshot(spark, f"{out}/rank").orderBy(F.desc("cnt"), "tag").collect()]
    want = [tuple(r) for r in reports.top_tags_nearby_statuses(statuses).collect()]
    assert got == want


def test_stream_place_counts_equals_batch(spark, landed):
    root, landing, statuses = landed
    places = read_table(spark, root, "places")
    out = tempfile.mkdtemp(prefix="places-", dir="/tmp")
    q = live.stream_place_counts(spark, landing, places, f"{out}/counts", f"{out}/chk", available_now=True,
                                 max_files_per_trigger=1)
    q.awaitTermination()
    got = multiset(live.read_snapshot(spark, f"{out}/counts"))
    from geotrends.operators.nearby import statuses_near_places
    want = multiset(statuses_near_places(statuses, places).groupBy("place_id").count())
    assert got == want and got


def test_hourly_counts_match_batch_for_closed_hours(spark, landed):
    _, landing, statuses = landed
    out = tempfile.mkdtemp(prefix="hourly-", dir="/tmp")
    q = live.stream_hourly_tag_counts(spark, landing, f"{out}/counts", f"{out}/chk", available_now=True,
                                      max_files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/counts")
    assert got.count() > 0
    batch = (statuses.select(F.window("created_at", "1 hour").alias("h"),
                             F.explode(reports.split_tokens(F.coalesce(F.array_join("hashtags", " "), F.lit(""))))
                             .alias("tag"))
             .groupBy(F.col("h.start").alias("hour_start"), F.col("h.end").alias("hour_end"), "tag")
             .agg(F.count(F.lit(1)).alias("cnt")))
    hours = got.select("hour_start").distinct()
    want = batch.join(hours, "hour_start", "left_semi")
    assert multiset(got) == multiset(want.select("hour_start", "hour_end", "tag", "cnt"))
    last_closed = got.agg(F.max("hour_end")).first()[0]
    assert batch.where(F.col("hour_end") <= last_closed).select("hour_start").distinct().count() == hours.count()


def test_refresh_rows_are_visible_next_to_streamed_rows(spark, tmp_path):
    from geotrends.plans import refresh
    from geotrends.sources.tables import RejectStore

    root = f"{data_root()}/sf0.01"
    store = DocStore(spark, str(tmp_path / "docs")).create()
    assert store.read().count() == 0
    q = ingest.ingest_live(spark, f"{root}/statuses.parquet", store, str(tmp_path / "chk"), stream_name="s",
                           available_now=True, preview_rows=0)
    q.awaitTermination()
    streamed = store.read().count()
    latest = read_table(spark, root, "latest_statuses")
    stored_before = read_table(spark, root, "docs").unionByName(store.read())
    result = refresh.refresh_docs(stored_before, latest, store, RejectStore(spark, str(tmp_path / "rej")), "1",
                                  seed=42, fraction=0.5)
    assert result.n_refreshed > 0
    ids = {r.write_id for r in store.read().select("write_id").distinct().collect()}
    assert ids == {"s-0", "refresh-1"}
    assert store.read().count() == streamed + result.n_refreshed


def test_bursts_equal_a_plain_search_in_any_order_of_landing(spark):
    """Made-up posts of a busy author and others; some pauses are exactly as long as allowed."""
    r, t = random.Random(6), datetime(2024, 3, 1)
    at = {user: t for user in range(4)}
    posts = []
    for i in range(600):
        user = 0 if i % 2 else r.randrange(4)
        at[user] += timedelta(seconds=r.choice([1, 200, 600, 600.000001, 601, 4000]))
        posts.append((i, at[user], user))
    want = []
    for user in at:
        run = []
        for created in [*sorted(p[1] for p in posts if p[2] == user), None]:
            if run and (created is None or created - run[-1] > timedelta(minutes=10)):
                want += [(user, run[0], run[-1], len(run))] * (len(run) >= 5)
                run = []
            run.append(created)
    r.shuffle(posts)
    out = tempfile.mkdtemp(prefix="bursts-", dir="/tmp")
    store = bursts.SpanStore(spark, f"{out}/spans")
    for part in (posts[:250], posts[200:400], posts[350:]):  # some are delivered again
        rows = [(i, created, created, user, "", None, None, "en") for i, created, user in part]
        spark.createDataFrame(rows, STATUSES).coalesce(1).write.mode("append").parquet(f"{out}/landing")
        bursts.stream_author_bursts(spark, f"{out}/landing", store, f"{out}/checkpoint", available_now=True).awaitTermination()
    assert sorted(tuple(x) for x in bursts.current_bursts(store.read()).collect()) == sorted(want) and len(want) > 10
