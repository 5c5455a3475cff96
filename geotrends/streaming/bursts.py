"""Bursts of posts by one author, kept while the stream runs.

A micro-batch turns its new statuses into spans: runs of an author's posts without a longer
pause, with their number. Spans are appended to a table and joined when it is read, so late
statuses can lengthen a burst or join two, whenever they land, and a micro-batch never reads
what earlier ones have stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geotrends.sources.streams import read_status_stream
from geotrends.sources.tables import WriteStore
from geotrends.streaming.ingest import DEFAULT_INTERVAL, start_stream

DEFAULT_PAUSE = "10 minutes"


class SpanStore(WriteStore):
    """Spans of posts by author; those of different writes may overlap, but share no status."""

    schema = T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("first_at", T.TimestampType()),
        T.StructField("last_at", T.TimestampType()), T.StructField("n_statuses", T.LongType()),
        T.StructField("write_id", T.StringType())])


def join_spans(spans: DataFrame, pause: str = DEFAULT_PAUSE) -> DataFrame:
    """Spans of one author that overlap or lie at most ``pause`` apart become one.

    They are joined within each hour first, so that an author who posts all the time leaves few
    spans for the second step, which joins those of all hours.
    """
    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("first_at", "last_at")
        latest = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = (latest.isNull() | (F.col("first_at") > latest + F.expr(f"INTERVAL {pause}"))).cast("long")
        return (rows.withColumn("begins", begins).withColumn("burst", F.sum("begins").over(order))
                .groupBy(*keys, "burst").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                                             F.sum("n_statuses").alias("n_statuses")).drop("burst"))

    hourly = joined(spans.withColumn("hour", F.date_trunc("hour", "first_at")), "user_id", "hour")
    return joined(hourly.drop("hour"), "user_id")


def current_bursts(spans: DataFrame, least: int = 5, pause: str = DEFAULT_PAUSE) -> DataFrame:
    """``user_id, first_at, last_at, n_statuses`` of every burst so far of at least ``least`` statuses."""
    return join_spans(spans, pause).where(F.col("n_statuses") >= least).select("user_id", "first_at", "last_at", "n_statuses")


def stream_author_bursts(spark: SparkSession, source: str, store: SpanStore, checkpoint: str,
                         pause: str = DEFAULT_PAUSE, interval: str = DEFAULT_INTERVAL, available_now: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the spans of all authors' posts; :func:`current_bursts` lists the bursts at any time.

    Redelivered statuses (equal author, id and creation time) count once. The stream's state
    remembers those seen, as late ones count whenever they land.
    """
    statuses = read_status_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    posts = statuses.select("user_id", "id", "created_at").dropDuplicates(["user_id", "id", "created_at"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        single = batch.select("user_id", F.col("created_at").alias("first_at"), F.col("created_at").alias("last_at"),
                              F.lit(1).cast("long").alias("n_statuses"))
        store.append(join_spans(single, pause), f"bursts-{batch_id}")

    return start_stream(posts, handle, checkpoint, "author-bursts", interval, available_now)
