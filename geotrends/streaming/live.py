"""Live rankings and counts over the status stream.

Results are kept as small snapshots written by each micro-batch into one of two slots
(batch id modulo 2) with the batch id inside; readers take the newest snapshot. A
replayed batch rewrites its own slot and leaves the previous batch's snapshot intact.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotrends.functions import join_tags, split_tokens
from geotrends.operators.nearby import near_statuses, statuses_near_places
from geotrends.operators.ranking import top_k
from geotrends.operators.tokens import status_tag_tokens
from geotrends.plans.reports import DEFAULT_CENTRE, DEFAULT_K, DEFAULT_KM
from geotrends.sources.streams import read_status_stream
from geotrends.streaming.ingest import DEFAULT_INTERVAL, start_stream


def write_snapshot(df: DataFrame, path: str, batch_id: int) -> None:
    """Store ``df`` as the snapshot of ``batch_id``."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition(1)
     .write.mode("overwrite").parquet(f"{path}/slot={batch_id % 2}"))


def read_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot, without bookkeeping columns.

    With ``before``, only the slot that batch ``before`` does not write is read: the
    snapshot of the batch just before it, which that batch may safely read while it
    overwrites its own slot.
    """
    try:
        if before is None:
            snaps = spark.read.parquet(path)
        else:
            snaps = spark.read.parquet(f"{path}/slot={(before - 1) % 2}").where(F.col("batch_id") < before)
    except AnalysisException as error:
        # The second condition is a slot whose first write was cut off.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    newest = snaps.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return snaps.where(F.col("batch_id") == newest).drop("batch_id", "slot")


def stream_top_tags_nearby(spark: SparkSession, source: str, path: str, checkpoint: str,
                           lat: float = DEFAULT_CENTRE[0], lon: float = DEFAULT_CENTRE[1],
                           km: float = DEFAULT_KM, k: int = DEFAULT_K, interval: str = DEFAULT_INTERVAL,
                           available_now: bool = False,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the top-k hashtags of statuses landing within ``km`` of (lat, lon).

    A streaming count per tag runs in update mode, so each micro-batch sees only the
    tags whose totals changed. Totals only grow, so the new top-k is the top-k of the
    previous ranking merged with the changed totals; nothing else can enter it.
    """
    statuses = read_status_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    counts = status_tag_tokens(near_statuses(statuses, lat, lon, km)).groupBy("tag").agg(
        F.count(F.lit(1)).alias("cnt"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        previous = read_snapshot(changed.sparkSession, path, before=batch_id)
        candidates = changed.select("tag", "cnt")
        if previous is not None:
            candidates = candidates.unionByName(previous.join(candidates, "tag", "left_anti"))
        write_snapshot(top_k(candidates, "tag", k), path, batch_id)

    return start_stream(counts, handle, checkpoint, "top-tags-nearby", interval, available_now,
                        output_mode="update")


def stream_place_counts(spark: SparkSession, source: str, places: DataFrame, path: str, checkpoint: str,
                        interval: str = DEFAULT_INTERVAL, available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-centre counts of landed statuses within each valid centre's radius.

    The stream is joined with the fixed centre table through the grid cells (a
    broadcast, stream-static join); one running count per centre is kept in state.
    """
    statuses = read_status_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    counts = statuses_near_places(statuses.select("geo"), places).groupBy("place_id").agg(
        F.count(F.lit(1)).alias("n_rows"))

    def handle(totals: DataFrame, batch_id: int) -> None:
        write_snapshot(totals, path, batch_id)

    return start_stream(counts, handle, checkpoint, "place-counts", interval, available_now,
                        output_mode="complete")


def stream_hourly_tag_counts(spark: SparkSession, source: str, path: str, checkpoint: str,
                             lateness: str = "3 days", interval: str = DEFAULT_INTERVAL,
                             available_now: bool = False,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hashtag counts per hour of posting time, each hour emitted once it is closed.

    The watermark trails the newest posting time by ``lateness``; an hour is final and
    appended to the Parquet output once the watermark passes its end, and statuses
    arriving later than that are not counted. The file sink's log makes the output
    exactly-once across restarts.
    """
    statuses = read_status_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    tags = statuses.withWatermark("created_at", lateness).select(
        F.window("created_at", "1 hour").alias("hour"),
        F.explode(split_tokens(join_tags(F.col("hashtags")))).alias("tag"))
    counts = tags.groupBy("hour", "tag").agg(F.count(F.lit(1)).alias("cnt")).select(
        F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "tag", "cnt")
    writer = (counts.writeStream.queryName("hourly-tag-counts").outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
