"""A document store kept current by a feed of new, edited and deleted statuses.

Versions are appended as they land, one small write per micro-batch, and merged when the store
is read: of every status the newest version counts. Neither the order of landing nor a
repeated micro-batch can change what a read shows, and no stored document is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geotrends.functions import parse_id
from geotrends.operators.documents import document_columns
from geotrends.schemas import CHANGES, DOC_FIELDS
from geotrends.sources.streams import read_status_stream
from geotrends.sources.tables import WriteStore
from geotrends.streaming.ingest import DEFAULT_INTERVAL, start_stream

# What orders the versions of a status: the later one wins, then a deletion, then the greater text.
VERSION = ("changed_at", "deleted", "message", "hashTags", "location")


class VersionStore(WriteStore):
    """Versions of statuses, at most one of each id per write."""

    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("changed_at", T.TimestampType()),
        T.StructField("deleted", T.BooleanType()), T.StructField("message", T.StringType()),
        T.StructField("hashTags", T.StringType()), T.StructField("location", T.StringType()),
        T.StructField("write_id", T.StringType())])


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per id: its newest version. Partial aggregation keeps an id with very many edits cheap."""
    newest = versions.groupBy("id").agg(F.max(F.struct(*VERSION)).alias("newest"))
    return newest.select("id", "newest.*")


def landed_versions(changes: DataFrame) -> DataFrame:
    """The feed's rows as versions of documents."""
    columns = document_columns(F.col("id"), F.col("text"), F.col("hashtags"), F.col("geo"))
    return changes.select("id", "changed_at", "deleted", *columns[1:])


def follow_changes(spark: SparkSession, source: str, store: VersionStore, checkpoint: str,
                   stream_name: str = "changes", interval: str = DEFAULT_INTERVAL, available_now: bool = False,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store each micro-batch of changes as it lands."""
    feed = read_status_stream(spark, source, schema=CHANGES, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append(newest_versions(batch), f"{stream_name}-{batch_id}")

    return start_stream(landed_versions(feed), handle, checkpoint, f"follow-{stream_name}", interval, available_now)


def current_docs(docs: DataFrame, versions: DataFrame) -> DataFrame:
    """The store as it is now: documents the feed does not mention, and the newest version of the others.

    A document is mentioned if its docid is the number of a landed status. Deleted statuses are
    left out.
    """
    newest = newest_versions(versions)
    keyed = docs.select(*DOC_FIELDS, parse_id(F.col("docid")).alias("id"))
    # Documents whose docid is no number stay out of the join, where they would all meet.
    kept = keyed.where("id IS NOT NULL").join(newest.select("id"), "id", "left_anti")
    fresh = newest.where("NOT deleted").select(F.col("id").cast("string").alias("docid"), *DOC_FIELDS[1:])
    return kept.select(*DOC_FIELDS).unionByName(keyed.where("id IS NULL").select(*DOC_FIELDS)).unionByName(fresh)
