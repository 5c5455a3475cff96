"""Refresh lookups: stored documents matched with the current version of their status.

A stored docid refers to a status id when it is an optional ASCII sign followed by
ASCII digits within the signed 64-bit range. Each sampled row either becomes a
refreshed document built from its current status or a reject with a reason:
``invalid_id`` (the docid is not an id) or ``not_found`` (no current status has it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.functions import key_hash_sampled, parse_id
from geotrends.operators.documents import document_columns, record_map

INVALID_ID = "invalid_id"
NOT_FOUND = "not_found"

# Sampled keys up to which the current statuses are first narrowed by a broadcast
# semi-join, so a small sample never shuffles the whole status table.
BROADCAST_KEYS_LIMIT = 5_000_000


def sample_by_key(df: DataFrame, key: Column, seed: int, fraction: float) -> DataFrame:
    """Rows whose key falls in the key-hash sample: every copy of a key or none."""
    return df.where(key_hash_sampled(key, seed, fraction))


def current_statuses(latest: DataFrame) -> DataFrame:
    """Current statuses reduced to what a refresh writes: id, document fields, field map."""
    cols = document_columns(F.col("id"), F.col("text"), F.col("hashtags"), F.col("geo"))
    return latest.select(
        F.col("id").alias("_cur_id"),
        *cols,
        record_map(F.col("id"), F.col("text"), F.col("hashtags"), F.col("geo")).alias("_cur_fields"),
    )


def lookup_current(sampled: DataFrame, latest: DataFrame, docid: Column,
                   broadcast_keys_limit: int = BROADCAST_KEYS_LIMIT) -> DataFrame:
    """Each sampled row with its parsed ``_id``, the current document and an ``outcome``.

    ``sampled`` must be cheap to evaluate more than once (persisted or a narrow scan):
    its rows with an id are counted (a bound on the distinct ids, without a shuffle),
    and when they are few the current statuses are first narrowed by a broadcast
    semi-join on the distinct ids. Rows whose docid is not an id never enter
    the join (a null key would send them all to one shuffle partition) and come out as
    'invalid_id'; the others come out 'refreshed' or 'not_found'. Copies stay copies.
    """
    keyed = sampled.withColumn("_id", parse_id(docid))
    valid = keyed.where(F.col("_id").isNotNull())
    current = current_statuses(latest)
    if valid.count() <= broadcast_keys_limit:
        ids = valid.select("_id").distinct()
        current = current.join(F.broadcast(ids), current["_cur_id"] == ids["_id"], "left_semi")
    current = current.withColumnsRenamed({
        "docid": "_cur_docid", "message": "_cur_message", "hashTags": "_cur_hashTags",
        "location": "_cur_location"})
    joined = valid.join(current, valid["_id"] == current["_cur_id"], "left")
    found = joined.withColumn("outcome", F.when(F.col("_cur_id").isNull(), F.lit(NOT_FOUND))
                              .otherwise(F.lit("refreshed")))
    invalid = keyed.where(F.col("_id").isNull()).withColumn("outcome", F.lit(INVALID_ID))
    return found.unionByName(invalid, allowMissingColumns=True)


def refreshed_docs(looked_up: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """The refreshed documents (docid, message, hashTags, location) of the hits."""
    return looked_up.where(F.col("outcome") == "refreshed").select(
        F.col("_cur_docid").alias("docid"), F.col("_cur_message").alias("message"),
        F.col("_cur_hashTags").alias("hashTags"), F.col("_cur_location").alias("location"), *keep)


def refreshed_records(looked_up: DataFrame) -> DataFrame:
    """The refreshed field maps of the hits."""
    return looked_up.where(F.col("outcome") == "refreshed").select(F.col("_cur_fields").alias("fields"))


def rejects(looked_up: DataFrame, key: str = "docid", keep: list[str] | tuple = ()) -> DataFrame:
    """(key, reason) for every sampled row that was not refreshed."""
    return looked_up.where(F.col("outcome") != "refreshed").select(
        key, F.col("outcome").alias("reason"), *keep)


def unknown_ids(docs: DataFrame, latest: DataFrame) -> DataFrame:
    """(docid, reason) for every row whose docid is not an id or has no current status.

    One scan of each side and one join on ids alone. A docid that is not an id gets a
    scattered key in the join, so such rows spread over tasks, and keeps its own reason
    whatever that key meets. ``latest`` must hold every id once.
    """
    key = F.coalesce("_id", F.xxhash64("docid", F.spark_partition_id()))
    keyed = docs.select("docid", parse_id(F.col("docid")).alias("_id")).withColumn("_key", key)
    joined = keyed.join(latest.select(F.col("id").alias("_key"), F.lit(True).alias("_known")), "_key", "left")
    reason = F.when(F.col("_id").isNull(), INVALID_ID).when(F.col("_known").isNull(), NOT_FOUND)
    return joined.select("docid", reason.alias("reason")).where("reason IS NOT NULL")
