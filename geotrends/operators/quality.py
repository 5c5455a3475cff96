"""Checks of the data itself: unusable points, repeated docids, stale stored copies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.functions import parse_id
from geotrends.operators.documents import document_columns


def point_problem(geo_col: str = "geo"):
    """Why a non-null status point is unusable: missing_part, not_finite, out_of_range."""
    lat, lon = F.col(f"{geo_col}.lat"), F.col(f"{geo_col}.lon")

    def not_finite(c):
        return F.isnan(c) | (F.abs(c) == F.lit(math.inf))

    return (
        F.when(F.col(geo_col).isNull(), F.lit(None).cast("string"))
        .when(lat.isNull() | lon.isNull(), F.lit("missing_part"))
        .when(not_finite(lat) | not_finite(lon), F.lit("not_finite"))
        .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("out_of_range"))
    )


def quarantine_statuses(statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split statuses into (passed, quarantined).

    Quarantined rows have a point that place reports cannot use, with the reason;
    rows without a point and rows with a usable point pass on unchanged.
    """
    flagged = statuses.withColumn("_reason", point_problem())
    passed = flagged.where(F.col("_reason").isNull()).drop("_reason")
    rejects = flagged.where(F.col("_reason").isNotNull()).select(
        "id", "received_at", F.col("_reason").alias("reason"))
    return passed, rejects


def duplicate_docids(docs: DataFrame) -> DataFrame:
    """docids stored more than once: n_rows and n_versions of (message, hashTags, location).

    docids are compared as exact strings; nulls in a version compare equal.
    """
    version = F.struct("message", "hashTags", "location")
    return (
        docs.groupBy("docid")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(version).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def current_documents(latest: DataFrame) -> DataFrame:
    """(id, message, hashTags, location) of the current version of every status."""
    cols = document_columns(F.col("id"), F.col("text"), F.col("hashtags"), F.col("geo"))
    return latest.select("id", *cols[1:])


def stale_docs(docs: DataFrame, latest: DataFrame) -> DataFrame:
    """Ids whose stored copies differ from the current version: (docid, n_rows, n_stale).

    Only docs rows with a valid docid found in ``latest`` take part. A copy is stale
    when message, hashTags (null as '') or location (nulls equal) differ.
    """
    stored = docs.select(parse_id(F.col("docid")).alias("id"), "message", "hashTags", "location").where(
        F.col("id").isNotNull())
    current = current_documents(latest).select(
        "id", F.col("message").alias("cur_message"), F.col("hashTags").alias("cur_hashTags"),
        F.col("location").alias("cur_location"))
    joined = stored.join(current, "id", "inner")
    stale = ~(
        F.col("message").eqNullSafe(F.col("cur_message"))
        & F.coalesce(F.col("hashTags"), F.lit("")).eqNullSafe(F.col("cur_hashTags"))
        & F.col("location").eqNullSafe(F.col("cur_location"))
    )
    return (
        joined.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(stale, 1)).alias("n_stale"))
        .where(F.col("n_stale") > 0)
        .select(F.col("id").cast("string").alias("docid"), "n_rows", "n_stale")
    )
