"""Conversions between statuses, typed documents and sparse field maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.functions import field_or_default, format_id, format_location, join_tags
from geotrends.schemas import DOC_FIELDS


def document_columns(id_col: Column, text: Column, hashtags: Column, geo: Column) -> list[Column]:
    """The four document fields of a status, in declared order."""
    return [
        format_id(id_col).alias("docid"),
        text.alias("message"),
        join_tags(hashtags).alias("hashTags"),
        format_location(geo).alias("location"),
    ]


def to_docs(statuses: DataFrame) -> DataFrame:
    """One flat document per status row (repeats kept); no validation.

    docid is the id in plain decimal, message the text unchanged, hashTags the tag
    texts joined by single spaces ('' for none) and location ``'lat,lon'`` as the JVM
    prints doubles, null without a complete point. Works on batch and streaming frames.
    """
    return statuses.select(*document_columns(F.col("id"), F.col("text"), F.col("hashtags"), F.col("geo")))


def record_map(id_col: Column, text: Column, hashtags: Column, geo: Column) -> Column:
    """A sparse field map with docid, message, hashTags and, with a point, location.

    Built with two ``create_map`` branches instead of a lambda filter so the whole
    projection stays in generated code.
    """
    docid, message, tags, location = (
        format_id(id_col), text, join_tags(hashtags), format_location(geo))
    three = F.create_map(F.lit("docid"), docid, F.lit("message"), message, F.lit("hashTags"), tags)
    four = F.create_map(F.lit("docid"), docid, F.lit("message"), message, F.lit("hashTags"), tags,
                        F.lit("location"), location)
    return F.when(location.isNull(), three).otherwise(four)


def to_records(statuses: DataFrame) -> DataFrame:
    """Each status as the untyped store writes it: a map of three or four keys.

    The location key is present exactly where the typed document's location is non-null.
    """
    return statuses.select(
        record_map(F.col("id"), F.col("text"), F.col("hashtags"), F.col("geo")).alias("fields")
    )


def stringify_records(records: DataFrame) -> DataFrame:
    """Drop the store's document key and keep every entry whose value is non-null.

    Keys and values stay as stored, including extra keys and the literal '(null)'.
    """
    return records.select(F.map_filter("fields", lambda k, v: v.isNotNull()).alias("fields"))


def records_to_docs(records: DataFrame) -> DataFrame:
    """Typed documents from field maps: the four declared keys, other keys dropped.

    A missing or null hashTags becomes ''; the other fields stay null when absent.
    """
    fields = F.col("fields")
    return records.select(
        field_or_default(fields, "docid", None).alias("docid"),
        field_or_default(fields, "message", None).alias("message"),
        field_or_default(fields, "hashTags", "").alias("hashTags"),
        field_or_default(fields, "location", None).alias("location"),
    )


def field_rows(records: DataFrame) -> DataFrame:
    """One (doc_key, field, value) row per map entry with a non-null value."""
    return (
        records.select("doc_key", F.explode("fields").alias("field", "value"))
        .where(F.col("value").isNotNull())
    )


def sparse_json(records: DataFrame) -> DataFrame:
    """The declared fields that each field map holds, as one JSON object per row (column ``value``)."""
    declared = F.map_filter("fields", lambda name, value: name.isin(*DOC_FIELDS) & value.isNotNull())
    return records.select(F.to_json(declared).alias("value"))
