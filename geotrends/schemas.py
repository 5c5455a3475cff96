"""Declared schemas of the tables and streams the jobs read and write."""

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# A status as it lands in the landing folder (the live stream).
STATUSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("geo", POINT),
    T.StructField("lang", T.StringType()),
])

# One version of a status in the feed of changes: new, edited or, without content, deleted.
CHANGES = T.StructType(STATUSES.fields + [
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("deleted", T.BooleanType()),
])

# Current versions of statuses, unique on id, used to refresh stored documents.
LATEST_STATUSES = T.StructType([f for f in STATUSES.fields if f.name != "received_at"])

# The four fields of a stored document, in declared order.
DOC_FIELDS = ("docid", "message", "hashTags", "location")

DOCUMENT = T.StructType([T.StructField(name, T.StringType()) for name in DOC_FIELDS])

# The stored document table: the four fields plus the write that added the row.
DOCS = T.StructType(DOCUMENT.fields + [T.StructField("write_id", T.StringType())])

# Documents read through the untyped interface: a store key and a field map.
INDEX_RECORDS = T.StructType([
    T.StructField("doc_key", T.StringType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
])

FIELD_MAP = T.StructType([T.StructField("fields", T.MapType(T.StringType(), T.StringType()))])

# Report centres.
PLACES = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("km", T.DoubleType()),
])
