"""Batch maintenance of the document store: backfill, compaction, purges, copies, location checks."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geotrends.functions import parse_id, parse_location
from geotrends.operators.documents import to_docs
from geotrends.operators.nearby import point_cell, point_columns
from geotrends.schemas import DOC_FIELDS, DOCS
from geotrends.sources.tables import DocStore, Storage, write_merged

log = logging.getLogger(__name__)

# Target size of a compacted file.
DEFAULT_FILE_BYTES = 128 * 1024 * 1024


def backfill_docs(statuses: DataFrame, store: DocStore, write_id: str) -> DataFrame:
    """Convert every status to a document in one run, stored under ``write_id``.

    Produces exactly what the live ingest stores for the same rows. A rerun with the
    same write id replaces only that write id's rows; once compaction has merged them with
    others, it raises an error. Returns the stored rows.
    """
    if store.is_merged(write_id):
        raise ValueError(f"the rows of {write_id!r} are compacted and can no longer be replaced")
    store.append(to_docs(statuses), write_id)
    return store.read_writes(write_id)


def parse_locations(docs: DataFrame) -> DataFrame:
    """(docid, location, lat, lon) for every row with a location; lat/lon null if not a point."""
    point = parse_location(F.col("location"))
    return docs.where(F.col("location").isNotNull()).select(
        "docid", "location", point["lat"].alias("lat"), point["lon"].alias("lon"))


def input_bytes(df: DataFrame) -> int:
    """Total size of the files behind ``df``, read as file metadata (no content)."""
    files = df.inputFiles()
    if not files:
        return 0
    lengths = df.sparkSession.read.format("binaryFile").load(files).select("length")
    return int(lengths.agg(F.sum("length")).first()[0] or 0)


def compact_docs(docs: DataFrame, path: str, target_file_bytes: int = DEFAULT_FILE_BYTES,
                 rows_per_file: int | None = None, cluster_by_point: bool = True) -> DataFrame:
    """Rewrite the document table into files of about ``target_file_bytes`` at ``path``.

    The rows per file follow from the input's bytes per row, unless ``rows_per_file`` is
    given. Rows are copied unchanged (the same multiset, write_id kept as a plain column
    so thousands of one-batch partitions collapse). With ``cluster_by_point`` the rows are
    range-partitioned and sorted by grid cell, the parsed point, the input partition and
    a row hash, and the parsed ``lat``/``lon`` (with the ``point_parsed`` flag) are stored
    next to them: each file then covers a small area and a radius scan's box predicates
    skip whole files and row groups through Parquet statistics. Never writes in place:
    ``path`` must be a new location; it is then a document store that can be appended to.
    """
    n_rows = docs.count()
    if rows_per_file is None:
        if target_file_bytes <= 0:
            raise ValueError("target_file_bytes must be positive")
        bytes_per_row = max(1.0, input_bytes(docs) / max(1, n_rows))
        rows_per_file = max(1, int(target_file_bytes / bytes_per_row))
    if rows_per_file <= 0:
        raise ValueError("rows_per_file must be positive")
    n_files = max(1, math.ceil(n_rows / rows_per_file))
    out = docs.select(*DOCS.fieldNames())
    if cluster_by_point:
        # The input partition and a row hash as last keys let range bounds fall inside a
        # hot point, so one point (even one row copied many times) holding a large share
        # of the rows is split over several tasks and files; a piece is at most one input
        # partition. Both keys are fixed for a row, whatever the order rows arrive in, so
        # a recomputed task sends every row to the same place.
        out = out.select("*", *point_columns(F.col("location")), F.spark_partition_id().alias("_part"))
        keys = [point_cell(F.col("lat"), F.col("lon")), F.col("lat"), F.col("lon"), F.col("_part"),
                F.xxhash64(*DOCS.fieldNames())]
        out = out.repartitionByRange(n_files, *keys).sortWithinPartitions(*keys).drop("_part")
    else:
        out = out.repartition(n_files)
    write_merged(out, path, "compacted", rows_per_file)
    return docs.sparkSession.read.parquet(path).drop("batch")


def compacted_docs(compacted: DataFrame) -> DataFrame:
    """The five stored columns of a compacted table."""
    return compacted.select(*DOC_FIELDS, "write_id")


def purge_deleted_docs(docs: DataFrame, latest: DataFrame, path: str, removed_path: str) -> tuple[DataFrame, int]:
    """Write the documents whose status still exists as a new store at ``path``.

    A document goes when its docid is a status id that ``latest`` does not have; one whose
    docid is not an id cannot be looked up and stays. The removed docids, once for each removed
    row and without their content, are written to ``removed_path``. Only docids are looked up,
    so the documents themselves are shuffled only when the removed docids are too many to
    broadcast. Both paths must be new. Returns the new table and the number of removed rows.
    """
    spark = docs.sparkSession
    ids = docs.select("docid", parse_id(F.col("docid")).alias("id")).where("id IS NOT NULL")
    ids.join(latest.select("id"), "id", "left_anti").select("docid").write.mode("errorifexists").parquet(removed_path)
    removed = spark.read.parquet(removed_path)
    kept = docs.select(*DOCS.fieldNames()).join(removed.distinct(), "docid", "left_anti")
    write_merged(kept.select("*", *point_columns(F.col("location"))), path, "purged")
    n_removed = removed.count()
    log.info("Removed %d documents of deleted statuses", n_removed)
    return DocStore(spark, path).read(), n_removed


def copy_table(spark: SparkSession, source: Storage, target: Storage, schema: StructType = DOCS) -> DataFrame:
    """Copy a whole table from one storage to another and return it read back.

    Rows, repeats and nulls are kept. The target must be new; the source is only read.
    """
    target.write(source.read(spark, schema).select(*schema.fieldNames()))
    return target.read(spark, schema)


def arrival_delay_profile(statuses: DataFrame, late_after_seconds: int = 3600,
                          accuracy: int = 10000) -> DataFrame:
    """How late statuses land after they are posted, per UTC day of landing.

    delay = received_at - created_at in seconds (redeliveries count again). Per day:
    n_rows, n_late (delay above ``late_after_seconds``), late_share, an approximate
    median and 99th percentile (relative rank error about 1/``accuracy``) and the exact
    maximum. Percentiles come from mergeable sketches, so no day's values are gathered
    in one task. Use it to pick the lateness of the hourly counts' watermark.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    rows = statuses.select(F.to_date("received_at").alias("day"), delay.alias("delay_s"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay_s") > late_after_seconds, 1)).alias("n_late"),
        F.percentile_approx("delay_s", 0.5, accuracy).alias("p50_delay_s"),
        F.percentile_approx("delay_s", 0.99, accuracy).alias("p99_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_rows")).select(
        "day", "n_rows", "n_late", "late_share", "p50_delay_s", "p99_delay_s", "max_delay_s")
