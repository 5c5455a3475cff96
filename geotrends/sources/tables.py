"""Tables stored as Parquet: the inputs and the document store.

The document store is a Parquet table with one folder per write (``batch=<write id>``); the
write id is also a plain column. Each write (a stream micro-batch, a refresh run, a backfill)
owns one folder and replaces only that one, so a replayed batch or a retried run never
duplicates rows. Compaction and replace-mode refresh put the rows of many writes into one
folder of the same table, so a compacted store can be appended to like any other.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from geotrends.operators.nearby import point_cell, point_columns
from geotrends.schemas import DOCS, FIELD_MAP


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a dataset folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the dataset folder ``root``."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Storage:
    """Where and how a table is stored: location, format name and the format's options."""

    path: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The table with the columns of ``schema``; text formats do not guess types."""
        return spark.read.format(self.format).options(**self.options).schema(schema).load(self.path)

    def write(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new table."""
        rows.write.format(self.format).options(**self.options).mode("errorifexists").save(self.path)


# Folders with the rows of many writes begin with this; no write id may.
MERGED = "merged-"


# Next to them, each store lists the write ids whose rows they hold (readers skip this folder).
MERGED_IDS = "_merged_write_ids"


def merged_folder(path: str, name: str) -> str:
    """Folder of the store at ``path`` for rows that keep their own write ids."""
    return f"{path.rstrip('/')}/batch={MERGED}{name}"


def write_merged(rows: DataFrame, path: str, name: str, max_records_per_file: int | None = None) -> None:
    """Write rows of many write ids as one folder of the store at ``path``, and list those ids."""
    folder = merged_folder(path, name)
    options = {"maxRecordsPerFile": max_records_per_file} if max_records_per_file else {}
    rows.write.mode("errorifexists").options(**options).parquet(folder)
    ids = rows.sparkSession.read.parquet(folder).select("write_id").distinct()
    ids.write.parquet(f"{path.rstrip('/')}/{MERGED_IDS}/{name}")


def read_or_empty(spark: SparkSession, path: str, schema: StructType, nested: bool = False) -> DataFrame:
    """The Parquet table at ``path``, without rows if there is none; ``nested`` looks into subfolders."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", nested).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class WriteStore:
    """A Parquet table with one folder per write id; subclasses fix the columns."""

    schema: StructType = DOCS

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def columns(self) -> list[str]:
        return [f for f in self.schema.fieldNames() if f != "write_id"]

    def _stored(self, out: DataFrame) -> DataFrame:
        """Columns added to every written row (none by default)."""
        return out

    def _stored_schema(self) -> StructType:
        return self.schema

    def create(self) -> WriteStore:
        """Declare the empty table (a no-op when it already exists)."""
        empty = self._stored(self.spark.createDataFrame([], self.schema))
        empty.write.mode("ignore").parquet(merged_folder(self.path, "created"))
        return self

    def append(self, rows: DataFrame, write_id: str | None = None,
               max_records_per_file: int | None = None) -> str | None:
        """Store ``rows`` under ``write_id``, replacing only that write id's rows.

        Without rows, the write id is left without rows. A write id that compaction has
        already merged with others is not stored again. Without ``write_id`` the rows must
        carry their own ``write_id`` column; every write id present is then replaced in one job.
        """
        if write_id is not None:
            if not re.fullmatch(r"[\w.+-]+", write_id) or write_id.startswith(MERGED):
                raise ValueError(f"bad write id {write_id!r}")
            if self.is_merged(write_id):
                return write_id
            out = self._stored(rows.select(*self.columns).withColumn("write_id", F.lit(write_id)))
        else:
            # Rows of many write ids: range-partition by write id so each task writes few
            # partition folders, not one per write id. The input partition and a row hash
            # split a large write id, even one holding many copies of a row; both are
            # fixed for a row, so a recomputed task sends it to the same place.
            merged = self._merged_ids()
            if not merged.isEmpty():
                rows = rows.join(merged, "write_id", "left_anti")
            out = rows.select(*self.columns, "write_id", F.spark_partition_id().alias("_part"))
            keys = ["write_id", F.col("_part"), F.xxhash64(*self.columns)]
            out = self._stored(out.repartitionByRange(*keys).drop("_part"))
        writer = out.withColumn("batch", F.col("write_id")).write if write_id is None else out.write
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        if write_id is None:
            (writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(self.path))
        else:
            writer.mode("overwrite").parquet(f"{self.path}/batch={write_id}")
        return write_id

    def _files(self) -> DataFrame:
        """All stored rows with their folder's name as ``batch``."""
        return read_or_empty(self.spark, self.path, StructType(self._stored_schema().fields + [StructField("batch", StringType())]))

    def _merged_ids(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/{MERGED_IDS}", StructType([StructField("write_id", StringType())]), nested=True)

    def is_merged(self, write_id: str) -> bool:
        """Whether compaction has put the rows of ``write_id`` together with others; reads only the list of such ids."""
        return not self._merged_ids().where(F.col("write_id") == write_id).isEmpty()

    def read(self, stored_columns: bool = False) -> DataFrame:
        """Every stored row with its write id (empty before the first write).

        ``stored_columns`` keeps the columns a store adds on write (such as the parsed
        point of a document), which let scans skip data.
        """
        return self._read(F.lit(True), stored_columns)

    def _read(self, batch: Column, stored_columns: bool) -> DataFrame:
        """Rows of the folders that ``batch`` picks, and of the merged ones."""
        schema = self._stored_schema() if stored_columns else self.schema
        return self._files().where(batch | F.col("batch").startswith(MERGED)).select(*schema.fieldNames())

    def read_writes(self, *write_ids: str, stored_columns: bool = False) -> DataFrame:
        """Rows of the given write ids; other writes' folders are not read."""
        batch = F.col("batch").isin(list(write_ids))
        return self._read(batch, stored_columns).where(F.col("write_id").isin(list(write_ids)))

    def read_prefix(self, prefix: str, stored_columns: bool = False) -> DataFrame:
        """Rows of every write id that starts with ``prefix``."""
        batch = F.col("batch").startswith(prefix)
        return self._read(batch, stored_columns).where(F.col("write_id").startswith(prefix))


class DocStore(WriteStore):
    """The stored document table: docid, message, hashTags, location, write_id.

    Every write also stores the strictly parsed point (``lat``, ``lon``) and a
    ``point_parsed`` flag, and sorts each file by grid cell, so radius scans of
    ``read(stored_columns=True)`` skip row groups far from the centre.
    """

    schema = DOCS

    def _stored(self, out: DataFrame) -> DataFrame:
        located = out.select("*", *point_columns(F.col("location")))
        return located.sortWithinPartitions(point_cell(F.col("lat"), F.col("lon")), "lat", "lon")

    def _stored_schema(self) -> StructType:
        return StructType(DOCS.fields + [StructField("lat", DoubleType()), StructField("lon", DoubleType()),
                                         StructField("point_parsed", BooleanType())])


class RecordStore(WriteStore):
    """Stored field maps, as written through the untyped interface."""

    schema = StructType(FIELD_MAP.fields + [StructField("write_id", StringType())])


class RejectStore(WriteStore):
    """Rows a refresh could not update: the stored key and the reason."""

    schema = StructType([StructField("docid", StringType()), StructField("reason", StringType()),
                         StructField("write_id", StringType())])


class RecordRejectStore(WriteStore):
    """Field maps a refresh could not update: the store key and the reason."""

    schema = StructType([StructField("doc_key", StringType()), StructField("reason", StringType()),
                         StructField("write_id", StringType())])


class StatusRejectStore(WriteStore):
    """Statuses held back by a check: id, received_at and the reason."""

    schema = StructType([StructField("id", LongType()), StructField("received_at", TimestampType()),
                         StructField("reason", StringType()), StructField("write_id", StringType())])
