"""Streaming sources: statuses landing as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geotrends.schemas import STATUSES


def stream_glob(path: str) -> str:
    """A glob that names ``path`` itself, so a single landed file can be streamed too.

    Spark's file stream source needs a folder or a glob; a brace pattern matching just
    the last path element works for both.
    """
    if any(c in path for c in "*?[{"):  # already a glob
        return path
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{{{last}}}" if head else f"{{{last}}}"


def read_status_stream(spark: SparkSession, path: str, schema: StructType = STATUSES,
                       max_files_per_trigger: int | None = None,
                       file_format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Statuses landing under ``path`` as a stream, with the declared schema (no inference).

    ``options`` go to the file source, for example ``cleanSource``/``sourceArchiveDir``
    to move processed files out of a busy landing folder, or ``latestFirst``.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(stream_glob(path))
