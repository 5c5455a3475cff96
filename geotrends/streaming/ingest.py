"""Live ingest: landed statuses become stored documents, one micro-batch at a time.

Each micro-batch is written under its own write id ``<stream>-<batch id>`` with a
dynamic partition overwrite. A batch that is replayed after a failure therefore
replaces its own rows instead of adding them again, and the checkpoint, which holds the
source progress (and, for the de-duplicating ingest, the ids already stored), makes a
restart resume where the last committed batch ended. A new checkpoint needs a new
stream name because batch ids restart at 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotrends.operators.documents import document_columns, to_docs
from geotrends.schemas import DOC_FIELDS
from geotrends.sources.snapshots import SnapshotStore
from geotrends.sources.streams import read_status_stream
from geotrends.sources.tables import DocStore

DEFAULT_INTERVAL = "1 second"
PREVIEW_ROWS = 10


def log_preview(batch: DataFrame, batch_id: int, n: int = PREVIEW_ROWS) -> None:
    """Print the first ``n`` documents of a micro-batch (a bounded read of the batch)."""
    rows = batch.limit(n).collect()
    print(f"-- batch {batch_id}: first {len(rows)} documents")
    for row in rows:
        print(row.asDict())


def start_stream(frame: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str,
                 name: str, interval: str = DEFAULT_INTERVAL, available_now: bool = False,
                 output_mode: str = "append") -> StreamingQuery:
    """Start ``frame`` with a foreachBatch handler, a checkpoint and a processing-time trigger.

    ``available_now`` processes what has landed and stops (for backfills and tests).
    """
    writer = (frame.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handle_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def ingest_live(spark: SparkSession, source: str, store: DocStore, checkpoint: str,
                stream_name: str = "live", interval: str = DEFAULT_INTERVAL,
                available_now: bool = False, max_files_per_trigger: int | None = None,
                preview_rows: int = PREVIEW_ROWS, source_options: dict[str, str] | None = None) -> StreamingQuery:
    """Continuously store one document per landed status row (redeliveries included)."""
    docs = to_docs(read_status_stream(spark, source, max_files_per_trigger=max_files_per_trigger,
                                      options=source_options))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if preview_rows:
            log_preview(batch, batch_id, preview_rows)
        store.append(batch, f"{stream_name}-{batch_id}")

    return start_stream(docs, handle, checkpoint, f"ingest-{stream_name}", interval, available_now)


def ingest_and_compact(spark: SparkSession, source: str, store: SnapshotStore, checkpoint: str,
                       stream_name: str = "live", compact_every: int = 1000, interval: str = DEFAULT_INTERVAL,
                       available_now: bool = False, max_files_per_trigger: int | None = None,
                       source_options: dict[str, str] | None = None) -> StreamingQuery:
    """Live ingest into a store that stays in use for good: its small appends are put together on the way.

    The store is compacted after every ``compact_every`` micro-batches. Other processes may
    read and compact it at any time; with ``compact_every=0`` only they do.
    """
    docs = to_docs(read_status_stream(spark, source, max_files_per_trigger=max_files_per_trigger,
                                      options=source_options))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, stream_name, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.compact()

    return start_stream(docs, handle, checkpoint, f"ingest-{stream_name}", interval, available_now)


# De-duplicating ingest ---------------------------------------------------------------

def first_copies(statuses: DataFrame) -> DataFrame:
    """One document per status id over the whole stream: the preferred copy of the first
    micro-batch that holds the id.

    A running aggregation per id keeps the preferred copy (earliest received_at, then the
    least texts in code-point order, nulls first) and the first and last time of the
    batches that held the id. The two are equal exactly when the id is new, whatever the
    clock does between batches, so no id is lost or stored twice after a clock correction.
    Needs output mode ``update``. The state holds one copy per id.
    """
    cols = document_columns(F.col("id"), F.col("text"), F.col("hashtags"), F.col("geo"))
    copy = F.struct(F.col("received_at"), *cols[1:], cols[0])
    seen = statuses.select("id", copy.alias("copy"), F.current_timestamp().alias("batch_time"))
    per_id = seen.groupBy("id").agg(F.min("copy").alias("best"), F.min("batch_time").alias("first_seen"),
                                    F.max("batch_time").alias("last_seen"))
    return per_id.where("first_seen = last_seen").select(*[F.col(f"best.{name}").alias(name) for name in DOC_FIELDS])


def ingest_dedup(spark: SparkSession, source: str, store: DocStore, checkpoint: str,
                 stream_name: str = "dedup", interval: str = DEFAULT_INTERVAL,
                 available_now: bool = False, max_files_per_trigger: int | None = None,
                 source_options: dict[str, str] | None = None) -> StreamingQuery:
    """Live ingest that stores each status id once, across micro-batches and restarts."""
    docs = first_copies(read_status_stream(spark, source, max_files_per_trigger=max_files_per_trigger,
                                           options=source_options))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, f"{stream_name}-{batch_id}")

    return start_stream(docs, handle, checkpoint, f"ingest-{stream_name}", interval, available_now, output_mode="update")
