"""One callable per job, taking ``(spark, root)``.

``root`` is a dataset folder holding the tables as ``<name>.parquet``: statuses,
docs, latest_statuses, index_records and places. Jobs that write (ingest, backfill,
refresh, compaction, live rankings) write under a fresh folder inside the shared
folder named by ``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from geotrends.operators import documents, nearby, quality
from geotrends.operators.moves import impossible_moves as find_impossible_moves
from geotrends.plans import hot_spots as spots
from geotrends.plans import maintenance, nearest, refresh, reports, tag_sets
from geotrends.session import run_dir, shared_dir
from geotrends.sources.snapshots import SnapshotStore
from geotrends.sources.tables import (
    DocStore,
    RecordRejectStore,
    RecordStore,
    RejectStore,
    StatusRejectStore,
    Storage,
    read_table,
    table_path,
)
from geotrends.streaming import bursts, changes, ingest, live

log = logging.getLogger(__name__)


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "docs")


def _places(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "places")


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "latest_statuses")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_records")


# Reports near the default centre ---------------------------------------------------

def top_tags_nearby(spark: SparkSession, root: str) -> DataFrame:
    """Top 40 hashtags of stored documents within 50 km of San Francisco."""
    docs = _docs(spark, root)
    result = reports.top_tags_nearby(docs)
    near = reports.near_docs(docs, *reports.DEFAULT_CENTRE, reports.DEFAULT_KM)
    for line in reports.preview_lines(near, 5):
        log.info("near document %s", line)
    return result


def location_report(spark: SparkSession, root: str) -> DataFrame:
    """Top tags, top words and bare top words near San Francisco, as report lines.

    The lines are also written as a text report; the preview logs five near documents.
    """
    docs = _docs(spark, root)
    shared_dir(spark)
    report = reports.location_report(docs).checkpoint(eager=True)
    reports.write_report_text(report, run_dir(spark, "location_report"))
    near = reports.near_docs(docs, *reports.DEFAULT_CENTRE, reports.DEFAULT_KM)
    for line in reports.preview_lines(near, 5):
        log.info("near document %s", line)
    return report


def tag_counts_nearby(spark: SparkSession, root: str) -> DataFrame:
    """Full hashtag histogram of documents within 50 km of San Francisco."""
    docs = _docs(spark, root)
    return reports.tag_counts(reports.near_docs(docs.select("hashTags", "location"),
                                                *reports.DEFAULT_CENTRE, reports.DEFAULT_KM))


def word_counts_nearby(spark: SparkSession, root: str) -> DataFrame:
    """Full word histogram of documents within 50 km of San Francisco."""
    docs = _docs(spark, root)
    return reports.word_counts(reports.near_docs(docs, *reports.DEFAULT_CENTRE, reports.DEFAULT_KM))


def tag_string_counts(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of unsplit hashtag strings of documents within 50 km of San Francisco."""
    docs = _docs(spark, root)
    return reports.tag_string_counts(reports.near_docs(docs.select("hashTags", "location"),
                                                       *reports.DEFAULT_CENTRE, reports.DEFAULT_KM))


def approx_top_tags_nearby(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top 40 hashtags near San Francisco from sketches."""
    return reports.approx_top_tags_nearby(_docs(spark, root))


def approx_top_words_nearby(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top 40 words near San Francisco from sketches."""
    return reports.approx_top_words_nearby(_docs(spark, root))


# Whole-store rankings ----------------------------------------------------------------

def top_tags_all(spark: SparkSession, root: str) -> DataFrame:
    """Top 40 hashtags over the whole document store."""
    return reports.top_tags(_docs(spark, root).select("hashTags"))


def top_words_all(spark: SparkSession, root: str) -> DataFrame:
    """Top 40 words over all fields of the whole document store."""
    return reports.top_words(_docs(spark, root))


# Per report centre ----------------------------------------------------------------

def top_tags_per_place(spark: SparkSession, root: str) -> DataFrame:
    """Top 40 hashtags within the radius of every valid report centre."""
    return reports.top_tags_per_place(_docs(spark, root), _places(spark, root))


def local_tags_per_place(spark: SparkSession, root: str) -> DataFrame:
    """The 40 hashtags most typical of every valid report centre, against the whole store."""
    return reports.local_tags_per_place(_docs(spark, root), _places(spark, root))


def top_words_per_place(spark: SparkSession, root: str) -> DataFrame:
    """Top 40 words within the radius of every valid report centre."""
    return reports.top_words_per_place(_docs(spark, root), _places(spark, root))


def nearby_counts_per_place(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and distinct docids within the radius of every valid report centre."""
    return reports.nearby_counts_per_place(_docs(spark, root), _places(spark, root))


def place_docs(spark: SparkSession, root: str) -> DataFrame:
    """Every (centre, document) pair within the centre's radius, with the distance."""
    return reports.place_docs(_docs(spark, root), _places(spark, root))


def approx_distinct_tags_per_place(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct hashtags within each valid centre's radius."""
    return reports.approx_distinct_tags_per_place(_docs(spark, root), _places(spark, root))


def top_tags_nearby_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Top 40 hashtags of landed statuses within 50 km of San Francisco."""
    return reports.top_tags_nearby_statuses(read_table(spark, root, "statuses"))


def top_tags_per_user_nearby(spark: SparkSession, root: str) -> DataFrame:
    """Top 40 hashtags of each author within 50 km of San Francisco."""
    return reports.top_tags_per_user_nearby(read_table(spark, root, "statuses"))


def tag_trends_per_place(spark: SparkSession, root: str) -> DataFrame:
    """Per valid centre and posting day, the 10 hashtags that rose most over the day before."""
    return reports.tag_trends_per_place(read_table(spark, root, "statuses"), _places(spark, root))


def tag_sets_nearby(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags that are used together within 50 km of San Francisco."""
    docs = _docs(spark, root).select("hashTags", "location")
    return tag_sets.tag_sets(reports.near_docs(docs, *reports.DEFAULT_CENTRE, reports.DEFAULT_KM))


def nearest_docs_per_place(spark: SparkSession, root: str) -> DataFrame:
    """The 40 stored documents nearest to every report centre, however far away."""
    return nearest.nearest_docs_per_place(_docs(spark, root), _places(spark, root))


def hot_spots(spark: SparkSession, root: str) -> DataFrame:
    """Where stored documents crowd together, as centres and radii for further reports."""
    return spots.hot_spots(_docs(spark, root))


# Data checks ------------------------------------------------------------------------

def validate_places(spark: SparkSession, root: str) -> DataFrame:
    """Every report centre with valid and the first rule it breaks."""
    return nearby.validate_places(_places(spark, root))


def validate_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Landed statuses whose point is unusable, with the reason; the others are stored unchanged."""
    out = run_dir(spark, "validate_statuses")
    passed, rejected = quality.quarantine_statuses(read_table(spark, root, "statuses"))
    passed.write.parquet(f"{out}/passed")
    store = StatusRejectStore(spark, f"{out}/rejects")
    store.append(rejected, "check")
    return store.read_writes("check").select("id", "received_at", "reason")


def impossible_moves(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive statuses of an author too far apart for the time between them."""
    return find_impossible_moves(read_table(spark, root, "statuses"))


def parse_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every stored location read as a point (lat/lon null when it is not one)."""
    return maintenance.parse_locations(_docs(spark, root))


def duplicate_docids(spark: SparkSession, root: str) -> DataFrame:
    """docids stored more than once, with their number of rows and distinct versions."""
    return quality.duplicate_docids(_docs(spark, root))


def stale_docs(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose stored copies differ from the current version of their status."""
    return quality.stale_docs(_docs(spark, root), _latest(spark, root))


def arrival_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day, how late statuses land after posting."""
    return maintenance.arrival_delay_profile(read_table(spark, root, "statuses"))


# Field maps -------------------------------------------------------------------------

def to_records(spark: SparkSession, root: str) -> DataFrame:
    """Each landed status as a sparse field map."""
    return documents.to_records(read_table(spark, root, "statuses"))


def stringify_records(spark: SparkSession, root: str) -> DataFrame:
    """Stored field maps without the store key and without null-valued entries."""
    return documents.stringify_records(_records(spark, root))


def field_rows(spark: SparkSession, root: str) -> DataFrame:
    """One (doc_key, field, value) row per present field of every stored field map."""
    return documents.field_rows(_records(spark, root))


def records_to_docs(spark: SparkSession, root: str) -> DataFrame:
    """Field maps stored as typed documents under a new write id (plus a sparse JSON export)."""
    out = run_dir(spark, "records_to_docs")
    store = DocStore(spark, f"{out}/docs")
    typed = documents.records_to_docs(_records(spark, root))
    store.append(typed, "records-import")
    documents.sparse_json(_records(spark, root)).write.text(f"{out}/sparse_json")
    return store.read_writes("records-import").drop("write_id")


# Writes into the document store -------------------------------------------------------

def backfill_docs(spark: SparkSession, root: str) -> DataFrame:
    """Every landed status converted to a document in one run, under one write id."""
    store = DocStore(spark, f"{run_dir(spark, 'backfill_docs')}/docs")
    stored = maintenance.backfill_docs(read_table(spark, root, "statuses"), store, "backfill-1")
    return stored.drop("write_id")


def compact_docs(spark: SparkSession, root: str) -> DataFrame:
    """The document table rewritten into large files clustered by point, rows unchanged."""
    path = f"{run_dir(spark, 'compact_docs')}/docs"
    return maintenance.compacted_docs(maintenance.compact_docs(_docs(spark, root), path))


def purge_deleted_docs(spark: SparkSession, root: str) -> DataFrame:
    """The document table without documents whose status was deleted, written as a new store."""
    out = run_dir(spark, "purge_deleted_docs")
    kept, _ = maintenance.purge_deleted_docs(_docs(spark, root), _latest(spark, root), f"{out}/docs", f"{out}/removed")
    return kept


def copy_store(spark: SparkSession, root: str) -> DataFrame:
    """The document table copied into JSON text, one object of non-null fields per document."""
    target = Storage(f"{run_dir(spark, 'copy_store')}/docs", "json", {"ignoreNullFields": "true"})
    return maintenance.copy_table(spark, Storage(table_path(root, "docs")), target)


# Refresh ----------------------------------------------------------------------------

# Seed and fraction of the repeatable key-hash sample used by the registered refresh jobs;
# the refresh itself defaults to an unseeded Bernoulli sample at 0.00001.
REFRESH_SEED = 42
REFRESH_FRACTION = 0.1


def sample_docs(spark: SparkSession, root: str) -> DataFrame:
    """A Bernoulli sample of stored rows at the job's fraction, unseeded."""
    return refresh.sample_docs(_docs(spark, root))


def refresh_docs(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a key-hash sample of stored documents; returns the rows appended."""
    out = run_dir(spark, "refresh_docs")
    result = refresh.refresh_docs(_docs(spark, root), _latest(spark, root), DocStore(spark, f"{out}/docs"),
                                  RejectStore(spark, f"{out}/rejects"), "1", REFRESH_SEED, REFRESH_FRACTION)
    return result.refreshed.drop("write_id")


def refresh_docs_replace(spark: SparkSession, root: str) -> DataFrame:
    """Refresh in replace mode into a new document table; returns that table."""
    out = run_dir(spark, "refresh_docs_replace")
    table, _ = refresh.refresh_docs_replace(_docs(spark, root), _latest(spark, root), f"{out}/docs",
                                            RejectStore(spark, f"{out}/rejects"), "1", REFRESH_SEED,
                                            REFRESH_FRACTION)
    return table


def refresh_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The sampled stored rows a refresh cannot update, with the reason."""
    return refresh.refresh_rejects(_docs(spark, root), _latest(spark, root), REFRESH_SEED, REFRESH_FRACTION)


def refresh_records(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a key-hash sample of stored field maps; returns the maps appended."""
    out = run_dir(spark, "refresh_records")
    result = refresh.refresh_records(_records(spark, root), _latest(spark, root),
                                     RecordStore(spark, f"{out}/records"),
                                     RecordRejectStore(spark, f"{out}/rejects"), "1", REFRESH_SEED,
                                     REFRESH_FRACTION)
    return result.refreshed.drop("write_id")


def refresh_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the whole store in key-hash rounds; returns each docid's first round."""
    out = run_dir(spark, "refresh_sweep")
    return refresh.refresh_sweep(_docs(spark, root), _latest(spark, root), DocStore(spark, f"{out}/docs"),
                                 RejectStore(spark, f"{out}/rejects"), f"{out}/progress", "1")


# Streams ----------------------------------------------------------------------------

def _statuses_path(root: str) -> str:
    return table_path(root, "statuses")


def ingest_live(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed statuses into the document store; returns what was stored."""
    out = run_dir(spark, "ingest_live")
    store = DocStore(spark, f"{out}/docs")
    query = ingest.ingest_live(spark, _statuses_path(root), store, f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    return store.read_prefix("live-").drop("write_id")


def ingest_and_compact(spark: SparkSession, root: str) -> DataFrame:
    """Append landed statuses to the stored documents while that store is compacted; returns the store.

    The status table is laid out as four landed files first, so that it arrives in several micro-batches.
    """
    out = run_dir(spark, "ingest_and_compact")
    store = SnapshotStore(spark, f"{out}/docs")
    store.append(_docs(spark, root), "stored", 0)
    read_table(spark, root, "statuses").repartitionByRange(4, "received_at").write.parquet(f"{out}/landing")
    query = ingest.ingest_and_compact(spark, f"{out}/landing", store, f"{out}/checkpoint", compact_every=2,
                                      available_now=True, max_files_per_trigger=1)
    query.awaitTermination()
    return store.read().drop("write_id")


def follow_changes(spark: SparkSession, root: str) -> DataFrame:
    """The document store kept current from the landed feed of new, edited and deleted statuses."""
    out = run_dir(spark, "follow_changes")
    store = changes.VersionStore(spark, f"{out}/versions")
    query = changes.follow_changes(spark, table_path(root, "landing_[123]"), store, f"{out}/checkpoint",
                                   available_now=True, max_files_per_trigger=1)
    query.awaitTermination()
    return changes.current_docs(_docs(spark, root), store.read())


def stream_author_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Live list of bursts: five or more statuses of one author, each within 10 minutes of the last."""
    out = run_dir(spark, "stream_author_bursts")
    store = bursts.SpanStore(spark, f"{out}/spans")
    bursts.stream_author_bursts(spark, _statuses_path(root), store, f"{out}/checkpoint", available_now=True).awaitTermination()
    return bursts.current_bursts(store.read())


def ingest_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed statuses, storing each id once; returns what was stored."""
    out = run_dir(spark, "ingest_dedup")
    store = DocStore(spark, f"{out}/docs")
    query = ingest.ingest_dedup(spark, _statuses_path(root), store, f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    return store.read_prefix("dedup-").drop("write_id")


def stream_top_tags_nearby(spark: SparkSession, root: str) -> DataFrame:
    """Live top 40 hashtags near San Francisco; returns the ranking after the last batch."""
    out = run_dir(spark, "stream_top_tags_nearby")
    query = live.stream_top_tags_nearby(spark, _statuses_path(root), f"{out}/ranking", f"{out}/checkpoint",
                                        available_now=True)
    query.awaitTermination()
    return _snapshot_or_empty(spark, f"{out}/ranking", "tag string, cnt bigint")


def stream_place_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live per-centre status counts; returns the counts after the last batch."""
    out = run_dir(spark, "stream_place_counts")
    query = live.stream_place_counts(spark, _statuses_path(root), _places(spark, root), f"{out}/counts",
                                     f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    return _snapshot_or_empty(spark, f"{out}/counts", "place_id bigint, n_rows bigint")


def stream_hourly_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly hashtag counts of every hour closed by the watermark."""
    out = run_dir(spark, "stream_hourly_tag_counts")
    query = live.stream_hourly_tag_counts(spark, _statuses_path(root), f"{out}/counts", f"{out}/checkpoint",
                                          available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/counts")


def _snapshot_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    snapshot = live.read_snapshot(spark, path)
    return snapshot if snapshot is not None else spark.createDataFrame([], schema)
