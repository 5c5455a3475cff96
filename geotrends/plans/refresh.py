"""Refresh of stored documents against the current versions of their statuses.

A run samples stored rows, looks each docid up among the current statuses, stores the
refreshed documents once under the run's own write id and records the rows it could
not refresh. The run's own write id is excluded from its input, so a retry reads the
same rows and replaces its earlier partial output instead of adding to it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.functions import field_or_default, parse_id
from geotrends.functions.sampling import key_hash_sampled
from geotrends.operators.refresh import (
    BROADCAST_KEYS_LIMIT,
    lookup_current,
    refreshed_docs,
    refreshed_records,
    rejects,
    sample_by_key,
    unknown_ids,
)
from geotrends.operators.nearby import point_columns
from geotrends.plans.reports import preview_lines
from geotrends.schemas import DOCS
from geotrends.sources.tables import DocStore, RecordRejectStore, RecordStore, RejectStore, write_merged

log = logging.getLogger(__name__)

# The job's own sampling rate: a Bernoulli sample without replacement, unseeded.
DEFAULT_FRACTION = 0.00001


@dataclass
class RefreshResult:
    """What a refresh run stored: its rows, its rejects and how many rows it refreshed."""

    write_id: str
    refreshed: DataFrame
    rejects: DataFrame
    n_refreshed: int
    preview: list[str]


def sample_docs(docs: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int | None = None) -> DataFrame:
    """Bernoulli sample of stored rows without replacement; each row kept with ``fraction``."""
    return docs.sample(withReplacement=False, fraction=fraction, seed=seed)


def _sample(df: DataFrame, key, seed: int | None, fraction: float) -> DataFrame:
    """Key-hash sample when seeded (repeatable, copies together), else Bernoulli."""
    if seed is None:
        return sample_docs(df, fraction)
    return sample_by_key(df, key, seed, fraction)


def refresh_docs(docs: DataFrame, latest: DataFrame, store: DocStore, reject_store: RejectStore,
                 run_id: str, seed: int | None = None, fraction: float = DEFAULT_FRACTION) -> RefreshResult:
    """Sample stored documents, refresh the hits, append them once under ``refresh-<run_id>``.

    Rejects (docid, reason) go to ``reject_store`` under the same write id. The lookup
    result is persisted so hits and rejects come from one pass over the sample.
    """
    write_id = f"refresh-{run_id}"
    docs_in = docs.where(F.col("write_id") != F.lit(write_id))
    preview = preview_lines(docs_in, 5)
    for line in preview:
        log.info("stored document %s", line)
    sampled = _sample(docs_in.select("docid"), F.col("docid"), seed, fraction).persist(StorageLevel.MEMORY_AND_DISK)
    looked_up = lookup_current(sampled, latest, F.col("docid")).drop("_cur_fields").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        store.append(refreshed_docs(looked_up), write_id)
        reject_store.append(rejects(looked_up), write_id)
    finally:
        looked_up.unpersist()
        sampled.unpersist()
    refreshed = store.read_writes(write_id)
    n_refreshed = refreshed.count()
    log.info("Updating %d documents", n_refreshed)
    return RefreshResult(write_id, refreshed, reject_store.read_writes(write_id), n_refreshed, preview)


def refresh_rejects(docs: DataFrame, latest: DataFrame, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """The sampled rows a refresh cannot update, as (docid, reason), without writing."""
    return unknown_ids(sample_by_key(docs.select("docid"), F.col("docid"), seed, fraction), latest)


def refresh_docs_replace(docs: DataFrame, latest: DataFrame, path: str, reject_store: RejectStore,
                         run_id: str, seed: int | None = None, fraction: float = DEFAULT_FRACTION,
                         broadcast_keys_limit: int = BROADCAST_KEYS_LIMIT) -> tuple[DataFrame, int]:
    """Refresh in replace mode into a new table at ``path``; returns (table, refreshed ids).

    Every refreshed id keeps only its current version (one row under the run's write
    id); rows with an invalid docid or an id that was not refreshed stay unchanged.
    Failed lookups keep their old rows. The input is never overwritten.
    """
    write_id = f"refresh-{run_id}"
    sampled = _sample(docs.select("docid"), F.col("docid"), seed, fraction).persist(StorageLevel.MEMORY_AND_DISK)
    looked_up = lookup_current(sampled, latest, F.col("docid"), broadcast_keys_limit).drop("_cur_fields").persist(
        StorageLevel.MEMORY_AND_DISK)
    hits = None
    try:
        # One current version per refreshed id, computed once: it is counted, joined
        # against and written.
        hits = (looked_up.where(F.col("outcome") == "refreshed")
                .select(F.col("_id").alias("hit_id"), F.col("_cur_docid").alias("docid"),
                        F.col("_cur_message").alias("message"), F.col("_cur_hashTags").alias("hashTags"),
                        F.col("_cur_location").alias("location"))
                .dropDuplicates(["hit_id"])).persist(StorageLevel.MEMORY_AND_DISK)
        n_ids = hits.count()
        hit_ids = hits.select("hit_id")
        if n_ids <= broadcast_keys_limit:
            hit_ids = F.broadcast(hit_ids)
        keyed = docs.withColumn("_id", parse_id(F.col("docid")))
        # Rows without a valid id are kept as they are and stay out of the join.
        with_id = keyed.where(F.col("_id").isNotNull())
        kept = (with_id.join(hit_ids, with_id["_id"] == hit_ids["hit_id"], "left_anti")
                .unionByName(keyed.where(F.col("_id").isNull())).select(*DOCS.fieldNames()))
        fresh = hits.select("docid", "message", "hashTags", "location", F.lit(write_id).alias("write_id"))
        write_merged(kept.unionByName(fresh).select("*", *point_columns(F.col("location"))), path, "replaced")
        reject_store.append(rejects(looked_up), write_id)
    finally:
        if hits is not None:
            hits.unpersist()
        looked_up.unpersist()
        sampled.unpersist()
    log.info("Updating %d ids", n_ids)
    return DocStore(docs.sparkSession, path).read(), n_ids


def refresh_records(records: DataFrame, latest: DataFrame, store: RecordStore,
                    reject_store: RecordRejectStore, run_id: str, seed: int | None = None,
                    fraction: float = DEFAULT_FRACTION) -> RefreshResult:
    """Refresh through field maps: sample by each map's docid ('' when absent), fetch the
    current status, append refreshed maps once; rejects keep the store's doc_key."""
    write_id = f"refresh-{run_id}"
    records_in = records.where(F.col("write_id") != F.lit(write_id)) if "write_id" in records.columns else records
    docid = field_or_default(F.col("fields"), "docid", "")
    keyed = records_in.select("doc_key", docid.alias("docid"))
    sampled = _sample(keyed, F.col("docid"), seed, fraction).persist(StorageLevel.MEMORY_AND_DISK)
    looked_up = lookup_current(sampled, latest, F.col("docid")).select("doc_key", "_cur_fields", "outcome").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        store.append(refreshed_records(looked_up), write_id)
        reject_store.append(rejects(looked_up, key="doc_key"), write_id)
    finally:
        looked_up.unpersist()
        sampled.unpersist()
    refreshed = store.read_writes(write_id)
    n_refreshed = refreshed.count()
    log.info("Updating %d records", n_refreshed)
    return RefreshResult(write_id, refreshed, reject_store.read_writes(write_id), n_refreshed, [])


# Sweep -------------------------------------------------------------------------------

# Rounds tried one by one in generated code before the loop over the remaining ones;
# 40 rounds at a tenth settle all but 1.5% of the keys.
UNROLLED_ROUNDS = 40


def first_round(docid, fraction: float, max_rounds: int, unrolled: int = UNROLLED_ROUNDS):
    """The first round r in 1..max_rounds whose key-hash sample (seed r) takes ``docid``.

    The first ``unrolled`` rounds are CASE WHEN branches, tried in order and compiled
    with the stage; evaluation stops at the first round that takes the key. Keys no
    early round takes go through a loop over the remaining rounds that stops hashing
    once a round has taken the key. A key costs about 1/fraction hashes on average.
    """
    head = None
    for r in range(1, min(unrolled, max_rounds) + 1):
        hit = key_hash_sampled(docid, r, fraction)
        head = F.when(hit, F.lit(r)) if head is None else head.when(hit, F.lit(r))
    if max_rounds <= unrolled:
        return head if head is not None else F.lit(None).cast("int")
    rest = F.aggregate(
        F.sequence(F.lit(unrolled + 1), F.lit(max_rounds)), F.lit(None).cast("int"),
        lambda acc, r: F.when(acc.isNull() & key_hash_sampled(docid, r, fraction), r).otherwise(acc))
    return rest if head is None else F.coalesce(head, rest)


def sweep_schedule(docs: DataFrame, fraction: float = 0.1, max_rounds: int = 200) -> DataFrame:
    """(docid, first_round) per distinct docid: the round of a sweep that first samples it.

    Rounds stop after the first round by which every docid has been sampled, or after
    ``max_rounds``, so a docid no round takes within the limit gets null.
    """
    return docs.select("docid").distinct().select(
        "docid", first_round(F.col("docid"), fraction, max_rounds).alias("first_round"))


def _swept(spark, progress_path: str) -> DataFrame:
    """(docid, round, pass) of every docid that a sweep has handled; empty before its first round."""
    schema = "docid string, round int, pass int"
    try:
        return spark.read.schema(schema).parquet(progress_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _chunks(rounds: list[int], rows_per_round: dict[int, int], target_rows: int) -> list[list[int]]:
    """Consecutive rounds grouped so each group refreshes about ``target_rows`` rows."""
    chunks, current, size = [], [], 0
    for r in rounds:
        current.append(r)
        size += rows_per_round.get(r, 0)
        if size >= target_rows:
            chunks.append(current)
            current, size = [], 0
    if current:
        chunks.append(current)
    return chunks


def refresh_sweep(docs: DataFrame, latest: DataFrame, store: DocStore, reject_store: RejectStore,
                  progress_path: str, run_id: str, fraction: float = 0.1, max_rounds: int = 200,
                  rows_per_job: int = 50_000_000) -> DataFrame:
    """Refresh the whole store in rounds of key-hash samples, seed r in round r.

    Round r refreshes the rows whose docid round r samples first; rows written by the
    sweep itself are never input. A row's round is a function of its docid, computed
    once per row, so consecutive rounds run together in Spark jobs of about
    ``rows_per_job`` rows (sampled rows shrink by a tenth per round), each writing every
    round under its own write id ``sweep-<run_id>-r<r>``. The docids of finished rounds are
    recorded at ``progress_path``. A restarted sweep leaves those out, so it continues at the
    first unfinished round; documents stored since under new docids get their round too, as a
    further pass with its own write id ``sweep-<run_id>-r<r>-<pass>``. Only docids are kept
    between rounds, never texts. Returns the schedule (docid, first_round).
    """
    spark = docs.sparkSession
    docids = docs.where(~F.col("write_id").startswith(F.lit(f"sweep-{run_id}-"))).select("docid")
    swept = _swept(spark, progress_path)
    # At most max_rounds small rows reach the driver, here and below.
    passes = {r["round"]: r["last"] + 1 for r in swept.groupBy("round").agg(F.max("pass").alias("last")).collect()}
    # Checkpointed, so rounds recorded below do not change what the rows are computed from.
    rows = docids.join(swept.select("docid").checkpoint(), "docid", "left_anti") if passes else docids
    rows = rows.withColumn("_round", first_round(F.col("docid"), fraction, max_rounds)).where(
        "_round IS NOT NULL").persist(StorageLevel.MEMORY_AND_DISK)
    next_pass = [passes.get(r, 0) for r in range(1, max_rounds + 1)]
    write_ids = [f"sweep-{run_id}-r{r}" + (f"-{n}" if n else "") for r, n in enumerate(next_pass, 1)]
    try:
        per_round = {r["_round"]: r["count"] for r in rows.groupBy("_round").count().collect()}
        for chunk in _chunks(sorted(per_round), per_round, max(1, rows_per_job)):
            part = rows.where(F.col("_round").isin(chunk))
            looked_up = lookup_current(part, latest, F.col("docid")).drop("_cur_fields").withColumn(
                "write_id", F.get(F.lit(write_ids), F.col("_round") - 1)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                store.append(refreshed_docs(looked_up, keep=["write_id"]))
                reject_store.append(rejects(looked_up, keep=["write_id"]))
            finally:
                looked_up.unpersist()
            done = part.distinct().select("docid", F.col("_round").alias("round"),
                                          F.get(F.lit(next_pass), F.col("_round") - 1).alias("pass"))
            done.write.mode("append").parquet(progress_path)
            log.info("sweep %s finished rounds %d..%d", run_id, chunk[0], chunk[-1])
    finally:
        rows.unpersist()
    return sweep_schedule(docids, fraction, max_rounds).checkpoint(eager=True)
