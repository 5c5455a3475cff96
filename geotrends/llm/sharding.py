"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a 64-bit hash. The boundaries between shards are found before any
document moves: each round counts the exact bytes below a set of probe keys in every
partition, then narrows the interval around each wanted boundary, until the boundaries meet
the tolerance. Only then is every document exchanged, once, straight into its place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from geotrends.llm.columns import free_name, whole_text

ROW_BYTES = 16
LOWEST, HIGHEST = -(2**63), 2**63 - 1


@dataclass
class Boundary:
    """A wanted boundary: keys below ``low`` hold too few bytes, keys below ``high`` enough."""

    target: float
    low: int
    low_bytes: int
    low_rows: int
    high: int
    high_bytes: int
    high_rows: int

    def best(self) -> int:
        nearer_low = self.target - self.low_bytes <= self.high_bytes - self.target
        return self.low if nearer_low else self.high

    def met(self, tolerance: float) -> bool:
        off = min(self.target - self.low_bytes, self.high_bytes - self.target)
        undivided = self.high_rows - self.low_rows <= 1 or self.high - self.low <= 1
        return off <= tolerance or undivided

    def probes(self, n: int) -> list[int]:
        width = self.high - self.low
        return [self.low + width * i // (n + 1) for i in range(1, n + 1)]


def count_below(keyed: DataFrame, probes: list[int]) -> tuple[list[int], list[int]]:
    """Exact bytes and rows with a key below each probe; ``keyed`` has columns key and size.

    Each partition sends one small row per non-empty gap between probes.
    """
    edges = np.array(probes, dtype=np.int64)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.zeros(len(edges) + 1, dtype=np.int64)
        rows = np.zeros(len(edges) + 1, dtype=np.int64)
        for batch in batches:
            gap = np.searchsorted(edges, batch.column(0).to_numpy(zero_copy_only=False), side="right")
            np.add.at(size, gap, batch.column(1).to_numpy(zero_copy_only=False))
            rows += np.bincount(gap, minlength=len(rows))
        gap = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(gap), pa.array(size[gap]), pa.array(rows[gap])],
                                         names=["gap", "size", "n"])

    counted = (keyed.mapInArrow(histogram, "gap long, size long, n long")
               .groupBy("gap").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect())
    sizes, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
    for row in counted:
        sizes[row.gap], rows[row.gap] = row["size"], row.n
    return np.cumsum(sizes)[:-1].tolist(), np.cumsum(rows)[:-1].tolist()


def find_boundaries(keyed: DataFrame, parts: int, tolerance: float, probes: int) -> list[int]:
    """Keys that cut ``keyed`` into ``parts`` ranges of near-equal bytes, in order.

    ``tolerance`` is in bytes. A boundary that no key can meet gets the nearest one.
    """
    rows, total = keyed.agg(F.count(F.lit(1)), F.sum("size")).first()
    total = total or 0
    wanted = [Boundary(total * i / parts, LOWEST, 0, 0, HIGHEST, total, rows) for i in range(1, parts)]
    while open_ones := [b for b in wanted if not b.met(tolerance)]:
        keys = sorted({key for b in open_ones for key in b.probes(probes)})
        below, rows_below = count_below(keyed, keys)
        for b in open_ones:
            at = int(np.searchsorted(below, b.target))
            if at > 0 and keys[at - 1] > b.low:
                b.low, b.low_bytes, b.low_rows = keys[at - 1], below[at - 1], rows_below[at - 1]
            if at < len(keys) and keys[at] < b.high:
                b.high, b.high_bytes, b.high_rows = keys[at], below[at], rows_below[at]
    return sorted(b.best() for b in wanted)


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   tolerance: float = 0.001, probes: int = 32) -> DataFrame:
    """``docs`` with columns ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    ``size`` is the text's UTF-8 bytes plus 16. Shards differ from the mean by at most
    ``tolerance`` of it on either side, or by one document where documents are larger.
    Each shard is exchanged in several pieces, so no task holds a whole shard. ``docs`` is
    read several times and must give the same rows each time, as a stored table does.

    Null texts count as empty. Rows that agree in id and text share a key and stay in one
    piece. An empty table gives an empty result. Existing columns named ``size``, ``shard``
    or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    key, piece, first = (free_name(docs, n) for n in ("sort_key", "piece", "first_slot"))
    text = whole_text(text_col)
    sized = (docs.withColumn(key, F.xxhash64(F.col(id_col), text))
             .withColumn("size", F.octet_length(text).cast("long") + ROW_BYTES))
    keyed = sized.select(F.col(key).alias("key"), "size").persist()

    per_shard = max(1, math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / shards))
    parts = shards * per_shard
    mean = (keyed.agg(F.sum("size")).first()[0] or 0) / shards
    edges = find_boundaries(keyed, parts, tolerance * mean / 2, probes)
    _, rows_below = count_below(keyed, edges) if edges else ([], [])
    keyed.unpersist()

    # Row number at which each piece starts, counted from the start of its shard.
    starts = np.array([0, *rows_below], dtype=np.int64)
    slots = starts - np.repeat(starts[::per_shard], per_shard)
    edge_keys = np.array(edges, dtype=np.int64)

    @F.pandas_udf(IntegerType())
    def piece_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edge_keys, keys.to_numpy(), side="right").astype(np.int32))

    offsets = F.broadcast(spark.createDataFrame(
        [(i, int(slot)) for i, slot in enumerate(slots)], f"{piece} int, {first} long"))
    in_piece = Window.partitionBy(piece).orderBy(key, id_col)
    return (sized.withColumn(piece, piece_of(key))
            .withColumn("slot", F.row_number().over(in_piece).cast("long") - 1)
            .join(offsets, piece)
            .withColumn("slot", F.col("slot") + F.col(first))
            .withColumn("shard", F.floor(F.col(piece) / per_shard).cast("int"))
            .drop(piece, first, key))
