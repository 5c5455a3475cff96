"""Repeated passages: removes every byte of a string of 100 bytes that also starts earlier.

Sorting the suffixes at all bytes of a corpus would move many times its size. Two equal
100-byte strings, however, have their smallest 32-byte fingerprint at the same place, so only
the suffixes around such anchors (one byte in 30) are sorted:

* The strings that share an anchor form a block. Blocks are exchanged as sorted runs of
  fingerprints; a block that equals an earlier one is a copy as a whole.
* Where blocks with one anchor differ, a repeated passage begins or ends. Only these blocks
  move as text, and their 100-byte strings are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geotrends.llm.columns import whole_text
from geotrends.session import run_dir

LENGTH = 100  # bytes of a repeated string
ANCHOR = 32  # bytes of an anchor
REACH = LENGTH - ANCHOR + 1  # places of the anchor in a string
SEGMENT = 1 << 18  # bytes of a text handled at once
ROWS = 500  # documents handled at once

BASE = 0x9E3779B97F4A7C15
LOW = np.uint64(0xFFFFFFFF)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


POWERS = _powers(BASE, SEGMENT + LENGTH)
INVERSE = _powers(pow(BASE, -1, 2**64), SEGMENT + LENGTH)


def fingerprints(raw: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of every string of ``length`` bytes (raw: at most SEGMENT + LENGTH bytes)."""
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * POWERS[:len(raw)], out=sums[1:])
    found = (sums[length:] - sums[:-length]) * INVERSE[:len(raw) - length + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def blocks(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of ``text`` as arrays: anchor, block fingerprint, first and last start of its strings."""
    raw = np.frombuffer(text, dtype=np.uint8)
    for at in range(0, len(raw) - LENGTH + 1, SEGMENT):
        part = raw[at:at + SEGMENT + LENGTH - 1]
        anchors = fingerprints(part, ANCHOR)
        least = (anchors & ~LOW) | np.arange(len(anchors), dtype=np.uint64)
        width = 1
        while 2 * width <= REACH:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        n = len(part) - LENGTH + 1
        least = np.minimum(least[:n], least[REACH - width:REACH - width + n]) & LOW
        first = np.concatenate(([0], np.flatnonzero(np.diff(least)) + 1))
        last = np.append(first[1:], n) - 1
        strings = fingerprints(part, LENGTH)
        whole = (strings[first] * np.uint64(3)) ^ strings[last] ^ ((last - first).astype(np.uint64) << np.uint64(40))
        yield anchors[least[first]].view(np.int64), whole.view(np.int64), first + at, last + at


def _located(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """``id, digest, text``: the digest tells apart rows that repeat an id."""
    text = whole_text(text_col)
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("id"),
                       F.xxhash64(text).alias("digest"), text.cast("binary").alias("text"), *more)


def _find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            found = [(np.full(len(b[0]), row), *b) for row, text in enumerate(part.column(2)) for b in blocks(text.as_py())]
            if found:
                row, anchor, whole, first, last = (np.concatenate(c) for c in zip(*found))
                ids, digests = (part.column(c).to_numpy()[row] for c in (0, 1))
                later = _after_an_equal(anchor, whole, ids, digests, first)
                # These are copies whatever else the corpus holds: their own keys spread them over tasks.
                anchor[later] ^= ids[later] * 0x2545F491 + first[later] * 0x4F1BBCDC
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(digests), pa.array(anchor), pa.array(whole), pa.array(first.astype(np.int32)),
                     pa.array((last - first).astype(np.int32)), pa.array(later)],
                    names=["id", "digest", "anchor", "whole", "first", "more", "later"])


def _after_an_equal(anchor: np.ndarray, whole: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Which blocks have an equal one at an earlier place."""
    order = np.lexsort((*reversed(place), whole, anchor))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(whole[order]) != 0)
    earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(order), dtype=bool)
    later[order] = np.any([p[order] != p[earliest] for p in place], axis=0)
    return later


def _block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the blocks in column ``edges``."""
    for batch in batches:
        rows = [(i, d, e["anchor"], e["first"], text[e["first"]:e["first"] + e["more"] + LENGTH])
                for i, d, text, edges in zip(*(c.to_pylist() for c in batch.columns)) for e in edges]
        for at in range(0, len(rows), 10_000):
            columns = zip(*rows[at:at + 10_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                names=["id", "digest", "anchor", "first", "block"])


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of blocks that an earlier block with the same anchor holds; reads blocks sorted by anchor and place."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([kept, table]) if kept is not None else table
        anchor = table["anchor"].to_numpy()
        start = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
        kept = table.slice(start)
        if start:
            yield _compare(table.slice(0, start))
    if kept is not None and len(kept):
        yield _compare(kept)


def _compare(table: pa.Table) -> pa.RecordBatch:
    """Runs of repeated strings in ``table``, which holds whole groups of one anchor in order of place."""
    ids, digests, anchors, firsts = (table[c].to_numpy() for c in ("id", "digest", "anchor", "first"))
    strings = [fingerprints(np.frombuffer(b, np.uint8), LENGTH) for b in table["block"].to_pylist()]
    row = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
    string = np.concatenate(strings)
    place = firsts[row] + np.concatenate([np.arange(len(s)) for s in strings])
    order = np.lexsort((np.arange(len(row)), string, anchors[row]))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(string[order].view(np.int64)) != 0) | (np.diff(anchors[row[order]]) != 0)
    earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order] = ((ids[row[order]] != ids[row[earliest]]) | (digests[row[order]] != digests[row[earliest]])
                       | (place[order] != place[earliest]))
    # Neighbouring strings of one block become one run.
    at = np.flatnonzero(repeated)
    split = np.ones(len(at), dtype=bool)
    split[1:] = (np.diff(at) != 1) | (np.diff(row[at]) != 0)
    begin = at[split]
    end = np.append(at[np.flatnonzero(split)[1:] - 1], at[-1:]) if len(at) else at
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[row[begin]]), pa.array(digests[row[begin]]), pa.array(place[begin].astype(np.int32)),
         pa.array((end - begin).astype(np.int32))], names=["id", "digest", "first", "more"])


def _cut(text: bytes, runs: list[dict]) -> tuple[bytes, int]:
    """``text`` without the strings that start in ``runs``, and the number of stretches removed."""
    kept, at, stretches = [], 0, 0
    removed_to = -1
    for first, more in sorted((r["first"], r["more"]) for r in runs):
        if first > removed_to:
            stretches += 1
            kept.append(text[at:first])
        removed_to = max(removed_to, first + more + LENGTH)
        at = removed_to
    return b"".join([*kept, text[at:]]), stretches


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            texts = part.column(2).to_pylist()
            cut = [_cut(t, (a or []) + (b or [])) for t, a, b in zip(texts, part.column(3).to_pylist(), part.column(4).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column(5), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([c[1] for c in cut], pa.int64()), pa.array([c[0] for c in cut], pa.binary())],
                names=["carried", "n_bytes", "n_spans", "kept_bytes"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_spans`` and ``kept_bytes`` in place of the text.

    Each byte goes that is covered by a 100-byte string which also starts earlier: in a
    document with a smaller id, or before in the same one. Strings are judged on the input.
    ``n_bytes`` is the text's length, ``n_spans`` counts the stretches removed, and
    ``kept_bytes`` are the remaining bytes joined.

    Ids must be integers; a null id comes before all others. Null texts count as empty.
    Rows that repeat an id and its text are one document and don't remove each other; rows
    with one id and several texts are ordered by a hash of the text. No rows give no rows.
    Existing columns of the added names are replaced.
    """
    spark = docs.sparkSession
    texts = _located(docs, id_col, text_col)
    places = "id long, digest long, anchor long, whole long, first int, more int, later boolean"
    found = texts.mapInArrow(_find_blocks, places)
    one_anchor = Window.partitionBy("anchor")
    one_block = Window.partitionBy("anchor", "whole").orderBy("id", "digest", "first")
    place = F.struct("id", "digest", "first")
    judged = (found.withColumn("copied", F.col("later") | (F.first(place).over(one_block) != place))
              .withColumn("edge", F.min("whole").over(one_anchor) != F.max("whole").over(one_anchor))
              .where("copied OR edge"))
    run = F.struct("first", "more")
    path = f"{run_dir(spark, 'repeats')}/blocks"
    (judged.groupBy("id", "digest").agg(
        F.collect_set(F.when(F.col("copied"), run)).alias("copies"),
        F.collect_set(F.when(~F.col("copied"), F.struct("anchor", "first", "more"))).alias("edges"))
     .write.parquet(path))
    marked = spark.read.parquet(path)

    edges = (texts.join(marked.where(F.size("edges") > 0).select("id", "digest", "edges"), ["id", "digest"])
             .mapInArrow(_block_texts, "id long, digest long, anchor long, first int, block binary"))
    more = (edges.repartition("anchor").sortWithinPartitions("anchor", "id", "digest", "first")
            .mapInArrow(_repeated_strings, "id long, digest long, first int, more int")
            .groupBy("id", "digest").agg(F.collect_set(run).alias("more_copies")))
    others = [c for c in docs.columns if c not in (text_col, "n_bytes", "n_spans", "kept_bytes")]
    carried = _located(docs, id_col, text_col, F.struct(*others).alias("carried"))
    schema = (StructType().add(carried.schema["carried"])
              .add("n_bytes", "long").add("n_spans", "long").add("kept_bytes", "binary"))
    return (carried.join(marked.select("id", "digest", "copies"), ["id", "digest"], "left")
            .join(more, ["id", "digest"], "left")
            .select("id", "digest", "text", "copies", "more_copies", "carried")
            .mapInArrow(_remove, schema).select("carried.*", "n_bytes", "n_spans", "kept_bytes"))


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of the texts, as in :func:`remove_repeats`.

    A character that a cut has split goes as a whole. Documents of which nothing is left go.
    """
    whole = F.udf(lambda data: data.decode("utf-8", "ignore"), "string", useArrow=True)
    left = remove_repeats(docs, id_col, text_col).where("n_bytes = 0 OR octet_length(kept_bytes) > 0")
    text = F.when(F.col("n_spans") > 0, whole("kept_bytes")).otherwise(F.col("kept_bytes").cast("string"))
    return left.withColumn(text_col, text).select(*docs.columns)
