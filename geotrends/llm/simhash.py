"""Near-duplicates by SimHash fingerprints and an inverted index over their byte positions.

Fingerprints within ``max_bits`` bits of each other differ in at most that many of their
eight bytes, so they share at least ``8 - max_bits`` positional bytes. Half of those, rounded
up, lie in one half of the fingerprint. The index therefore has one posting list for each
such set of positions and its byte values: two near fingerprints always meet in one, and
unrelated ones hardly ever. In a posting list the shared positional bytes of a pair are
tallied, pairs below the guaranteed minimum are left out, and the rest is verified by bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.llm.columns import whole_text
from geotrends.operators.components import connected_components
from geotrends.session import shared_dir

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space. A text with fewer words
    than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], stops[:-1])).tolist()
    stops = (stops - 1).tolist()[min(shingle_words, len(words)) - 1:]
    count = np.zeros(64, dtype=np.int64)
    for i in range(0, len(stops), BLOCK):
        hashes = [xxhash.xxh64_intdigest(line[a:b], SEED)
                  for a, b in zip(starts[i:i + BLOCK], stops[i:i + BLOCK])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        count += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > len(stops)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, fp)`` per document; ``fp`` is the fingerprint as a signed 64-bit number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            fps = np.array(fps, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps)], names=["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def posting_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which any two fingerprints within ``max_bits`` share."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    size = (8 - max_bits + 1) // 2
    return [p for half in (range(4), range(4, 8)) for p in combinations(half, size)]


def posting_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the near fingerprints (unsigned) of one posting list; no pair twice.

    Fingerprints reached once are not compared again, so a dense group gives one link for
    each member and not all its pairs.
    """
    links, todo, rest = [], [], fps
    while len(todo) or len(rest) > 1:
        if not todo:
            todo, rest = [rest[0]], rest[1:]
        at = todo.pop()
        near = near_pairs(rest ^ at, max_bits)
        links += [(at, other) for other in rest[near]]
        todo += list(rest[near])
        rest = rest[~near]
        if not len(rest):
            break
    return links


def near_pairs(differing: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs, given as the XOR of their fingerprints, are near."""
    shared = (np.ascontiguousarray(differing).view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - max_bits
    near[near] = np.bitwise_count(differing[near]) <= max_bits
    return near


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)``: links that connect all distinct fingerprints (column ``fp``) within ``max_bits``."""
    places = []
    for n, positions in enumerate(posting_positions(max_bits)):
        mask = sum(0xFF << (8 * p) for p in positions)
        value = F.col("fp").bitwiseAND(F.lit(mask - (1 << 64) if mask >= 1 << 63 else mask))
        places.append(F.struct(F.lit(n).alias("n"), value.alias("bytes")))
    postings = (distinct.select("fp", F.explode(F.array(*places)).alias("place"))
                .select("place.n", "place.bytes", "fp"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads sorted postings; a list that goes on in the next batch is kept until its end."""
        kept = np.empty((3, 0), dtype=np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = np.concatenate([kept, rows], axis=1)
            if not rows.shape[1]:
                continue
            same_as_last = (rows[:2] == rows[:2, -1:]).all(axis=0)
            last = len(same_as_last) - int(np.argmin(same_as_last[::-1])) if not same_as_last.all() else 0
            kept = rows[:, last:]
            yield _links_of(rows[:, :last], max_bits)
        yield _links_of(kept, max_bits)

    return (postings.repartition("n", "bytes").sortWithinPartitions("n", "bytes")
            .mapInArrow(linked, "a long, b long"))


def _links_of(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within the complete posting lists of ``rows`` (n, bytes, fp), sorted by list."""
    fps = rows[2].view(np.uint64) if rows.shape[1] else np.empty(0, np.uint64)
    change = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
    starts = np.concatenate(([0], change)) if len(fps) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(fps)))
    twos = starts[sizes == 2]
    near = near_pairs(fps[twos] ^ fps[twos + 1], max_bits)
    found = [np.stack([fps[twos], fps[twos + 1]], axis=1)[near]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        if links := posting_links(fps[start:start + size], max_bits):
            found.append(np.array(links, dtype=np.uint64))
    a, b = np.concatenate(found).view(np.int64).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hex) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits.
    ``component_id`` is the smallest id that a document reaches over links, itself included.

    Null texts count as empty; texts without words have fingerprint zero and are linked like
    any other. Null ids never become a component's id, unless it has no other. Repeated rows
    are all returned. An empty table gives an empty result. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    hashed = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = hashed.groupBy("fp").agg(F.min("id").alias("least_id"))
    roots = connected_components(near_links(distinct.select("fp"), max_bits))
    rooted = (distinct.join(roots, distinct.fp == roots.node, "left")
              .select("fp", "least_id", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = rooted.join(least, "root").select("fp", "component_id")
    return hashed.join(labels, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest id.

    Odd cases are as in :func:`near_duplicates`. Rows that repeat an id are one document and
    stay or go together; of rows without an id, those alone in their group stay.
    """
    gone = (near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
            .where(~F.col(id_col).eqNullSafe(F.col("component_id")))
            .select(id_col).distinct().withColumnRenamed(id_col, "gone_id"))
    return docs.join(gone, docs[id_col].eqNullSafe(gone["gone_id"]), "left_anti")
