"""Token sequences of one length, packed shortest pack first over the length histogram.

Documents are encoded and cut into pieces no longer than a sequence. Packing itself only
needs the histogram of piece lengths, which has at most one entry per length however large
the corpus is: lengths are placed longest first, each into the emptiest packs that hold it
and then into new packs filled with it, and only counts of packing patterns are kept. The patterns are then joined back to the
pieces by each piece's rank among those of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrends.llm.columns import free_name, whole_text
from geotrends.llm.tokenizer import encode


def token_pieces(docs: DataFrame, tokenizer: tiktoken.Encoding, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every document, adds ``end_id`` and cuts the ids into pieces of ``capacity``.

    One row per piece: the id, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers). Null texts count as
    empty and give one piece with ``end_id`` alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, start, length, total, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.array([*encode(tokenizer, text.as_py()), end_id], dtype="<u4")
                for at in range(0, len(tokens), capacity):
                    piece = tokens[at:at + capacity]
                    doc.append(row)
                    start.append(at)
                    length.append(len(piece))
                    total.append(len(tokens))
                    ids.append(piece.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, start long, length long, doc_tokens long, ids binary") \
        .withColumnRenamed("id", id_col)


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """``(count, lengths)`` of the packs that hold all pieces of ``histogram`` (length to count)."""
    by_space: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of length {length} can't be packed")
        # Packs that just took a piece are open again, with less space.
        open_spaces = [-s for s, packs in by_space.items() if packs and s >= length]
        heapify(open_spaces)
        while left and open_spaces:
            space = -heappop(open_spaces)
            while left and by_space[space]:
                count, lengths = by_space[space].pop()
                used = min(count, left)
                left -= used
                if space - length >= length and not by_space[space - length]:
                    heappush(open_spaces, length - space)
                by_space[space - length].append((used, (*lengths, length)))
                if count > used:
                    by_space[space].append((count - used, lengths))
        # New packs are filled with this length; the last one may hold fewer.
        full, rest = divmod(left, capacity // length)
        for count, n in ((full, capacity // length), (1, rest)):
            if count and n:
                by_space[capacity - n * length].append((count, (length,) * n))
    return [pattern for patterns in by_space.values() for pattern in patterns]


def pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (the piece's first place in its sequence).

    ``pieces`` needs the id, ``start`` and ``length``; other columns are kept, except that
    ``sequence_id`` and ``offset`` are replaced. It is read twice and must give the same rows
    each time, as a checkpoint does. Repeated rows are packed like any others.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    # Each pattern takes consecutive ranks of each of its lengths; one entry per place in it.
    taken: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for count, lengths in packing_patterns(histogram, capacity):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    lengths, first_ranks, sequences, offsets = np.array(sorted(places), dtype=np.int64).reshape(-1, 4).T
    keys = (lengths << 48) + first_ranks

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - first_ranks[at],
                             "offset": offsets[at]})

    # Ranks are counted in parts, so that a frequent length is spread over tasks.
    part, rank, before, found = (free_name(pieces, n) for n in ("part", "rank", "before", "place"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = pieces.withColumn(part, F.pmod(F.xxhash64(F.col(id_col), "start"), F.lit(parts)))
    earlier = Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (parted.groupBy("length", part).count()
              .select("length", part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before)))
    in_part = Window.partitionBy("length", part).orderBy(id_col, "start")
    return (parted.withColumn(rank, F.row_number().over(in_part) - 1)
            .join(firsts, ["length", part])
            .withColumn(found, place(F.col("length"), F.col(rank) + F.col(before)))
            .withColumn("sequence_id", F.col(found)["sequence_id"])
            .withColumn("offset", F.col(found)["offset"])
            .drop(part, rank, before, found))
