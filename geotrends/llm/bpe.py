"""BPE encoding that reuses the encodings of content-defined chunks.

A rolling hash over the bytes cuts every text where its content says so, so documents that
share a passage share its chunks. A task encodes each distinct chunk once and keeps the ids.
Where two chunks meet, their ids can differ from those of the whole text; the text around
the joint is encoded again, in a wider and wider range, until it begins and ends at places
where the chunks' own ids are certain to agree with the whole text's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrends.llm.columns import whole_text
from geotrends.llm.tokenizer import encode

WINDOW = 16  # bytes that decide whether a cut follows them
CHUNK_BYTES = 1024  # mean distance of cuts
CACHED_BYTES = 16 << 20  # texts of the chunks whose ids a task keeps
ROWS = 200  # documents whose ids a task holds at once

#: One random 64-bit number per byte value.
MIX = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)

# A space after a character that is not white space always starts a token of its own, and
# nothing before it depends on what follows. Special tokens hold no such place.
SURE = re.compile(rb"(?<=[!-~]) (?=[!-~])")


def cuts(data: bytes) -> list[int]:
    """Places where a text is cut, always between characters; decided by the bytes before them."""
    if len(data) <= WINDOW:
        return []
    raw = np.frombuffer(data, dtype=np.uint8)
    rolling = np.cumsum(MIX[raw], dtype=np.uint64)
    rolling[WINDOW:] -= rolling[:-WINDOW].copy()
    mixed = (rolling * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    at = np.flatnonzero(mixed[WINDOW - 1:-1] % np.uint64(CHUNK_BYTES) == 0) + WINDOW
    return at[(raw[at] & 0xC0) != 0x80].tolist()


class ChunkEncoder:
    """Encodes whole texts from the ids of their chunks."""

    def __init__(self, tokenizer: tiktoken.Encoding):
        self.tokenizer = tokenizer
        self.special = [s.encode() for s in tokenizer.special_tokens_set]
        self.known: dict[bytes, tuple[list[int], int, int, int, int] | None] = {}
        self.known_bytes = 0

    def encode(self, data: bytes) -> list[int]:
        """The ids of ``data``, a UTF-8 text, equal to those of encoding it whole."""
        if any(s in data for s in self.special):  # a chunk could cut through one
            return encode(self.tokenizer, data.decode())
        ids: list[int] = []
        open_from, start = 0, 0  # text from open_from on is not encoded yet
        for stop in [*cuts(data), len(data)]:
            inner = self._inner(data[start:stop])
            if inner is not None:
                own, first, last, after_first, before_last = inner
                ids += self._ids(data[open_from:start + first])
                ids += own[after_first:before_last]
                open_from = start + last
            start = stop
        return ids + self._ids(data[open_from:])

    def _ids(self, data: bytes) -> list[int]:
        return encode(self.tokenizer, data.decode())

    def _inner(self, chunk: bytes) -> tuple[list[int], int, int, int, int] | None:
        """A chunk's ids, its first and last sure place, and the number of ids before each."""
        if chunk not in self.known:
            if self.known_bytes > CACHED_BYTES:
                self.known.clear()
                self.known_bytes = 0
            self.known_bytes += len(chunk)
            self.known[chunk] = self._encode_chunk(chunk)
        return self.known[chunk]

    def _encode_chunk(self, chunk: bytes) -> tuple[list[int], int, int, int, int] | None:
        sure = [m.start() for m in SURE.finditer(chunk)]
        if len(sure) < 2:
            return None
        first, last = sure[0], sure[-1]
        ids = self._ids(chunk)
        ends = np.cumsum([len(token) for token in self.tokenizer.decode_tokens_bytes(ids)])
        before_first, before_last = np.searchsorted(ends, [first, last], side="right").tolist()
        return ids, first, last, before_first, before_last


def encode_documents(docs: DataFrame, tokenizer: tiktoken.Encoding,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` and the text ``decoded`` from them.

    Null texts count as empty and give no ids. Strings of special tokens in a text become
    those tokens. Repeated rows are all returned. Other columns are not read.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):  # ids take more room than the text
                part = batch.slice(at, ROWS)
                ids = [encoder.encode(text.as_py()) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([tokenizer.decode(i) for i in ids], pa.string())], names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(encoded, f"id {kind}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))
