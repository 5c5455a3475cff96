"""Periodic runs of words: stretches of a text that say the same few words over and over.

Runs are found by seed and extend. Two copies of a word sequence at a distance ``lag`` lie on
one diagonal, and a run of period ``lag`` is a long stretch of such a diagonal. Periods are
taken in classes. All runs of a class overlap their own shifted copy by at least a certain
number of words, so sequences of that many words are indexed, and each occurrence is paired
with the next one in the document: inside a run the next one is exactly a period away. The
pairs are extended along their diagonal, and a table with the furthest place covered on every
lag keeps a run from being extended again from each of its words. Work and memory grow with
the length of a text times the logarithm of the longest period, never with the pairs of a
sequence that occurs often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.llm.columns import whole_text

LEAST_WORDS = 6  # words in the shortest run
LEAST_PERIODS = 4  # whole periods in a run, at least
ROWS = 500  # documents whose results a task holds at once


def period_classes(n_words: int) -> Iterator[tuple[int, int, int]]:
    """``(shortest, longest, overlap)``: classes of periods that runs in ``n_words`` words can have.

    Every run of the class overlaps itself, shifted by its period, by ``overlap`` words or
    more. That is no less than its longest period, so that the next occurrence of a sequence
    in a run cannot be nearer than the run's smallest period.
    """
    shortest = 1
    while max(LEAST_WORDS, LEAST_PERIODS * shortest) <= n_words:
        overlap = max(LEAST_WORDS, LEAST_PERIODS * shortest) - shortest
        yield shortest, overlap, overlap
        shortest = overlap + 1


def widened(hashes: np.ndarray, words: int, target: int) -> np.ndarray:
    """Hashes of all sequences of ``target`` words from those of all sequences of ``words`` words."""
    while words < target:
        step = min(words, target - words)
        first, second = hashes[:-step], hashes[step:]
        mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
        hashes = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        words += step
    return hashes


def repeated_pairs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of each sequence and the distance to its next occurrence, where there is one."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    at = order[:-1][same]
    return at, order[1:][same] - at


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning, compared in pieces that double in size."""
    length, done, step = min(len(a), len(b)), 0, 32
    while done < length:
        differ = a[done:min(done + step, length)] != b[done:min(done + step, length)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return length


def word_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a text given as word numbers, in that order.

    A run is a stretch of ``length`` words with smallest period ``period`` that holds at least
    :data:`LEAST_PERIODS` periods and :data:`LEAST_WORDS` words and that no word beside it extends.
    """
    runs, hashes, words = [], ids.astype(np.uint64) * np.uint64(0x94D049BB133111EB) + np.uint64(1), 1
    for shortest, longest, overlap in period_classes(len(ids)):
        hashes, words = widened(hashes, words, overlap), overlap
        at, lag = repeated_pairs(hashes)
        if not len(at):  # longer sequences do not occur twice either
            break
        in_class = (lag >= shortest) & (lag <= longest)
        at, lag = at[in_class], lag[in_class]
        by_place = np.argsort(at)
        furthest: dict[int, int] = {}
        for start, period in zip(at[by_place].tolist(), lag[by_place].tolist()):
            if start < furthest.get(period, 0):
                continue
            ahead = equal_words(ids[start:], ids[start + period:])
            behind = equal_words(ids[:start][::-1], ids[:start + period][::-1])
            furthest[period] = start + max(ahead, 1)
            length = behind + ahead + period
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append((start - behind, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes]) -> tuple[list[tuple[int, int, int]], bytes]:
    """Runs of a text's words, and the text with one period left of each run."""
    numbers = dict(zip(dict.fromkeys(words), count()))
    runs = word_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = compress(words, (np.cumsum(edges[:-1]) == 0).tolist())
    return runs, b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` and the text ``collapsed``.

    Words are split at ASCII white space and numbered from 0; equal words are equal byte for
    byte. ``runs`` has ``start``, ``length`` and ``period`` of every run (see
    :func:`word_runs`), ordered by start, then period. ``collapsed`` has all words, joined by
    single spaces, but those that some run holds after its first period.

    Null, empty and blank texts have no runs and collapse to the empty text. Repeated rows and
    rows without an id are all returned. An empty table gives an empty result. Other columns
    are not read.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                # Without arguments, split() of bytes takes exactly the six ASCII white space characters.
                found = [collapse(text.as_py().split()) for text in part.column(1)]
                runs = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(runs, pa.list_(run)),
                     pa.array([text for _, text in found], pa.binary()).cast(pa.string())],
                    names=["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        searched, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    ).withColumnRenamed("id", id_col)


def strongest_run(runs: str) -> Column:
    """The run with the greatest length in periods; of equals the earliest, then the shortest period.

    Null without runs. Lengths are compared as fractions, not as rounded quotients.
    """
    def stronger(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.aggregate(runs, nothing, stronger)
