"""Periodic runs against a plain search of all stretches."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from geotrends.llm import word_runs
from tests.llm.rows import clashing, documents


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, by trying each period at each place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            piece = words[start:start + length]
            if length >= max(6, 4 * period) and not any(piece[p:] == piece[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str]) -> str:
    gone = {i for start, length, period in all_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9), st.integers(0, 50))
@settings(max_examples=400, deadline=None)
def test_runs_match_a_plain_search(letters, period, tail):
    words = letters + [letters[i % min(period, len(letters))] for i in range(tail)] if letters else []
    assert word_runs.word_runs(np.array(words, np.int64)) == all_runs(words)


def test_long_periods_and_runs_inside_runs():
    r = random.Random(5)
    block = [r.randrange(50) for _ in range(90)]
    words = [99] + (block + [7] * 12 + [1, 2] * 5) * 5 + block[:40] + [r.randrange(50) for _ in range(60)]
    found = word_runs.word_runs(np.array(words, np.int64))
    assert found == all_runs(words)
    assert {period for _, _, period in found} == {1, 2, 112}


def test_one_word_over_and_over_is_one_run():
    assert word_runs.word_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_documents_match_a_plain_search(spark):
    texts = [None, "", " \t\n", "a", "so so so so so", "so so so so so so", "x " + "the end " * 5, "A a " * 4, "é b " * 7,
             "one two\tthree\x0bfour\n" * 4 + "one two", "a b c " * 9 + "a b d " * 9, "x\x1cy x " * 6]
    docs = clashing(documents(spark, texts + texts[:7]), "runs", "collapsed", "id")
    rows = {r.doc_id: r.text for r in docs.collect()}
    got = word_runs.periodic_runs(docs).collect()
    assert len(got) == len(texts) + 7
    for row in got:
        words = [w.decode() for w in (rows[row.doc_id] or "").encode().split()]
        assert [tuple(r) for r in row.runs] == all_runs(words)
        assert row.collapsed == collapsed(words)
    assert word_runs.periodic_runs(docs.limit(0)).count() == 0


def test_strongest_run_compares_fractions_and_takes_the_first_of_equals(spark):
    kind = "runs array<struct<start: long, length: long, period: long>>"
    big = 3_000_000_000
    rows = [([],), ([(0, 8, 2), (9, 12, 3), (30, 6, 1)],), ([(5, 12, 3), (5, 8, 2), (4, 7, 2)],),
            ([(0, big + 1, big // 4), (1, big + 2, big // 4)],)]
    got = spark.createDataFrame(rows, kind).select(word_runs.strongest_run("runs").alias("best")).collect()
    assert [r.best and tuple(r.best) for r in got] == [None, (30, 6, 1), (5, 12, 3), (1, big + 2, big // 4)]
