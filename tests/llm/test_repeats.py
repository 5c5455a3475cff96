"""Removal of repeated passages against a plain search of every 100-byte string."""

import random

from geotrends.llm import repeats
from tests.llm.rows import clashing, documents, odd_texts, prose


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bytes]]:
    seen, out = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if (s := data[i:i + 100]) in seen:
                gone[i:i + 100] = b"\x01" * 100
            seen.add(s)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def check(spark, texts) -> int:
    docs = clashing(documents(spark, texts), "id", "digest", "first", "edges")
    want = expected({r.doc_id: r.text for r in docs.collect()})
    got = {r.doc_id: (r.n_bytes, r.n_spans, bytes(r.kept_bytes)) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    return sum(w[1] for w in want.values())


def test_odd_texts(spark):
    assert check(spark, odd_texts()) > 5


def test_overlapping_edited_and_short_passages(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENT", 1000)
    r = random.Random(5)
    source = "".join(prose(i, 120) for i in range(6))
    texts = []
    for i in range(150):
        parts = []
        for _ in range(r.randint(1, 4)):
            at, n = r.randrange(len(source)), r.choice([60, 99, 100, 101, 130, 168, 400])
            part = source[at:at + n]
            if r.random() < 0.4:
                cut = r.randrange(len(part) or 1)
                part = part[:cut] + r.choice(["x", "é", ""]) + part[cut + 1:]
            parts += [part, prose(1000 + r.randrange(10**6), r.randint(0, 9))]
        texts.append("".join(parts))
    assert check(spark, texts) > 100


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = prose(1, 60)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "x" + text), (1, "short")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_bytes - len(r.kept_bytes)) for r in repeats.remove_repeats(docs).collect())
    n = len(text)
    assert got == [("1", 0), ("1", n), ("1", n), ("2", n), ("None", 0)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
