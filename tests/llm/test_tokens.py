"""Encoding, packing and token totals against the tokenizers library and plain Python."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geotrends.llm import bpe, jobs, packing, token_totals
from geotrends.llm.tokenizer import encode, load_tokenizer
from tests.llm.rows import clashing, documents, odd_texts, prose

OURS = load_tokenizer()
THEIRS = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(text: str | None) -> list[int]:
    return THEIRS.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("ab 'stlm\n\t  .,1")), max_size=60))
def test_ids_are_those_of_the_library(text):
    assert encode(OURS, text) == ids_of(text)


@pytest.mark.parametrize("text", ["a{}b", "{}", "x {}<|endoftext|> y", "a\n{}\t\tb{} c", "{}é"])
def test_very_long_blanks(text):
    text = text.format(" " * 1_100_000, "\n" * 600_000) if text.count("{}") > 1 else text.format(" " * 1_100_000)
    assert encode(OURS, text) == ids_of(text)
    assert bpe.ChunkEncoder(OURS).encode(text.encode()) == ids_of(text)


def test_chunked_encoding_is_exact(monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 40)  # many joints
    encoder = bpe.ChunkEncoder(OURS)
    r = random.Random(3)
    texts = [t or "" for t in odd_texts()] + [prose(i, 500) for i in range(20)]
    texts += ["".join(r.choices("ab 'stlm\n\t  é.,1数", k=400)) + prose(2, 100) for _ in range(100)]
    for text in texts:
        assert encoder.encode(text.encode()) == ids_of(text)
    assert len(bpe.cuts(texts[-1].encode())) > 3


def test_shared_chunks_are_encoded_once(monkeypatch):
    encoder = bpe.ChunkEncoder(OURS)
    encoded = []
    monkeypatch.setattr(encoder, "_encode_chunk", lambda c, f=encoder._encode_chunk: encoded.append(c) or f(c))
    shared = prose(1, 5000)
    for i in range(5):
        encoder.encode(f"{prose(10 + i, 50)} {shared}".encode())
    assert len(encoded) == len(set(encoded)) < 2 * len(bpe.cuts(shared.encode()))


def test_documents_round_trip(spark):
    docs = clashing(documents(spark), "id", "ids", "decoded")
    rows = bpe.encode_documents(docs, OURS).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.ids for r in rows} == {i: ids_of(t) for i, t in texts.items()}
    assert {r.doc_id: r.decoded for r in rows} == texts
    assert bpe.encode_documents(docs.limit(0), OURS).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_patterns_hold_every_piece(seed):
    r = random.Random(seed)
    histogram = Counter(r.choice([r.randint(1, 100), 100, 51]) for _ in range(3000))
    patterns = packing.packing_patterns(histogram, 100)
    assert all(sum(lengths) <= 100 for _, lengths in patterns)
    held = Counter()
    for count, lengths in patterns:
        for length in lengths:
            held[length] += count
    assert held == histogram
    assert packing.packing_patterns({}, 100) == []


@pytest.mark.parametrize("length", [100, 150, 400, 700])
def test_frequent_lengths_share_sequences(length):
    equal = sum(count for count, _ in packing.packing_patterns({length: 1000}, 2048))
    assert equal == math.ceil(1000 / (2048 // length))
    r = random.Random(length)
    histogram = Counter(r.randint(20, 900) for _ in range(2000))
    histogram[length] += 1000  # a third of all pieces
    patterns = packing.packing_patterns(histogram, 2048)
    assert sum(n * count for n, count in histogram.items()) > 0.95 * 2048 * sum(count for count, _ in patterns)


def test_sequences_are_gapless_and_whole(spark):
    docs = clashing(documents(spark, odd_texts() * 4), "id", "part", "rank", "before", "place", "offset")
    pieces = packing.token_pieces(docs, OURS, 64, 1).withColumn("part", packing.F.lit(1))
    rows = packing.pack(pieces, 64).collect()
    want = {r.doc_id: [*ids_of(r.text), 1] for r in docs.collect()}
    got, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id][r.start] = ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: sum((p[s] for s in sorted(p)), []) for i, p in got.items()} == want
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    used = sum(len(v) for v in want.values())
    assert used > 0.95 * 64 * len(sequences)
    assert packing.pack(packing.token_pieces(docs.limit(0), OURS, 64, 1), 64).count() == 0


def test_totals_follow_inserts_deletes_and_revisions(spark, tmp_path):
    docs = documents(spark)
    first = token_totals.token_counts(docs, OURS, "v1").cache()
    totals = token_totals.TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.read().count() == 0
    totals.commit("a", token_totals.changes(first.limit(0), first))
    gone = first.where("doc_id % 3 = 0")
    totals.commit("b", token_totals.changes(gone, first.limit(0)))
    old = first.where("doc_id % 3 = 1")
    new = old.selectExpr("doc_id", "source", "'xx' AS lang", "'v2' AS tokenizer", "tokens + 5 AS tokens")
    for _ in range(2):  # the second time changes nothing
        totals.commit("c", token_totals.changes(old, new))
    want = Counter()
    for r in docs.collect():
        n = len(ids_of(r.text))
        if r.doc_id % 3 == 1:
            want.update({(r.source, "xx", "v2", "docs"): 1, (r.source, "xx", "v2", "tokens"): n + 5})
        elif r.doc_id % 3 == 2:
            want.update({(r.source, r.lang, "v1", "docs"): 1, (r.source, r.lang, "v1", "tokens"): n})
    got = Counter()
    for r in totals.read().collect():
        got.update({(r.source, r.lang, r.tokenizer, "docs"): r.docs, (r.source, r.lang, r.tokenizer, "tokens"): r.tokens})
    assert +got == +want


def test_registered_totals_cover_all_documents(spark, tmp_path):
    docs = documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality", "int(doc_id % 2) AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    want = Counter()
    for r in docs.collect():
        want.update({(r.source, r.lang, "docs"): 1, (r.source, r.lang, "tokens"): len(ids_of(r.text))})
    got = Counter()
    for r in jobs.token_totals_by_source(spark, str(tmp_path)).collect():
        got.update({(r.source, r.lang, "docs"): r.docs, (r.source, r.lang, "tokens"): r.tokens})
    assert +got == +want


def test_a_batch_without_rows_counts_once(spark, tmp_path):
    counts = token_totals.token_counts(documents(spark), OURS, "v1")
    totals = token_totals.TokenTotals(spark, str(tmp_path / "totals"))
    for rows in (counts.limit(0), counts):
        totals.commit("a", token_totals.changes(counts.limit(0), rows))
    assert totals.read().count() == 0


def test_an_attempt_that_was_repeated_counts_once(spark, tmp_path, monkeypatch):
    counts = token_totals.token_counts(documents(spark), OURS, "v1")
    totals = token_totals.TokenTotals(spark, str(tmp_path / "totals"))
    empty = spark.createDataFrame([], token_totals.STORED)
    with monkeypatch.context() as racing:  # both writers saw no earlier commit
        racing.setattr(totals, "_deltas", lambda: empty)
        for _ in range(2):
            totals.commit("a", token_totals.changes(counts.limit(0), counts))
    assert totals.read().groupBy().sum("docs").first()[0] == counts.count()


def test_crc_of_ids(spark):
    docs = documents(spark, ["a b c"])
    piece = packing.token_pieces(docs, OURS, 64, 1).withColumn("crc", packing.F.crc32("ids")).first()
    assert piece.crc == zlib.crc32(np.array([*ids_of("a b c"), 1], "<u4").tobytes())
