"""SimHash near-duplicates against plain Python over all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from geotrends.llm import simhash
from geotrends.operators.components import connected_components
from tests.llm.rows import clashing, documents, odd_texts, prose


def plain_fingerprint(text: str | None, n: int = 3) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes: dict, linked) -> dict:
    root = {i: i for i in nodes}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in nodes:
        for b in nodes:
            if a < b and linked(nodes[a], nodes[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in nodes}


def test_components_match_all_pairs(spark):
    texts = odd_texts() + [prose(9, 400).replace(" of ", f" {w} ", 1) for w in "abcdefgh"]
    docs = clashing(documents(spark, texts), "fp", "id", "root", "least_id", "gone_id")
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    want = plain_components(prints, lambda x, y: (x ^ y).bit_count() <= 3)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_links_connect_all_near_fingerprints(spark, max_bits):
    r = random.Random(max_bits)
    centres = [r.getrandbits(64) for _ in range(20)]
    fps = {c ^ sum({1 << r.randrange(64) for _ in range(r.randint(0, 5))}) for c in centres for _ in range(25)}
    signed = [(int(np.uint64(f).view(np.int64)),) for f in fps]
    links = simhash.near_links(spark.createDataFrame(signed, "fp long"), max_bits)
    assert links.count() <= len(fps) * len(simhash.posting_positions(max_bits))
    got = {r.node: r.root for r in connected_components(links).collect()}
    nodes = {s: s for (s,) in signed}
    want = plain_components(nodes, lambda x, y: ((x ^ y) & (2**64 - 1)).bit_count() <= max_bits)
    assert {n: got.get(n, n) for n in nodes} == want


def test_long_chain_and_no_links(spark):
    chain = spark.range(300).selectExpr("(id * 5) % 301 AS a", "((id + 1) * 5) % 301 AS b")
    assert {(r.node, r.root) for r in connected_components(chain).collect()} == {(i, 0) for i in range(301)}
    assert connected_components(chain.where("a = b")).count() == 0


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "x"), (3, None)],
                                 "doc_id long, text string")
    got = sorted(f"{r.doc_id} {r.component_id}" for r in simhash.near_duplicates(docs).collect())
    assert got == ["3 3", "5 5", "5 5", "None 5", "None None"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
