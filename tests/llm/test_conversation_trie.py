"""The prefix trie against a plain one built from all prefixes; conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from geotrends.llm import conversation_trie
from tests.llm.rows import clashing

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), len(children[n]),
                   leaves[n], saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
                  for n in members)


def found_trie(trie) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


def made_up(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations over few texts, so that many share an opening; a third are copies of one."""
    r = random.Random(seed)
    same = [("user", "hello"), ("assistant", "hi there"), ("user", "")]
    return {i: same if i % 3 == 0 else [(r.choice("ua"), r.choice(["", "yes", "no", "maybe so"])) for _ in range(r.randrange(7))]
            for i in r.sample(range(10 * n), n)}


def rows_of(conversations) -> list[tuple]:
    return [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("held, merged", [(200_000, 256), (20, 2)])
def test_trie_matches_a_plain_one(spark, monkeypatch, held, merged):
    monkeypatch.setattr(conversation_trie, "HELD_NODES", held)
    monkeypatch.setattr(conversation_trie, "MERGED_PARTS", merged)
    conversations = made_up(3, 600)
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = clashing(turns.withColumn("source", turns.role), "id", "path", "depth", "tokens", "kind")
    assert found_trie(conversation_trie.prefix_trie(turns, everyone)) == plain_trie(conversations)


def test_one_very_long_conversation(spark):
    """Made-up turns; two copies and one that leaves them late."""
    long = [("user", f"line {i}") for i in range(3000)]
    conversations = {7: long, 5: long, 6: long[:2990] + [("user", "bye")]}
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA)
    got = conversation_trie.prefix_trie(turns)
    rows = {(r.conv_id, r.depth): r for r in got.collect()}
    assert len(rows) == 3002
    assert rows[5, 2990].n_children == 2 and rows[5, 3000].n_convs == 2 and rows[6, 2991].parent_conv_id == 5
    assert rows[5, 0].saved_tokens == 2 * sum(len(t) for _, t in long[:2990]) + sum(len(t) for _, t in long[2990:])


def test_odd_rows(spark):
    rows = [(None, 0, "user", "lost"), (1, None, "user", "last"), (1, 5, "user", "first"), (1, 5, "user", "first"), (2, 0, None, None)]
    got = found_trie(conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    first, last = ("user", "first"), ("user", "last")
    assert got == plain_trie({1: [last, first, first], 2: [("", "")]})
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_closing_parentheses_match_a_stack():
    r = random.Random(1)
    depths = [0]
    for _ in range(20_000):
        depths.append(r.randint(max(1, depths[-1] - 30), depths[-1] + 1))
    ends, stack = [0] * len(depths), []
    for i, depth in enumerate([*depths, -1]):
        while stack and depths[stack[-1]] >= depth:
            ends[stack.pop()] = i
        stack.append(i)
    assert conversation_trie.Parentheses(np.array(depths)).subtree_ends().tolist() == ends
