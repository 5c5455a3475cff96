"""Prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

Conversations are sorted by their turns, so each Spark partition holds one stretch of the
trie in preorder. A task writes its stretch as balanced parentheses with a tree of range
minima over their excess: finding a node's closing parenthesis gives its subtree, and
differences of cumulative arrays give the counts and savings in it. Nodes that lie inside the
stretch are finished there. Only the spines, the paths to the first and the last conversation
of a partition, may go on next door; they are merged, many partitions at a time, until none is
left. Conversations sharing one opening, or copies of one conversation, can thus fill any
number of partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.session import shared_dir

DIGEST_BYTES = 16
HELD_NODES = 200_000  # nodes that a task collects before it finishes those it can
MERGED_PARTS = 256  # partitions whose spines are merged in one task
FAN = 64  # entries summed up by one entry of the next level of minima

NODE = ("conv_id {id}, depth long, parent_conv_id {id}, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, node_key binary, parent_key binary")
SPINE = "part long, seq long, turn binary, tokens long, leftmost boolean"


class Parentheses:
    """The balanced parentheses of a tree whose nodes have ``depths`` in preorder."""

    def __init__(self, depths: np.ndarray):
        self.depths = depths
        self.opening = 2 * np.arange(len(depths)) - depths
        steps = np.full(2 * len(depths), -1)
        steps[self.opening] = 1
        self.minima = [np.cumsum(steps)]  # the excess, then its minima over blocks, over blocks of blocks, ...
        while len(self.minima[-1]) > FAN:
            self.minima.append(np.minimum.reduceat(self.minima[-1], np.arange(0, len(self.minima[-1]), FAN)))

    def find_close(self) -> np.ndarray:
        """Where each node's parenthesis closes: the first place at which the excess falls below its own."""
        return self._first_below(self.opening + 1, self.depths + 1, 0)

    def subtree_ends(self) -> np.ndarray:
        """For each node, the number in preorder of the first node after its subtree."""
        return (self.find_close() + 1 + self.depths) // 2

    def _first_below(self, start: np.ndarray, bound: np.ndarray, level: int) -> np.ndarray:
        values, at, above = self.minima[level], start.copy(), []
        looking = np.arange(len(at))
        while len(looking):
            looking = looking[values[at[looking]] >= bound[looking]]
            at[looking] += 1
            if level + 1 < len(self.minima):
                leaves_block = at[looking] % FAN == 0
                above.append(looking[leaves_block])
                looking = looking[~leaves_block]
        looking = np.concatenate(above) if above else looking
        if len(looking):
            at[looking] = FAN * self._first_below(at[looking] // FAN, bound[looking], level + 1)
        while len(looking):
            looking = looking[values[at[looking]] >= bound[looking]]
            at[looking] += 1
        return at


class Shard:
    """A stretch of the trie under construction, in preorder, with the root as its first node.

    ``convs``, ``kids``, ``leaves`` and ``saved`` of a node hold what is finished below it: the
    conversations that end in it or in finished nodes, finished children, leaves and savings.
    """

    def __init__(self):
        self.nodes: list[dict] = [self._node(0, b"", 0, None, True)]
        self.path = self.nodes[:]  # from the root to the node placed last
        self.started = False

    @staticmethod
    def _node(depth: int, turn: bytes, tokens: int, parent: dict | None, leftmost: bool) -> dict:
        return {"depth": depth, "turn": turn, "tokens": tokens, "parent": parent, "leftmost": leftmost, "key": None,
                "convs": 0, "kids": 0, "leaves": 0, "saved": 0, "first": None, "ends": []}

    def place(self, depth: int, turn: bytes, tokens: int, leftmost: bool) -> dict:
        """The node of ``turn`` below the node placed last at ``depth - 1``; new if it is not there yet."""
        if depth < len(self.path) and self.path[depth]["turn"] == turn:
            return self.path[depth]
        del self.path[depth:]
        node = self._node(depth, turn, tokens, self.path[-1], leftmost)
        self.nodes.append(node)
        self.path.append(node)
        return node

    def add_conversation(self, conv_id, turns: bytes, tokens: list[int]) -> None:
        """Adds the next conversation in order; ``turns`` are the digests of its turns."""
        node = self.nodes[0]
        for depth, n in enumerate(tokens, 1):
            node = self.place(depth, turns[DIGEST_BYTES * (depth - 1):DIGEST_BYTES * depth], n, not self.started)
        self.started = True
        node["convs"] += 1
        node["ends"].append(conv_id)
        _lower_first(node, conv_id)

    def add_spine(self, row: dict, leftmost: bool) -> None:
        """Adds a node of another stretch's spines, in that stretch's order, with what is finished below it."""
        node = self.place(row["depth"], row["turn"], row["tokens"], leftmost)
        for name, column in (("convs", "n_convs"), ("kids", "n_children"), ("leaves", "n_leaves"), ("saved", "saved_tokens")):
            node[name] += row[column]
        if row["conv_id"] is not None:
            _lower_first(node, row["conv_id"])

    def finish(self, every: bool = False) -> list[dict]:
        """Takes out the nodes that no later or earlier conversation can reach, all with ``every``."""
        nodes = self.nodes
        ends = Parentheses(np.array([n["depth"] for n in nodes])).subtree_ends()

        def below(values: list | np.ndarray) -> np.ndarray:
            """Sums over each subtree."""
            running = np.concatenate(([0], np.cumsum(np.array(values, dtype=np.int64))))
            return running[ends] - running[:-1]

        children = np.array([n["kids"] for n in nodes])
        number = {id(n): i for i, n in enumerate(nodes)}
        parents = np.array([number[id(n["parent"])] for n in nodes[1:]], dtype=np.int64)
        children += np.bincount(parents, minlength=len(nodes))
        convs = below([n["convs"] for n in nodes])
        leaves = below(np.array([n["leaves"] for n in nodes]) + (children == 0))
        saved = below(np.array([n["saved"] for n in nodes]) + (convs - 1) * np.array([n["tokens"] for n in nodes]))
        firsts = [n["first"] for n in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            at = parents[i - 1]
            if firsts[at] is None or firsts[i] < firsts[at]:
                firsts[at] = firsts[i]

        open_path = {id(n) for n in self.path}
        keeps = [not every and (n["leftmost"] or id(n) in open_path) for n in nodes]
        finished = []
        for i, node in enumerate(nodes):
            if keeps[i]:
                continue
            at = parents[i - 1] if i else None
            finished.append({
                "conv_id": firsts[i], "depth": node["depth"], "n_convs": int(convs[i]), "n_children": int(children[i]),
                "n_leaves": int(leaves[i]), "saved_tokens": int(saved[i]), "node_key": node["key"],
                "ends_sha256": None if node["key"] is not None else _digest(node["ends"]),
                "parent_conv_id": firsts[at] if i and not keeps[at] else None,
                "parent_key": node_key(node["parent"]) if i and keeps[at] else None})
            if i and keeps[at]:
                above = node["parent"]
                above["kids"] += 1
                above["convs"] += int(convs[i])
                above["leaves"] += int(leaves[i])
                above["saved"] += int(saved[i])
                _lower_first(above, firsts[i])
        self.nodes = [n for n, kept in zip(nodes, keeps) if kept]
        return finished

    def take_ends(self, named_only: bool = False) -> Iterator[dict]:
        """Ids of conversations ending in nodes that earlier or later pieces of ids belong to as well."""
        for node in self.nodes:
            if node["ends"] and (node["key"] is not None or not named_only):
                yield {"node_key": node_key(node), "ends": ",".join(map(str, node["ends"]))}
                node["ends"] = []

    def spines(self) -> Iterator[dict]:
        """The unfinished nodes in preorder, as :meth:`add_spine` takes them."""
        for node in self.nodes:
            yield {"conv_id": node["first"], "depth": node["depth"], "n_convs": node["convs"], "n_children": node["kids"],
                   "n_leaves": node["leaves"], "saved_tokens": node["saved"], "turn": node["turn"],
                   "tokens": node["tokens"], "leftmost": node["leftmost"], "node_key": node_key(node)}


def _lower_first(node: dict, conv_id) -> None:
    if node["first"] is None or conv_id < node["first"]:
        node["first"] = conv_id


def _digest(ends: list) -> str:
    return hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()


def node_key(node: dict) -> bytes:
    """Names an unfinished node across partitions: a digest of the turns from the root to it."""
    unnamed = []
    while node["key"] is None and node["parent"] is not None:
        unnamed.append(node)
        node = node["parent"]
    key = node["key"] = node["key"] or b"root"
    for node in reversed(unnamed):
        key = node["key"] = hashlib.blake2b(key + node["turn"], digest_size=DIGEST_BYTES).digest()
    return key


def conversation_paths(turns: DataFrame, conversations: DataFrame | None, tokens: Column | None, id_col: str,
                       turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``id``, the joined digests of its turns (``path``) and their ``tokens``, for every conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), F.md5(F.concat_ws(" ", F.length(role), role, text)).alias("digest"),
                    F.coalesce(F.length(text) if tokens is None else tokens, F.lit(0)).cast("long").alias("tokens"))
    rows = turns.select(F.col(id_col).alias("id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).alias("id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = rows.where("id IS NOT NULL").groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.tokens").alias("tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tokens: Column | None = None,
                id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """One row per node of the trie of all conversations, whose nodes are openings of ``depth`` turns.

    ``turns`` has one row per turn. A node's members are the conversations that begin with it.
    ``conv_id`` is its smallest member and ``parent_conv_id`` that of its parent (null for the
    root, the empty opening); ``n_convs`` counts members, ``n_children`` children, ``n_leaves``
    the childless nodes in its subtree, itself included. ``saved_tokens`` is what storing every
    turn of the subtree once saves: the tokens of each node's last turn times the members
    but one. ``tokens`` is a column of ``turns`` and defaults to the characters of the text.
    ``ends_sha256`` is the digest of the ids of the conversations that end in the node, in order
    and joined by commas; there may be too many of them to return as a list.

    Turns are ordered by ``turn_col``, nulls first; those with equal numbers in an order that
    their content fixes. Turns are equal when role and text are; nulls count as empty.
    ``conversations`` may name all conversations, so that those without a turn are members of
    the root. Rows without a conversation are left out, and a repeated row is a turn of its
    own. Without any conversation there is no node. Other columns are not read.

    A conversation's turn digests must fit in a task, and so must, in a stream, the ids of
    conversations that are equal from beginning to end, as their digest needs them in order.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    paths = conversation_paths(turns, conversations, tokens, id_col, turn_col, role_col, text_col).checkpoint()
    id_type = paths.schema["id"].dataType.simpleString()
    schema = f"kind string, {NODE.format(id=id_type)}, {SPINE}, ends string"
    arrow_schema = pa.schema(_arrow_fields(paths.select("id").limit(0).toArrow().schema.field("id").type))

    def batch_of(shard: Shard, part: int, seq: int, every: bool = False, closing: bool = False) -> pa.RecordBatch:
        """What a shard has finished and, when ``closing``, its spines."""
        ends = list(shard.take_ends(named_only=True))  # before their nodes are finished
        rows = [{"kind": "node", **r} for r in shard.finish(every)]
        rows += [{"kind": "ends", "part": part, "seq": seq, **r} for r in ([*ends, *shard.take_ends()])]
        if closing:
            rows += [{"kind": "spine", "part": part, "seq": i, **r} for i, r in enumerate(shard.spines())]
        return pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, part, seq, held = Shard(), TaskContext.get().partitionId(), 0, HELD_NODES
        for batch in batches:
            for conv_id, path, n_tokens in zip(*(c.to_pylist() for c in batch.columns)):
                shard.add_conversation(conv_id, path, n_tokens)
                if len(shard.nodes) + len(shard.path[-1]["ends"]) > held:
                    yield batch_of(shard, part, seq)
                    seq += 1
                    held = HELD_NODES + 2 * len(shard.nodes)
        if shard.started:
            yield batch_of(shard, part, seq, closing=True)

    def merged(every: bool):
        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for group, members in groupby(rows, key=itemgetter("group")):
                shard, first = Shard(), None
                for row in members:
                    first = row["part"] if first is None else first
                    shard.add_spine(row, row["leftmost"] and row["part"] == first)
                for node in shard.nodes:
                    node_key(node)  # all of them are known by their key
                yield batch_of(shard, group, 0, every, closing=not every)
        return merge

    done = (paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
            .mapInArrow(encoded, schema).checkpoint())
    ends, nodes, spines = done.where("kind = 'ends'"), done.where("kind = 'node'"), done.where("kind = 'spine'")
    parts = spines.agg(F.max("part")).first()[0]
    while parts is not None:
        every, parts = parts < MERGED_PARTS, parts // MERGED_PARTS
        grouped = spines.withColumn("group", F.floor(F.col("part") / MERGED_PARTS))
        done = (grouped.repartition("group").sortWithinPartitions("group", "part", "seq")
                .mapInArrow(merged(every), schema).checkpoint())
        nodes, spines = nodes.unionByName(done.where("kind = 'node'")), done.where("kind = 'spine'")
        parts = None if every else parts

    named = nodes.where("node_key IS NOT NULL")
    parents = named.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("found"))
    digests = _ends_digests(ends)
    # Most nodes have neither a key nor a parent with one, and stay out of the joins.
    linked = (nodes.where("parent_key IS NOT NULL").join(parents, "parent_key", "left")
              .withColumn("parent_conv_id", F.col("found")).drop("found"))
    complete = nodes.where("parent_key IS NULL").unionByName(linked)
    keyed = (complete.where("node_key IS NOT NULL").join(digests, "node_key", "left")
             .withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256))).drop("digest"))
    return complete.where("node_key IS NULL").unionByName(keyed).select(
        F.col("conv_id").alias(id_col), "depth", F.col("parent_conv_id").alias(f"parent_{id_col}"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _arrow_fields(id_type: pa.DataType) -> list[tuple[str, pa.DataType]]:
    long, text, data = pa.int64(), pa.string(), pa.binary()
    return [("kind", text), ("conv_id", id_type), ("depth", long), ("parent_conv_id", id_type), ("n_convs", long),
            ("n_children", long), ("n_leaves", long), ("saved_tokens", long), ("ends_sha256", text), ("node_key", data),
            ("parent_key", data), ("part", long), ("seq", long), ("turn", data), ("tokens", long),
            ("leftmost", pa.bool_()), ("ends", text)]


def _ends_digests(ends: DataFrame) -> DataFrame:
    """``node_key, digest``: SHA-256 of each node's pieces of ids, read as a stream in their order."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in zip(*(c.to_pylist() for c in batch.columns)))
        for key, of_node in groupby(pieces, key=itemgetter(0)):
            digest, between = hashlib.sha256(), b""
            for _, piece in of_node:
                digest.update(between + piece.encode())
                between = b","
            yield pa.RecordBatch.from_pydict({"node_key": [key], "digest": [digest.hexdigest()]},
                                             schema=pa.schema([("node_key", pa.binary()), ("digest", pa.string())]))

    ordered = ends.select("node_key", "part", "seq", "ends").repartition("node_key").sortWithinPartitions("node_key", "part", "seq")
    return ordered.select("node_key", "ends").mapInArrow(digested, "node_key binary, digest string")
