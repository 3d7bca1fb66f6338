"""The trie of conversations: which conversations begin with the same turns.

Training or serving many conversations pays for a shared beginning once.  Every
distinct sequence of first turns is a node of a trie, from the root without any
turn down to whole conversations.

Spark sorts the conversations by their turns and deals them to shards of one
range each.  The ranges' splitters are conversations too, and only a beginning
of a splitter can have conversations in more than one shard.  These few nodes
are the skeleton, known to every task: each shard finishes all its other nodes in
one pass over its sorted conversations, and sends on what it has of the skeleton's.
Those parts are added up, and the skeleton's nodes are finished last.

A turn is known by a digest of its role and text, so texts are neither moved nor
compared.  While a conversation is dealt, its digests are one row (16 bytes a
turn).  Turns without a conversation ID belong to no conversation and are left
out.  A null role or text equals an empty one.  Turns with the same order values
are ordered by role, then by digest.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import staged

WORD = r"[^\x20\x09-\x0D]+"
DIGEST_BYTES = 16
#: Conversations of one shard.
SHARD_CONVERSATIONS = 50_000
#: Conversations per shard from which the splitters are taken.
SAMPLED_PER_SHARD = 30

Splitter = tuple[bytes, int]

NODE = pa.schema(
    [
        ("node_id", pa.binary()),
        ("parent_id", pa.binary()),
        ("parent_conv_id", pa.int64()),
        *((n, pa.int64()) for n in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "n_words")),
        ("skeleton", pa.bool_()),
    ]
)
NODE_SCHEMA = "node_id binary, parent_id binary, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, n_words long, skeleton boolean"


def turn_order(order: tuple[str, ...] = ("turn",)) -> list[Column]:
    """What the turns of a conversation are sorted by, nulls first."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    return [*(F.col(c) for c in order), role.alias("_role"), digest.alias("_digest")]


def conversation_paths(turns: DataFrame, order: tuple[str, ...] = ("turn",), conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (its turns' digests) and words (of each turn's text).

    ``conversations`` (conv_id) names conversations that may have no turns.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).alias("_words")
    places = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(*turn_order(order), words).alias("turn"))
    sorted_turns = places.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    digests = F.transform("turns", lambda t: F.hex(t["_digest"]))
    paths = sorted_turns.select("conv_id", F.unhex(F.array_join(digests, "")).alias("path"), F.transform("turns", lambda t: t["_words"]).alias("words"))
    if conversations is None:
        return paths
    silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(paths, "conv_id", "left_anti")
    return paths.union(silent.select("conv_id", F.lit(b""), F.array().cast("array<int>")))


def choose_splitters(paths: DataFrame) -> list[Splitter]:
    """Places that cut the sorted conversations into ranges of about ``SHARD_CONVERSATIONS``.

    They come from a sample that grows with the number of shards.  A poor sample
    makes shards uneven, never results wrong.
    """
    shards = -(-paths.count() // SHARD_CONVERSATIONS)
    if shards < 2:
        return []
    sample = paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(shards * SAMPLED_PER_SHARD).select("path", "conv_id").collect()
    return sorted((bytes(r["path"]), r["conv_id"]) for r in sample)[SAMPLED_PER_SHARD::SAMPLED_PER_SHARD]


def deal(splitters: list[Splitter]):
    """Add the shard of every conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shard = pa.array([bisect_right(splitters, place) for place in places], pa.int32())
            yield batch.append_column("shard", shard)

    return run


class Node:
    """An open node of the pass over a shard, with what has been found below it."""

    __slots__ = ("parent", "depth", "hasher", "n_words", "borders", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")

    def __init__(self, parent: Node | None, turn: bytes, n_words: int, borders: list[bytes]):
        self.parent, self.n_words, self.borders = parent, n_words, borders
        self.depth = parent.depth + 1 if parent else 0
        self.hasher = parent.hasher.copy() if parent else hashlib.md5()
        self.hasher.update(turn)
        self.conv_id: int | None = None
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0

    @property
    def skeleton(self) -> bool:
        return bool(self.borders) or not self.depth

    def open(self, turn: bytes, n_words: int) -> Node:
        """The node one turn below; ``borders`` are the splitters beside this shard that begin like it."""
        at = self.depth * DIGEST_BYTES
        return Node(self, turn, n_words, [b for b in self.borders if b[at : at + DIGEST_BYTES] == turn])

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def close(self) -> None:
        """Count this node for its parent; the skeleton's nodes wait for their other parts."""
        if not self.skeleton:
            self.saved_tokens += (self.n_convs - 1) * self.n_words
            self.n_leaves = self.n_leaves or 1
        if self.parent:
            self.parent.add(self.conv_id, self.n_convs)
            if not self.skeleton:
                self.parent.n_children += 1
                self.parent.n_leaves += self.n_leaves
                self.parent.saved_tokens += self.saved_tokens

    def row(self) -> tuple:
        hangs_on_skeleton = self.parent is not None and self.parent.skeleton
        return (
            self.hasher.digest(),
            self.parent.hasher.digest() if hangs_on_skeleton else None,
            None if hangs_on_skeleton or not self.parent else self.parent.conv_id,
            self.conv_id, self.depth, self.n_convs, self.n_children, self.n_leaves, self.saved_tokens, self.n_words,
            self.skeleton,
        )


def shard_nodes(rows: Iterator[tuple[int, bytes, list[int]]], borders: list[bytes]) -> Iterator[list[Node]]:
    """The nodes of one shard's sorted conversations, in groups whose parents are all closed or in the skeleton."""
    root = Node(None, b"", 0, borders)
    stack, closed, before = [root], [], b""

    def close_to(depth: int) -> None:
        while len(stack) > depth + 1:
            node = stack.pop()
            node.close()
            closed.append(node)

    for conv_id, path, words in rows:
        shared, most = 0, min(len(stack) - 1, len(words))
        while shared < most and path[shared * DIGEST_BYTES : (shared + 1) * DIGEST_BYTES] == before[shared * DIGEST_BYTES : (shared + 1) * DIGEST_BYTES]:
            shared += 1
        close_to(shared)
        if stack[-1].skeleton and closed:
            yield closed
            closed = []
        for depth in range(shared, len(words)):
            stack.append(stack[-1].open(path[depth * DIGEST_BYTES : (depth + 1) * DIGEST_BYTES], words[depth]))
        stack[-1].add(conv_id, 1)
        before = path
    close_to(-1)
    yield closed


def find_nodes(splitters: list[Splitter]):
    """Nodes of every shard, whose rows come sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "conv_id", "path", "words"))))
        made: list[tuple] = []
        upcoming = next(rows, None)

        def of_shard(shard: int) -> Iterator[tuple]:
            nonlocal upcoming
            while upcoming is not None and upcoming[0] == shard:
                yield upcoming[1:]
                upcoming = next(rows, None)

        while upcoming is not None:
            shard = upcoming[0]
            for nodes in shard_nodes(of_shard(shard), [path for path, _ in splitters[max(shard - 1, 0) : shard + 1]]):
                made += (node.row() for node in nodes)
                if len(made) > 10_000:
                    yield _batch(made)
                    made = []
        yield _batch(made)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([] for _ in NODE)
    return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, NODE)], schema=NODE)


def finish_skeleton(parts: DataFrame) -> list[tuple]:
    """The skeleton's nodes from the shards' parts: node_id, parent_conv_id, conv_id, depth and the four counts.

    There are at most as many as the splitters have turns, and the root.
    """
    summed = parts.groupBy("node_id", "parent_id", "depth", "n_words").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    )
    nodes = {bytes(r["node_id"]): r.asDict() for r in summed.collect()}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["saved_tokens"] += (node["n_convs"] - 1) * node["n_words"]
        node["n_leaves"] = node["n_leaves"] or 1
        if node["depth"]:
            parent = nodes[bytes(node["parent_id"])]
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    names = ("node_id", "parent_conv_id", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return [tuple(n.get(c) for c in names) for n in nodes.values()]


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie of ``paths`` (see ``conversation_paths``).

    Returns node_id (the digest of the node's path), conv_id (its smallest
    conversation), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (nodes without children in its subtree, itself included) and
    saved_tokens (words that need not be repeated in its subtree).  Without
    conversations there is no node, not even a root.
    """
    splitters = choose_splitters(paths)
    dealt = paths.select("conv_id", "path", "words").mapInArrow(deal(splitters), "conv_id long, path binary, words array<int>, shard int")
    ordered = dealt.repartitionById(len(splitters) + 1, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
    found = staged(ordered.mapInArrow(find_nodes(splitters), NODE_SCHEMA), "trie-nodes")
    skeleton = finish_skeleton(found.where("skeleton"))
    columns = ("node_id", "parent_conv_id", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
    schema = ", ".join(f"{c} {'binary' if c == 'node_id' else 'long'}" for c in columns)
    top = paths.sparkSession.createDataFrame(skeleton, schema)
    # The skeleton is as small as its splitters, so every executor gets it.
    above = F.broadcast(top.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("_above")))
    rest = found.where("not skeleton").join(above, "parent_id", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    return rest.select(*columns).union(top)


def conversation_ends(paths: DataFrame) -> DataFrame:
    """The node at which each conversation ends: node_id, conv_id."""
    return paths.select(F.unhex(F.md5("path")).alias("node_id"), "conv_id")
