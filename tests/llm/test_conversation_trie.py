import random
import re

import pytest
from pyspark.sql import functions as F

from arrears.llm import conversation_trie as trie


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node by comparing all beginnings: conv_id, depth, parent_conv_id and the four counts."""
    members: dict[tuple, set[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), set()).add(conv_id)

    def words(node):
        return len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * words(n) for n in below)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved))
    return rows


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(3)
    turns = [("user", "hello there"), ("assistant", "hello"), ("", "hello"), ("user", ""), ("user", "tell me\nmore,  please")]
    conversations = {i: [draw.choice(turns) for _ in range(draw.choice((0, 1, 2, 2, 3, 5)))] for i in range(120)}
    # A third of all are the same, and one is long.
    return conversations | {i: turns[:3] for i in range(200, 260)} | {500: turns * 30, 501: turns * 29}


@pytest.mark.parametrize("shard_size", [50_000, 9])
def test_equals_comparing_all_beginnings(spark, monkeypatch, shard_size):
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", shard_size)
    monkeypatch.setattr(trie, "SAMPLED_PER_SHARD", 3)
    conversations = made_up_conversations()
    # Null roles and texts count as empty; nulls come first among the turn numbers.
    rows = [(c, t or None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    paths = trie.conversation_paths(turns, conversations=ids)
    nodes = trie.prefix_trie(paths)
    found = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()
    want = plain_nodes(conversations)
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    ends = trie.conversation_ends(paths).join(nodes.select("node_id", "depth"), "node_id")
    assert {(r["conv_id"], r["depth"]) for r in ends.collect()} == {(c, len(turns)) for c, turns in conversations.items()}


def test_equal_turn_numbers_and_no_conversations(spark):
    turns = spark.createDataFrame([(c, 1, role, text) for c in (1, 2) for role, text in [("b", "x"), ("a", "y"), ("a", "y")][:: 3 - 2 * c]], "conv_id long, turn int, role string, text string")
    nodes = trie.prefix_trie(trie.conversation_paths(turns))
    assert sorted((r["depth"], r["n_convs"]) for r in nodes.collect()) == [(d, 2) for d in range(4)]
    assert trie.prefix_trie(trie.conversation_paths(turns.where(F.lit(False)))).count() == 0
