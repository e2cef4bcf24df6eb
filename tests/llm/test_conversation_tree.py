import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from shelfwise.llm import conversation_tree, queries

SCHEMA = "conv_id long, turn long, role string, text string, turns string, a string"
FIELDS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def direct_tree(conversations):
    """Every distinct beginning, found by listing them all."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def ordered(rows):
    """Turns of each conversation, as tuples of (role, text)."""
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in found.items()}


def with_heads(conversations):
    rebuilt = {}
    for conv, turns in conversations.items():
        h = zlib.crc32(str(conv).encode()) % 9
        rebuilt[conv] = conversations.get(conv - conv % 5, ())[:h] + turns[h:]
    return rebuilt


def made_up_turns(seed, copies=0):
    # chat turns made up for the test
    draw, rows = random.Random(seed), []
    for conv in range(0, 160, 1 + seed % 3):
        for turn in range(draw.choice([1, 2, 4, 12])):
            number = None if turn == 0 and conv % 7 == 0 else turn
            rows.append((conv, number, draw.choice(["user", None]), draw.choice(["hello", "é", "", None]), "x", None))
    rows += [(1000 + k, turn, "user", f"copy {turn}", None, None) for k in range(copies) for turn in range(3)]
    return rows


@pytest.mark.parametrize("seed,copies,shuffles", [(0, 0, 1), (1, 300, 8), (2, 40, 30)])
def test_nodes_equal_a_direct_listing(spark, seed, copies, shuffles):
    rows = made_up_turns(seed, copies)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = conversation_tree.hashed_turns(spark.createDataFrame(rows, SCHEMA))
        plain = conversation_tree.prefix_tree(turns).select(FIELDS).collect()
        rebuilt = conversation_tree.prefix_tree(conversation_tree.with_shared_heads(turns)).select(FIELDS).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, plain), key=str) == direct_tree(ordered(rows))
    assert sorted(map(tuple, rebuilt), key=str) == direct_tree(with_heads(ordered(rows)))


def test_whole_table_equals_a_direct_listing(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    found = queries.conversation_prefixes(spark, sf0001).select(FIELDS).collect()
    assert sorted(map(tuple, found), key=str) == direct_tree(with_heads(ordered(rows)))


def test_small_tables(spark):
    tree = lambda rows: [tuple(r) for r in conversation_tree.prefix_tree(
        conversation_tree.hashed_turns(spark.createDataFrame(rows, SCHEMA))).collect()]
    assert tree([]) == [] and tree([(None, 1, "user", "hi", None, None)]) == []
    long = [(1, turn, "user", "word " * 1000, None, None) for turn in range(500)]
    assert sorted(tree(long), key=str) == direct_tree(ordered(long))
