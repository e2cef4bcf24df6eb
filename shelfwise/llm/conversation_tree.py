"""The tree of shared beginnings of conversations, as a table of its nodes.

Conversations are sorted by their turns, so that those with a common beginning
stand side by side, and each is compared with the one before it.  A sparse table
of range minima over these common lengths then answers how far a beginning
reaches: every candidate searches for its left and its right end on its own, by
halving steps and without a stack.  The interval between holds the members.

The sorted order is cut into parts of about equal size, however many copies one
conversation has.  A part knows its neighbours' nearest conversations, so all it
says of a node that goes beyond it can be summed up.

Defined cases: turns are sorted by number (null first), then role and content;
null roles and texts are empty ones; repeated turns count as further turns; rows
without a conversation are left out; an empty table has no node.  Turns travel as
24 bytes each, so a conversation may have millions, and texts may be of any length.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import sorted_groups
from shelfwise.llm.words import mix
from shelfwise.session import new_work_dir

IDS_A_ROW = 50_000
TURNS = "array<struct<a:bigint,b:bigint,size:bigint>>"
NODE = ("a long, b long, parent_a long, parent_b long, depth long, conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")


def hashed_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as hashes with their texts' bytes."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
                    F.xxhash64(F.lit("turn"), text, role).alias("b"), F.octet_length(text).cast("long").alias("size"))
    return (turns.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.expr(f"cast(transform(turns, t -> struct(t.a, t.b, t.size)) AS {TURNS})").alias("turns")))


def with_shared_heads(conversations: DataFrame, every: int = 5, most: int = 8) -> DataFrame:
    """Give conversations the first turns of every ``every``-th one, up to ``most`` by a hash of their id."""
    heads = conversations.select(F.col("conv_id").alias("head_id"), F.slice("turns", 1, most).alias("head"))
    own = conversations.withColumn("head_id", F.expr(f"conv_id - conv_id % {every}")).withColumn(
        "h", F.expr(f"cast(crc32(cast(conv_id AS string)) % {most + 1} AS int)"))
    return own.join(heads, "head_id", "left").select("conv_id", F.expr(
        f"concat(slice(coalesce(head, cast(array() AS {TURNS})), 1, h), slice(turns, h + 1, greatest(size(turns) - h, 0)))").alias("turns"))


def common_lengths(starts: np.ndarray, lengths: np.ndarray, hashes: list[np.ndarray]) -> np.ndarray:
    """How many first turns each conversation shares with the one before; -1 for the first."""
    common = np.minimum(lengths, np.concatenate(([0], lengths[:-1])))
    row = np.repeat(np.arange(len(lengths)), common)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
    here, before = starts[row] + turn, starts[row - 1] + turn
    differ = np.logical_or.reduce([values[here] != values[before] for values in hashes])
    np.minimum.at(common, row[differ], turn[differ])
    common[:1] = -1
    return common


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Level k holds the minimum of every 2**k neighbouring values."""
    levels = [values]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def lowest(levels: list[np.ndarray], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Minimum of the values from ``low`` to ``high``, both included."""
    found = np.empty(len(low), levels[0].dtype)
    level = np.frexp(high - low + 1)[1] - 1
    for k in np.unique(level):
        at = level == k
        found[at] = np.minimum(levels[k][low[at]], levels[k][high[at] - (1 << k) + 1])
    return found


def extents(levels: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last conversation that share ``depth`` turns with conversation ``at``.

    ``levels`` are the minima of the common lengths, with one value below every
    depth at both ends.
    """
    left, right = at.copy(), at.copy()
    for k in reversed(range(len(levels))):
        table, step = levels[k], 1 << k
        first = left - step + 1
        left -= step * ((first >= 0) & (table[np.clip(first, 0, len(table) - 1)] >= depth))
        right += step * ((right + 1 < len(table)) & (table[np.clip(right + 1, 0, len(table) - 1)] >= depth))
    return left, right


def part_nodes(part: pa.Table) -> Iterator[pa.RecordBatch]:
    """What one part of the sorted order says of its nodes, and the ends that go beyond it."""
    turns = part["turns"].combine_chunks()
    lengths = turns.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    a, b, sizes = (turns.flatten().field(k).to_numpy() for k in range(3))
    common = common_lengths(starts, lengths, [a, b])
    own = np.flatnonzero(part["side"].to_numpy() == 1)
    first, n = own[0], len(own)
    after = np.append(common, -1)[own + 1]  # turns shared with the next conversation
    common, lengths, starts, all_lengths = common[own], lengths[own], starts[own], lengths
    ids = part["conv_id"].to_numpy()[own]

    # sums over the first turns of every conversation: bytes, and hashes that name nodes
    turn = np.arange(len(a)) - np.repeat(np.cumsum(all_lengths) - all_lengths, all_lengths)
    salt = mix(turn.astype(np.uint64) + np.uint64(1))
    sums = [np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
            for values in (sizes, mix(a.view(np.uint64) ^ salt), mix(b.view(np.uint64) + salt))]
    until = lambda k, row, depth: sums[k][starts[row] + depth] - sums[k][starts[row]]

    rows = np.arange(n)
    edges = np.concatenate(([-1], common[1:], [-1]))
    levels = range_minima(edges)
    inner = rows[1:]
    at, depth = np.concatenate((rows, inner)), np.concatenate((lengths, edges[inner]))
    left, right = extents(levels, at, depth)
    _, once = np.unique(left * (int(lengths.max()) + 1) + depth, return_index=True)
    left, right, depth = left[once], right[once], depth[once]
    # a beginning without a fork has the members of the longer one
    chain = depth - np.maximum(edges[left], edges[right + 1])
    left, right, deepest = np.repeat(left, chain), np.repeat(right, chain), np.repeat(depth, chain)
    depth = deepest - (np.arange(len(left)) - np.repeat(np.cumsum(chain) - chain, chain))

    count = right - left + 1
    over = lambda values, low, high: (total := np.concatenate(([0], np.cumsum(values))))[high + 1] - total[low]
    total, above = until(0, rows, lengths), np.maximum(depth - 1, 0)
    fresh = total - until(0, rows, np.maximum(common, 0))  # bytes of turns that no conversation before shares
    held = over(total, left, right) - count * until(0, left, above)
    kept = over(fresh, left + 1, right) + total[left] - until(0, left, np.maximum(common[left], above))
    forks = np.flatnonzero((lengths > edges[:-1]) & (rows > 0))
    forks = np.sort(edges[forks] * (n + 1) + forks)
    children = (np.searchsorted(forks, depth * (n + 1) + right, "right") - np.searchsorted(forks, depth * (n + 1) + left, "right")
                + ((common[left] <= depth) & (lengths[left] > depth)))

    # copies stand side by side in order of their ids
    alike = (edges[1:-1] == lengths[1:]) & (lengths[1:] == lengths[:-1])
    last = np.append(np.flatnonzero(~alike), n - 1)[np.concatenate(([0], np.cumsum(~alike)))]
    beyond = [first > 0 and common[0] == lengths[0] == all_lengths[first - 1],
              own[-1] + 1 < len(all_lengths) and after[-1] == lengths[-1] == all_lengths[own[-1] + 1]]
    ends: list[str | None] = [None] * len(left)
    shared = []
    for k in np.flatnonzero(lengths[left] == depth).tolist():
        low, high = left[k], last[left[k]] + 1
        if (low == 0 and beyond[0]) or (high == n and beyond[1]):
            shared += [(k, cut, ids[cut:min(high, cut + IDS_A_ROW)]) for cut in range(low, high, IDS_A_ROW)]
        else:
            ends[k] = hashlib.sha256(",".join(map(str, ids[low:high].tolist())).encode()).hexdigest()

    names = [until(k, left, d).view(np.int64) for d in (depth, above) for k in (1, 2)]
    leaf = over(after < lengths, left, right)
    columns = [*names, depth, lowest(range_minima(ids), left, right), count, children, leaf, held - kept]
    fields = [field.split()[0] for field in NODE.split(", ")]
    empty = pa.nulls(len(left), pa.int64())
    yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), pa.array(ends, pa.string()), empty, empty,
                           pa.nulls(len(left), pa.string())], [*fields, "part", "place", "ids"])
    number = part["part"][0].as_py()
    for k, place, some in shared:
        values = [int(names[0][k]), int(names[1][k]), *[None] * 9, number, int(place), ",".join(map(str, some.tolist()))]
        kinds = [*[pa.int64()] * 10, pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.record_batch([pa.array([v], kind) for v, kind in zip(values, kinds)], [*fields, "part", "place", "ids"])


def shared_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash ids that come in many rows a node, in order, without holding them all."""
    name, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([v]) for v in (*name, digest.hexdigest())], ["a", "b", "ends"])

    for batch in batches:
        for a, b, ids in zip(*(column.to_pylist() for column in batch.columns[:3])):
            if (a, b) != name:
                if name:
                    yield row()
                name, digest = (a, b), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if name:
        yield row()


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations (conv_id, turns), the empty one included.

    A node is named by the smallest id of its members and its depth.  Children and
    leaves are counted; ``saved_tokens`` is the bytes that the node and those below
    it need not repeat; ``ends_sha256`` identifies the members that end there.
    """
    spark, folder = conversations.sparkSession, new_work_dir(conversations.sparkSession, "conversation-tree")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    dealt = stored(stored(conversations, "conversations").repartitionByRange("turns", "conv_id")
                   .withColumn("part", F.spark_partition_id().cast("long")), "dealt")
    whole = F.struct("turns", "conv_id")
    bounds = dealt.groupBy("part").agg(F.min(whole).alias("low"), F.max(whole).alias("high"))
    # one row per part
    near = (bounds.selectExpr("part", "lag(high) OVER (ORDER BY part) AS before", "lead(low) OVER (ORDER BY part) AS after")
            .selectExpr("part", "explode(array(struct(0 AS side, before AS row), struct(2 AS side, after AS row))) AS near")
            .filter("near.row IS NOT NULL"))
    rows = (dealt.select("part", F.lit(1).alias("side"), "turns", "conv_id")
            .union(near.select("part", "near.side", "near.row.turns", "near.row.conv_id"))
            .repartition("part").sortWithinPartitions("part", "side", "turns", "conv_id"))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sorted_groups(batches, ["part"]):
            yield from part_nodes(part)

    said = stored(rows.mapInArrow(nodes, f"{NODE}, part long, place long, ids string"), "parts")
    ends = (said.filter("ids IS NOT NULL").repartition("a", "b").sortWithinPartitions("a", "b", "part", "place")
            .select("a", "b", "ids").mapInArrow(shared_ends, "a long, b long, ends string"))
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    found = stored(said.filter("ids IS NULL").groupBy("a", "b", "parent_a", "parent_b", "depth")
                   .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("own_ends")), "nodes")
    parents = found.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent"))
    return (found.join(parents, ["parent_a", "parent_b"], "left").join(ends, ["a", "b"], "left").select(
        "conv_id", "depth", F.expr("if(depth = 0, NULL, parent)").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("own_ends", "ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
