"""Groups of any size, worked on in blocks, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir


def pair_blocks(rows: DataFrame, keys: list[str], id_column: str, limit: int) -> DataFrame:
    """Deal groups into pairs of blocks of about ``limit`` rows, sorted by pair.

    Every two rows of a group meet in exactly one pair (``low``, ``high``) of
    blocks; ``own`` is the row's block.  Groups of one row are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n")).filter("n > 1")
    dealt = (rows.join(sizes.hint("merge"), keys).withColumn("blocks", F.ceil(F.col("n") / F.lit(limit)).cast("int"))
             .withColumn("own", F.pmod(F.xxhash64(id_column), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    return dealt.drop("n", "blocks", "other").repartition(*keys, "low", "high").sortWithinPartitions(*keys, "low", "high")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut batches that are sorted by ``keys`` into one table per group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            changes |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        if held and any(held[-1].column(key)[-1] != batch.column(key)[0] for key in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(cuts, cuts[1:]):
            held.append(batch.slice(start, stop - start))
            if stop < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Smallest index that each row of a symmetric link matrix is connected to."""
    roots = np.full(len(linked), -1)
    for start in range(len(linked)):
        if roots[start] < 0:
            roots[start], fresh = start, np.array([start])
            while len(fresh):
                fresh = np.flatnonzero(linked[fresh].any(axis=0) & (roots < 0))
                roots[fresh] = start
    return roots


def components(edges: DataFrame) -> DataFrame:
    """(id, component_id) of every node of the edges (a, b): the smallest id reachable.

    Each round links every node's larger, then its smaller neighbours to the
    smallest one; both steps keep components and end in one star for each.  A
    round's edges are written out, so no round is repeated when executors are lost.
    """
    spark, folder = edges.sparkSession, new_work_dir(edges.sparkSession, "components")

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges if not larger else edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("lowest"))
        moved = both.join(lowest.hint("merge"), "a")
        linked = moved.filter("b > a").select(F.col("b").alias("a"), F.col("lowest").alias("b")) if larger else \
            moved.select(F.col("b").alias("a"), F.col("lowest").alias("b")).union(lowest.select("a", F.col("lowest").alias("b")))
        return linked.filter("a != b").distinct()

    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    before, rounds = None, 0
    while True:
        now.write.parquet(f"{folder}/{rounds}")
        now = spark.read.parquet(f"{folder}/{rounds}")
        state = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            break
        before, rounds = state, rounds + 1
        now = star(star(now, True), False)
    return now.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(now.select("b", "b").distinct())
