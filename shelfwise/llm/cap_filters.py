"""Near-duplicate embeddings found through spherical-cap filters.

A filter is a direction, and a unit vector passes it when their inner product
exceeds a bound, that is when it lies in the cap around that direction.
Directions form a product code: the space is cut into sections, each with its
own random code words, and every combination of words is a direction.  A vector's
filters are listed by adding up its few scores per section and dropping partial
sums that can't reach the bound any more.  Several codes are used, since one may
suit a vector badly; a vector that passes no filter of a code gets the one it comes
closest to, so copies always share filters.  Vectors with a common filter are
compared exactly, in double precision.

A pair counts at the first filter that both pass, so links are exact for the
pairs found.  At a cosine of 0.93 over 99 in 100 pairs share a filter.

Defined cases: vectors that are null, zero, or hold null or non-finite components
have no link, and neither have those without a label; vectors of different
lengths are not compared, and each length has codes of its own;
rows that repeat an id count as separate vectors in ``n_links``; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import components, local_roots, pair_blocks, sorted_groups
from shelfwise.llm.shared import share
from shelfwise.session import new_work_dir

CODES = 4
SECTIONS = 2
WORDS = 64
FILTERS_PER_VECTOR = 8  # in each code, on average
BLOCK_VECTORS = 1024
CALIBRATION_VECTORS = 2000


class ProductCode:
    """Random directions: one code word per section of a rotated space."""

    def __init__(self, dimensions: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
        self.sections = np.array_split(np.arange(dimensions), min(SECTIONS, dimensions))
        words = [rng.normal(size=(WORDS, len(section))) for section in self.sections]
        self.words = [w / np.linalg.norm(w, axis=1, keepdims=True) / np.sqrt(len(self.sections)) for w in words]
        # the bound that the wanted number of filters of a random vector exceeds
        sample = rng.normal(size=(CALIBRATION_VECTORS, dimensions))
        total = np.zeros((len(sample), 1))
        for scores in self.section_scores(sample / np.linalg.norm(sample, axis=1, keepdims=True)):
            total = (total[:, :, None] + scores[:, None, :]).reshape(len(sample), -1)
        self.bound = float(np.quantile(total, 1 - min(1, FILTERS_PER_VECTOR / total.shape[1])))

    def section_scores(self, vectors: np.ndarray) -> list[np.ndarray]:
        turned = vectors @ self.rotation
        return [turned[:, section] @ words.T for section, words in zip(self.sections, self.words)]

    def decode(self, scores: list[np.ndarray]) -> np.ndarray:
        """All filters that one vector passes, or else its best one, given its scores per section."""
        rest = np.append(np.cumsum([s.max() for s in scores[::-1]])[::-1][1:], 0)
        codes, sums, best = np.zeros(1, np.int64), np.zeros(1), 0
        for section, left in zip(scores, rest):
            sums, codes = (sums[:, None] + section).ravel(), (codes[:, None] * WORDS + np.arange(WORDS)).ravel()
            alive = sums + left >= self.bound
            sums, codes = sums[alive], codes[alive]
        if not len(codes):
            for section in scores:
                best = best * WORDS + int(section.argmax())
            return np.array([best])
        return codes


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    values = np.stack([v.values.to_numpy(zero_copy_only=False) for v in vectors]).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)  # keeps very long and very short ones in range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def passed_filters(vectors: DataFrame, lengths: list[int]) -> DataFrame:
    """(id, label, vector, filters) of every usable vector of these lengths."""
    shared = share(vectors.sparkSession, {n: [ProductCode(n, seed) for seed in range(CODES)] for n in lengths})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared()
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            for n in np.unique(sizes).tolist():
                if n not in codes:
                    continue
                part = batch.filter(pa.array(sizes == n))
                values = unit_vectors(part.column(2))
                filters = [[] for _ in values]
                for k, code in enumerate(codes[n]):
                    scores = code.section_scores(values)
                    for i, found in enumerate(filters):
                        found.append(code.decode([s[i] for s in scores]) + k * WORDS ** SECTIONS)
                yield pa.record_batch([*part.columns, pa.array([np.concatenate(f).astype(np.int32) for f in filters], pa.list_(pa.int32()))],
                                      ["id", "label", "vector", "filters"])

    return vectors.mapInArrow(decode, "id long, label long, vector array<float>, filters array<int>")


def verified_links(passed: DataFrame, cosine: float) -> DataFrame:
    """(id, root, links): links by filter and pair of blocks, each pair counted once."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["label", "length", "filter", "low", "high"]):
            ids, own = group["id"].to_numpy(), group["own"].to_numpy()
            values = unit_vectors(group["vector"])
            linked = values @ values.T >= cosine
            np.fill_diagonal(linked, False)
            if group["low"][0] != group["high"][0]:
                linked &= own[:, None] != own[None, :]
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            some = some[np.argsort(ids[some], kind="stable")]
            linked = linked[np.ix_(some, some)]
            roots = ids[some][local_roots(linked)]
            # a pair that also shares an earlier filter is counted there
            here = group["filter"][0].as_py()
            lists = [group["filters"][int(i)].values.to_numpy() for i in some]
            earlier = [found[found < here] for found in lists]
            known, place = np.unique(np.concatenate(earlier), return_inverse=True)
            passes = np.zeros((len(some), len(known)), np.float32)
            passes[np.repeat(np.arange(len(some)), [len(e) for e in earlier]), place] = 1
            fresh = linked & (passes @ passes.T == 0)
            yield pa.record_batch([pa.array(ids[some]), pa.array(roots), pa.array(fresh.sum(axis=1))], ["id", "root", "links"])

    rows = (passed.withColumn("row", F.monotonically_increasing_id()).withColumn("length", F.size("vector"))
            .withColumn("filter", F.explode("filters")))
    blocks = pair_blocks(rows, ["label", "length", "filter"], "row", BLOCK_VECTORS)
    return (blocks.select("label", "length", "filter", "low", "high", "own", "id", "vector", "filters")
            .mapInArrow(link, "id long, root long, links long"))


def near_duplicates(table: DataFrame, cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) of every vector, linked within its label."""
    spark = table.sparkSession
    folder = new_work_dir(spark, "cap-filters")
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                        F.col(vector_column).cast("array<float>").alias("vector"))
    sound = ("label IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < float('infinity'))"
             " AND exists(vector, x -> x != 0)")
    usable = rows.filter(sound)
    lengths = [row.n for row in usable.groupBy(F.size("vector").alias("n")).count().filter("count > 1").collect()]
    if lengths:
        passed_filters(usable, lengths).write.parquet(f"{folder}/passed")
        verified_links(spark.read.parquet(f"{folder}/passed"), cosine).write.parquet(f"{folder}/links")
        links = spark.read.parquet(f"{folder}/links")
        found = (components(links.select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
                 .join(links.groupBy("id").agg(F.sum("links").alias("n_links")).hint("merge"), "id", "outer"))
    else:
        found = spark.createDataFrame([], "id long, component_id long, n_links long")
    return (rows.select("id").join(found.hint("merge"), "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))
