"""Exact Jaccard self-join of documents on word n-grams, by vertical partitioning.

All n-grams have one global order: rarest first.  It is cut into fragments by
hash, and each fragment finds, on its own, the n-grams that several documents
share and how often they occur.  Only documents made up mostly of shared n-grams can
have a partner, and two partners share one of the rarest few of theirs, which
brings candidates together in groups.  Within a group the overlaps are counted
fragment by fragment of the order and summed per pair.

Pairs never leave a task: a group reports the links of each document and a
spanning star.  Documents with equal sets are compared once.

Defined cases: a text with fewer words than n is one n-gram; null, empty and
blank texts have no n-gram and no link; rows that repeat an id count as one
document; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import components, local_roots, pair_blocks, sorted_groups
from shelfwise.llm.words import sequence_hashes, word_hashes
from shelfwise.session import new_work_dir

WORDS = 5
PERCENT = 80
FRAGMENT_BYTES = 64 << 20
LEAST_FRAGMENTS = 64
FLUSH_GRAMS = 1_000_000
BLOCK_DOCUMENTS = 1024
FRAGMENT_COLUMNS = 8192

GRAMS = "fragment int, ids array<bigint>, sizes array<int>, grams binary"


def fragment_count(texts: DataFrame) -> int:
    """Enough fragments to keep each one's size however large the corpus is."""
    return max(LEAST_FRAGMENTS, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FRAGMENT_BYTES)


def gram_keys(hashes: np.ndarray, fragments: int) -> np.ndarray:
    """Fragment and 32 further bits of each hash: what stands for an n-gram from here on."""
    return (((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(fragments)) << np.uint64(32) | hashes >> np.uint64(32)).astype(np.int64)


def gram_fragments(docs: DataFrame, hashes_of: Callable[[bytes], np.ndarray], fragments: int) -> DataFrame:
    """Distinct n-grams of all documents, packed by fragment.

    A row holds the n-grams of many documents that fall into one fragment: the
    documents' ids, how many n-grams each has there, and the hashes.  Rows
    without hashes give the sizes of whole sets.
    """

    def pack(ids: list[int], sets: list[np.ndarray], turn: int) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets], np.int32)
        rows = [(turn % fragments, ids, sizes, None)]
        keys = gram_keys(np.concatenate(sets), fragments)
        fragment = (keys >> 32).astype(np.uint16 if fragments < 65536 else np.uint32)
        order = np.argsort(fragment, kind="stable")
        owner, grams = np.repeat(np.arange(len(ids)), sizes)[order], keys[order].astype(np.uint32)
        bounds = np.searchsorted(fragment[order], np.arange(fragments + 1))
        known = np.array(ids)
        for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
            if high > low:
                counts = np.bincount(owner[low:high], minlength=len(ids))
                there = np.flatnonzero(counts)
                rows.append((k, known[there], counts[there], grams[low:high].tobytes()))
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(
            zip(*rows), (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()))], ["fragment", "ids", "sizes", "grams"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, held, turn = [], [], 0, 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.unique(hashes_of((text.as_py() or "").encode()))
                ids.append(key)
                sets.append(found)
                held += len(found)
                if held > FLUSH_GRAMS:
                    yield pack(ids, sets, turn)
                    ids, sets, held, turn = [], [], 0, turn + 1
        if ids:
            yield pack(ids, sets, turn)

    return docs.mapInArrow(cut, GRAMS)


def shared_grams(packed: DataFrame, fragments: int) -> DataFrame:
    """(id, size, grams): per fragment, each document's n-grams that others have too.

    An n-gram is a number whose leading bits are the magnitude of its document
    frequency, so that numbers sort in the global order.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["fragment"]):
            fragment, hashes, owners = group["fragment"][0].as_py(), [], []
            for ids, sizes, grams in zip(group["ids"], group["sizes"], group["grams"]):
                ids, sizes = ids.values.to_numpy(), sizes.values.to_numpy()
                if grams.is_valid:
                    hashes.append(np.frombuffer(grams.as_buffer(), np.uint32))
                    owners.append(np.repeat(ids, sizes))
                else:
                    yield pa.record_batch([pa.array(ids), pa.array(sizes), pa.nulls(len(ids), pa.list_(pa.int64()))], ["id", "size", "grams"])
            if not hashes:
                continue
            values, place, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            keep = counts[place] > 1
            place, owner = place[keep], np.concatenate(owners)[keep]
            order = np.lexsort((place, owner))
            place, owner = place[order], owner[order]
            grams = (np.log2(counts[place]).astype(np.int64) << 56) | (fragment << 32) | values[place].astype(np.int64)
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(owner) else np.array([], int)
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(owner)), pa.int32()), pa.array(grams))
            yield pa.record_batch([pa.array(owner[starts]), pa.nulls(len(starts), pa.int32()), lists], ["id", "size", "grams"])

    return (packed.repartition(fragments, "fragment").sortWithinPartitions("fragment")
            .mapInArrow(find, "id long, size int, grams array<bigint>"))


def count_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, summed over fragments of the order."""
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, counts = np.unique(grams, return_inverse=True, return_counts=True)
    rank = np.cumsum(counts > 1) - 1
    keep = counts[place] > 1
    owner, column = owner[keep], rank[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32 if len(grams) < 1 << 24 else np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT_COLUMNS):
        low, high = np.searchsorted(column, [first, first + FRAGMENT_COLUMNS])
        part = np.zeros((len(sets), min(FRAGMENT_COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        part[owner[low:high], column[low:high] - first] = 1
        total += part @ part.T
    return total


def link_groups(members: DataFrame, percent: int) -> DataFrame:
    """(id, root, links) for each document and pair of blocks that holds a link of it."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["component_id", "low", "high"]):
            ids, sizes, copies, own = (group[name].to_numpy() for name in ("id", "size", "copies", "own"))
            shared = count_overlaps([grams.values.to_numpy() for grams in group["grams"]])
            linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
            np.fill_diagonal(linked, False)
            if group["low"][0] != group["high"][0]:
                linked &= own[:, None] != own[None, :]
            some = np.flatnonzero(linked.any(axis=1))
            if len(some):
                some = some[np.argsort(ids[some])]
                linked = linked[np.ix_(some, some)]
                yield pa.record_batch([pa.array(ids[some]), pa.array(ids[some][local_roots(linked)]), pa.array(linked @ copies[some])],
                                      ["id", "root", "links"])

    blocks = pair_blocks(members, ["component_id"], "id", BLOCK_DOCUMENTS)
    return (blocks.select("component_id", "low", "high", "own", "id", F.col("size").cast("long"), "copies", "grams")
            .mapInArrow(link, "id long, root long, links long"))


def jaccard_components(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, n_links) under links of at least ``percent`` Jaccard similarity."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "ngram-join")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    fragments = fragment_count(texts)
    shared = shared_grams(gram_fragments(texts, lambda text: sequence_hashes(word_hashes(text), words), fragments), fragments)
    least = F.expr(f"({percent}L * size + 99) div 100")
    (shared.groupBy("id").agg(F.max("size").alias("size"), F.flatten(F.collect_list("grams")).alias("grams"))
     .withColumn("grams", F.when(F.size("grams") >= F.greatest(F.lit(1), least), F.array_sort(F.array_distinct("grams"))))
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")

    # documents whose n-grams are all shared may be copies; others are alone in their class
    members = sets.filter("grams IS NOT NULL").withColumn(
        "class", F.when(F.size("grams") == F.col("size"), F.xxhash64("grams", "size")).otherwise(F.xxhash64("id", F.lit("own"))))
    classes = members.groupBy("class").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    joined = members.select("id", "class").join(classes.hint("merge"), "class").select("id", "first", "copies")
    firsts = members.join(joined.filter("id = first").select("id", "copies"), "id").select("id", "size", "copies", "grams")
    firsts.write.parquet(f"{folder}/classes")
    firsts = spark.read.parquet(f"{folder}/classes")

    # partners share one of these rarest n-grams; those of one document alone come before them
    rarest = F.expr(f"slice(grams, 1, cast(greatest(0, size(grams) - ({percent}L * size + 99) div 100 + 1) AS int))")
    rare = firsts.select("id", F.explode(rarest).alias("gram"))
    meeting = rare.groupBy("gram").agg(F.min("id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    groups = components(rare.join(meeting.hint("merge"), "gram").select(F.col("id").alias("a"), "b").distinct())
    link_groups(firsts.join(groups.hint("merge"), "id"), percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    copies = joined.select("id", "first", "copies")
    found = components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))
                       .union(copies.select("id", "first")))
    counts = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    counts = copies.join(counts.hint("merge"), "first", "left").select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (sets.select("id", "size").join(found.hint("merge"), "id", "left").join(counts.hint("merge"), "id", "left")
            .select(F.col("id").alias(id_column), F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
