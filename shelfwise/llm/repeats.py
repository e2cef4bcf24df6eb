"""Remove byte strings that occur more than once anywhere in a corpus.

A suffix array of all texts would not fit one machine, so it is kept sparse and
cut up.  From every stretch of ``length`` bytes the same rule picks an anchor:
the short run with the lowest hash.  Equal stretches have equal anchors,
so the suffixes that begin at one anchor, with the bytes before them, are all that
is needed to find the repeats around it.

For each anchor that occurs again, the suffixes are sorted and a scan with a
stack lists the intervals of its common-prefix tree.  In each interval the
suffixes are put in the order of what stands before them; where these left
extensions differ, maximal repeats end.  Every occurrence of a repeat of at
least ``length`` bytes is reported, not just neighbours in the array.

Defined cases: null and empty texts have nothing to remove; texts shorter than
``length`` are kept whole; a row repeated with its id repeats its whole text;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import sorted_groups
from shelfwise.llm.ngram_join import fragment_count, gram_fragments, gram_keys, shared_grams
from shelfwise.llm.words import byte_gram_hashes

LENGTH = 200
ANCHOR_BYTES = 40
BLOCK_SUFFIXES = 65536
_MAGNITUDE = (1 << 56) - 1


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:len(values) - step], values[step:])
        done += step
    return values


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all stretches of ``length`` bytes."""
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    size = min(ANCHOR_BYTES, length)
    hashes, width = byte_gram_hashes(np.frombuffer(text, np.uint8), size), length - size + 1
    lowest = sliding(hashes, width, np.minimum)
    # an anchor is the lowest of one stretch at least: the highest of their minima is its own
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate((edge, lowest, edge)), width, np.maximum) == hashes)
    return chosen, hashes[chosen]


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(common prefix, first, last) of all inner nodes, from the prefixes of neighbours."""
    stack = [(0, 0)]
    for at, common in enumerate([*prefixes, 0], 1):
        first = at - 1
        while stack[-1][0] > common:
            depth, first = stack.pop()
            yield depth, first, at - 1
        if common > stack[-1][0]:
            stack.append((common, first))


def maximal_repeats(before: list[bytes], after: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Repeats around an anchor: bytes from the anchor on, and (suffix, bytes before it) of all occurrences.

    ``before`` holds the bytes before each anchor in reverse, ``after`` those from it on.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    rank = {k: place for place, k in enumerate(sorted(order, key=before.__getitem__))}
    for depth, first, last in intervals([common_prefix(after[a], after[b]) for a, b in zip(order, order[1:])]):
        members = sorted(order[first:last + 1], key=rank.__getitem__)
        shared = [common_prefix(before[a], before[b]) for a, b in zip(members, members[1:])]
        found = []
        for k, left, right in zip(members, [0, *shared], [*shared, 0]):
            if max(left, right) + depth >= length:
                found.append((k, max(left, right)))
        if found:
            yield depth, found


def anchor_contexts(texts: DataFrame, length: int, fragments: int) -> DataFrame:
    """(anchor, low, high, id, before, after, starts): surroundings of all anchors that occur again.

    Equal surroundings within a text are one row.  Anchors with very many occurrences are
    dealt to pairs of blocks (``low``, ``high``), in one of which any two meet.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, value, shared in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text = (value.as_py() or "").encode()
                places, hashes = anchors(text, length)
                if not len(places):
                    continue
                _, own, times = np.unique(hashes, return_inverse=True, return_counts=True)
                known = shared.values.to_numpy() if shared.is_valid else np.empty(0, np.int64)
                order = np.argsort(known & _MAGNITUDE)
                known = known[order]
                keys = gram_keys(hashes, fragments)
                spot = np.minimum(np.searchsorted(known & _MAGNITUDE, keys), max(0, len(known) - 1))
                elsewhere = (known[spot] & _MAGNITUDE) == keys if len(known) else np.zeros(len(keys), bool)
                blocks = np.where(elsewhere, 2 << (known[spot] >> 56) if len(known) else 0, 0) // BLOCK_SUFFIXES + 1
                merged: dict[tuple, list[int]] = {}
                for k in np.flatnonzero(elsewhere | (times[own] > 1)):
                    at = int(places[k])
                    around = int(hashes[k].view(np.int64)), int(blocks[k]), text[max(0, at - length + 1):at][::-1], text[at:at + length]
                    merged.setdefault(around, []).append(at)
                for (anchor, split, before, after), starts in merged.items():
                    mine = key % split
                    for other in range(split):
                        rows.append((anchor, min(mine, other), max(mine, other), key, before, after, starts))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                                      ["anchor", "low", "high", "id", "before", "after", "starts"])

    return texts.mapInArrow(cut, "anchor long, low int, high int, id long, before binary, after binary, starts array<bigint>")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, spans): stretches [start, end) of documents (id, text) that lie in maximal repeats, in pairs of numbers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, spans = [], []
        for group in sorted_groups(batches, ["anchor", "low", "high"]):
            owners, starts = group["id"].to_pylist(), group["starts"].to_pylist()
            before, after = group["before"].to_pylist(), group["after"].to_pylist()
            for k, places in enumerate(starts):
                if len(places) > 1 and len(before[k]) + len(after[k]) >= length:
                    ids.append(owners[k])
                    spans.append([x for at in places for x in (at - len(before[k]), at + len(after[k]))])
            if len(owners) < 2:
                continue
            widest: dict[int, tuple[int, int]] = {}
            for depth, found in maximal_repeats(before, after, length):
                for k, left in found:
                    known = widest.get(k, (0, 0))
                    # all repeats around one anchor overlap there, so together they are one stretch
                    widest[k] = max(known[0], left), max(known[1], depth)
            for k, (left, right) in widest.items():
                ids.append(owners[k])
                spans.append([x for at in starts[k] for x in (at - left, at + right)])
            if len(ids) > 10_000:
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(spans, pa.list_(pa.int64()))], ["id", "spans"])
                ids, spans = [], []
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(spans, pa.list_(pa.int64()))], ["id", "spans"])

    fragments = fragment_count(docs)
    shared = (shared_grams(gram_fragments(docs, lambda text: anchors(text, length)[1], fragments), fragments)
              .filter("grams IS NOT NULL").groupBy("id").agg(F.flatten(F.collect_list("grams")).alias("grams")))
    contexts = anchor_contexts(docs.join(shared.hint("merge"), "id", "left").select("id", "text", "grams"), length, fragments)
    return (contexts.repartition("anchor", "low", "high").sortWithinPartitions("anchor", "low", "high")
            .mapInArrow(scan, "id long, spans array<bigint>")
            .groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remaining(text: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside all spans, and how many separate stretches were removed."""
    pairs = spans.reshape(-1, 2).clip(0, len(text))
    pairs = pairs[np.argsort(pairs[:, 0])]
    ends = np.maximum.accumulate(pairs[:, 1])
    first = np.concatenate(([True], pairs[1:, 0] > ends[:-1]))
    starts, ends = pairs[first, 0].tolist(), ends[np.append(np.flatnonzero(first)[1:] - 1, len(ends) - 1)].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])), len(starts)


def without_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, kept, n_bytes, n_spans) of all documents; ``kept`` is what remains, as bytes."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(value.as_py() or "").encode() for value in batch.column(1)]
            found = [remaining(text, spans.values.to_numpy()) if spans.is_valid else (text, 0) for text, spans in zip(texts, batch.column(2))]
            yield pa.record_batch([batch.column(0), pa.array([kept for kept, _ in found], pa.binary()),
                                   pa.array([len(text) for text in texts], pa.int64()), pa.array([n for _, n in found], pa.int64())],
                                  [id_column, "kept", "n_bytes", "n_spans"])

    return (texts.join(repeated_spans(texts, length).hint("merge"), "id", "left").select("id", "text", "spans")
            .mapInArrow(remove, f"`{id_column}` long, kept binary, n_bytes long, n_spans long"))
