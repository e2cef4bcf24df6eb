"""Language-model scores from a log-frequency Bloom filter.

All documents are counted: every word goes, with the word after it, to the
fragment of the corpus's vocabulary that its hash belongs to.  A fragment
knows the exact counts of its words and word pairs.  It writes them, on a
logarithmic scale, into its own slice of one Bloom filter: an n-gram with
count level q is entered q times, as (n-gram, 1) to (n-gram, q), and a reader
probes level after level until one is missing.

The filter is as large as its n-grams need, so it grows with the corpus.  It is
broadcast in parts of up to ``filter_bytes``, which is what a worker holds of it at a
time: where there are several, each run of texts is looked up in one after
another, and probabilities follow once all counts are known.

A text is words followed by one end; the end also stands before the first word.
``score`` interpolates pair and word probabilities; words never seen share the
probability that Good and Turing give to them.  ``base_score`` comes from
exact counts with add-one smoothing.

Defined cases: null, empty and blank texts are the end alone; rows that repeat
an id share the base score of their texts taken together; with no document to learn from,
every token is unknown; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import sorted_groups
from shelfwise.llm.words import mix, word_hashes
from shelfwise.session import new_work_dir

FILTER_BYTES = 256 << 20
PROBES = 4
STEPS = 2  # count levels per doubling
STRENGTH = 20.0  # occurrences of a word after which its pairs weigh half
LEAST_FRAGMENTS = 64
FRAGMENT_BYTES = 64 << 20
FLUSH_TOKENS = 1_000_000
FLUSH_DOCUMENTS = 60_000
MOST_RUNS_AT_ONCE = 4  # looked up together where the filter has several parts, so that these are read less often

END = np.uint64(0x5EED0FE4D)
_MASS, _PAIR = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)
_LEVEL, _LOW = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xFFFFFFFF)


def fragment_of(words: np.ndarray, fragments: int) -> np.ndarray:
    """Fragments are ranges of the hash, so sorted words are sorted by fragment."""
    return ((words >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)


def pair_keys(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    return mix(words ^ (following * _PAIR + _PAIR))


def probe_bits(keys: np.ndarray, level: int, size: np.ndarray | np.uint64) -> list[np.ndarray]:
    """The bits, within a slice of ``size`` bits (one size, or one for each key), that mark a key at a level."""
    found = mix(keys + np.uint64(level) * _LEVEL)
    step = (found >> np.uint64(32)) | np.uint64(1)
    return [((found & _LOW) + np.uint64(k) * step) % size for k in range(PROBES)]


def fill_slice(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One slice of the filter, about half full."""
    levels = 1 + np.floor(STEPS * np.log2(counts)).astype(int)
    order = np.argsort(-levels, kind="stable")
    keys, levels = keys[order], levels[order]
    size = np.uint64(8 * (1 + int(levels.sum() * PROBES / np.log(2)) // 8))
    bits = np.zeros(int(size), bool)
    for level in range(1, levels[0] + 1 if len(levels) else 1):
        for place in probe_bits(keys[:np.searchsorted(-levels, -level, "right")], level, size):
            bits[place] = True
    return np.packbits(bits, bitorder="little")


@dataclass
class CountFilter:
    """Approximate counts of words, word pairs and pairs kept per first word, for some or all fragments."""

    bits: np.ndarray  # the slices of these fragments, one after another
    starts: np.ndarray  # first byte of every fragment's slice, and the end of the last; other fragments' are empty
    tokens: int  # of the whole corpus, as is the next
    unseen: float

    def counts(self, keys: np.ndarray, fragment: np.ndarray) -> np.ndarray:
        levels, alive = np.zeros(len(keys), np.int16), np.arange(len(keys))
        first, size = self.starts[fragment], np.diff(self.starts)[fragment].astype(np.uint64) * np.uint64(8)
        alive = alive[size > 0]
        while len(alive):
            hit, level = np.ones(len(alive), bool), int(levels[alive[0]]) + 1
            for place in probe_bits(keys[alive], level, size[alive]):
                hit &= (self.bits[first[alive] + (place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            alive = alive[hit]
            levels[alive] = level
        return np.where(levels > 1, 2 ** ((levels - 0.5) / STEPS), levels)


def log_probabilities(parts: Iterable[CountFilter], words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """log10 of the probability of each following word, from all parts of the filter."""
    known, place = np.unique(np.concatenate((words, following)), return_inverse=True)
    # each distinct pair is looked up once: frequent ones have the most levels
    distinct, again = np.unique(place[:len(words)] * len(known) + place[len(words):], return_inverse=True)
    first, second = np.divmod(distinct, max(1, len(known)))
    lookups = known, mix(known ^ _MASS), pair_keys(known[first], known[second] & _LOW)
    found = [np.zeros(len(keys)) for keys in lookups]
    for part in parts:
        fragment = fragment_of(known, len(part.starts) - 1).astype(np.int64)
        for counts, keys, own in zip(found, lookups, (fragment, fragment, fragment[first])):
            counts += part.counts(keys, own)  # 0 in all parts but one
        tokens, unseen = part.tokens, part.unseen
        del part  # before the next one is read
    count, mass, pairs = found
    mass = np.minimum(mass, count)
    single = np.where(count > 0, count * (1 - unseen) / max(1, tokens), unseen)
    pairs = np.minimum(pairs, mass[first])
    pairs[pairs < 2] = 0  # only pairs that recur are entered
    return np.log10((pairs + (count[first] - mass[first] + STRENGTH) * single[second]) / (count[first] + STRENGTH))[again]


def broadcast_parts(counted: DataFrame, fragments: int, filter_bytes: int) -> list[Broadcast]:
    """The filter in parts of neighbouring slices, each of up to ``filter_bytes`` or of one slice."""
    context = counted.sparkSession.sparkContext
    slices = counted.filter("fragment IS NOT NULL")
    sizes = slices.select("fragment", "tokens", "singles", F.length("bits").alias("size")).orderBy("fragment").collect()
    total, singles = (sum(row[k] for row in sizes) for k in ("tokens", "singles"))
    ends, held = [], 0
    for row in sizes:
        if held and held + row.size > filter_bytes:
            ends.append(row.fragment)
            held = 0
        held += row.size

    def part(low: int, high: int) -> Broadcast:
        rows = sorted(slices.filter(F.col("fragment").between(low, high - 1)).select("fragment", "bits").collect())
        lengths = np.zeros(fragments + 1, np.int64)
        lengths[[row.fragment + 1 for row in rows]] = [len(row.bits) for row in rows]
        bits = np.frombuffer(b"".join(row.bits for row in rows), np.uint8)
        # one more of each, so that neither known nor unknown words are impossible
        return context.broadcast((bits, np.cumsum(lengths), total, (singles + 1) / (total + 2)))  # executors may lack the class

    return [part(low, high) for low, high in zip([0, *ends], [*ends, fragments])]


def held_in_turn(parts: list[Broadcast]) -> Iterator[CountFilter]:
    """A single part stays in memory; of several, each is read from the worker's disk when its turn comes."""
    for part in parts:
        path = getattr(part, "_path", None)  # ``value`` would keep every part; encrypted ones have no path
        yield CountFilter(*(part.value if len(parts) == 1 or path is None else part.load_from_path(path)))


def token_runs(batches: Iterator[pa.RecordBatch], columns: int, most: int = FLUSH_TOKENS) -> Iterator[tuple]:
    """Documents in bounded runs: their leading columns, tokens, following tokens and owners."""
    def run():
        owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
        words = np.concatenate([x for t in texts for x in ([END], t)])
        following = np.concatenate([x for t in texts for x in (t, [END])])
        return list(zip(*rows)), words.astype(np.uint64), following.astype(np.uint64), owner

    rows, texts, held = [], [], 0
    for batch in batches:
        for row in zip(*(batch.column(k).to_pylist() for k in range(columns)), batch.column(columns)):
            rows.append(row[:columns])
            texts.append(word_hashes((row[columns].as_py() or "").encode()))
            held += len(texts[-1]) + 1
            if held > most or len(texts) >= FLUSH_DOCUMENTS:
                yield run()
                rows, texts, held = [], [], 0
    if texts:
        yield run()


def vocabulary_fragments(docs: DataFrame, fragments: int) -> DataFrame:
    """Every token with its successor, packed by fragment of the vocabulary."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, learn), words, following, owner in token_runs(batches, 2):
            order = np.argsort(words)
            words, following, owner = words[order], (following[order] & _LOW).astype(np.uint32), owner[order].astype(np.uint16)
            bounds, rows = np.searchsorted(fragment_of(words, fragments), np.arange(fragments + 1)), []
            for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
                if high > low:
                    distinct, counts = np.unique(words[low:high], return_counts=True)
                    rows.append((k, ids, learn, distinct.tobytes(), counts.astype(np.uint32).tobytes(),
                                 owner[low:high].tobytes(), following[low:high].tobytes()))
            kinds = (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.bool_()), *[pa.binary()] * 4)
            for start in range(0, len(rows), 16):
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows[start:start + 16]), kinds)],
                                      ["fragment", "ids", "learn", "words", "counts", "owners", "following"])

    return docs.mapInArrow(pack, "fragment int, ids array<bigint>, learn array<boolean>, words binary, counts binary, owners binary, following binary")


def count_fragments(packed: DataFrame, fragments: int) -> DataFrame:
    """Each document's part of the base score, and one row per fragment with its slice of the filter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["fragment"]):
            join = lambda name, kind: np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in group[name]])
            ids, learn = (np.concatenate([v.values.to_numpy(zero_copy_only=False) for v in group[name]]) for name in ("ids", "learn"))
            documents = np.array([len(v) for v in group["ids"]])
            sizes = np.array([len(v.as_buffer()) // 2 for v in group["owners"]])
            document = join("owners", np.uint16) + np.repeat(np.cumsum(documents) - documents, sizes)
            words, place = np.unique(join("words", np.uint64), return_inverse=True)
            word = np.repeat(place, join("counts", np.uint32))
            learnt = learn[document]
            counts = np.bincount(word[learnt], minlength=len(words))
            there = np.bincount(document, minlength=len(ids))
            some = there > 0
            parts = [np.bincount(document, weights, len(ids))[some] for weights in (counts[word] > 0, np.log10(counts + 1)[word])]
            nulls = lambda kind: pa.nulls(int(some.sum()), kind)
            names = ["id", "n_tokens", "n_known", "logs", "fragment", "tokens", "types", "singles", "bits"]
            yield pa.record_batch([pa.array(ids[some]), pa.array(there[some]), pa.array(parts[0].astype(np.int64)), pa.array(parts[1]),
                                   nulls(pa.int32()), *[nulls(pa.int64())] * 3, nulls(pa.binary())], names)

            pairs, times = np.unique((word[learnt].astype(np.uint64) << np.uint64(32)) | join("following", np.uint32)[learnt], return_counts=True)
            first = (pairs >> np.uint64(32)).astype(np.int64)
            mass = np.bincount(first, times, len(words))
            keys = np.concatenate((words[counts > 0], mix(words[mass > 0] ^ _MASS), pair_keys(words[first], pairs & _LOW)))
            bits = fill_slice(keys, np.concatenate((counts[counts > 0], mass[mass > 0], times)))
            yield pa.record_batch([pa.nulls(1, pa.int64())] * 3 + [pa.nulls(1, pa.float64()), pa.array([group["fragment"][0].as_py()], pa.int32())]
                                  + [pa.array([int(n)], pa.int64()) for n in (counts.sum(), (counts > 0).sum(), (counts == 1).sum())]
                                  + [pa.array([bits.tobytes()], pa.binary())], names)

    return packed.repartition(fragments, "fragment").sortWithinPartitions("fragment").mapInArrow(
        count, "id long, n_tokens long, n_known long, logs double, fragment int, tokens long, types long, singles long, bits binary")


def score_documents(docs: DataFrame, learn: str, id_column: str = "doc_id", text_column: str = "text",
                    filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of all documents.

    ``learn`` is a condition on ``docs``: the model counts the documents that meet it.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language-model")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn"), F.col(text_column).alias("text"))
    length = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(LEAST_FRAGMENTS, length // FRAGMENT_BYTES)
    count_fragments(vocabulary_fragments(texts, fragments), fragments).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")

    total, types = counted.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("tokens", "types"))).first()
    parts = broadcast_parts(counted, fragments, filter_bytes)
    most = FLUSH_TOKENS * min(len(parts), MOST_RUNS_AT_ONCE)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids,), words, following, owner in token_runs(batches, 1, most):
            scores = np.bincount(owner, log_probabilities(held_in_turn(parts), words, following), len(ids))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(scores)], ["id", "score"])

    base = (counted.filter("id IS NOT NULL").groupBy("id")
            .agg(*(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "logs"))))
    return (texts.select("id", "text").mapInArrow(score, "id long, score double").join(base.hint("merge"), "id")
            .select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(total + types + 1)))).alias("base_score"), "score"))
