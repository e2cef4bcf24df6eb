"""Document fingerprints that add up: a homomorphic hash of a text's sentences.

Every sentence of every paragraph is hashed to a wide vector of bits, and a
document's fingerprint is the sum of its sentences' vectors, each lane modulo
2^16, with the number of sentences in front.  Equal texts, and texts with the
same sentences in another order, have equal fingerprints; a sentence can be
added or taken away without reading the rest.  Since unrelated vectors are
nearly at right angles, the cosine of two fingerprints estimates the share of
sentences that two documents have in common.

Defined cases: null and empty texts have the fingerprint of no sentence, which
is like itself (1) and unlike all others (0).  Only Spark's own functions are
used, so everything runs inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SENTENCE_END = r"(?<=[.!?])\\s+|\\n+"
SEEDS = (1, 2)
LANES = 64 * len(SEEDS)


def sentence_sums(text: str) -> F.Column:
    """SQL of the fingerprint vector: number of sentences, then the lanes.

    A 64-bit hash gives 64 lanes one bit each.  One addition serves lanes j and
    j + 32, held in the two halves of a 64-bit number.
    """
    lanes = ", ".join(
        f"transform(sequence(0, 31), j -> aggregate(pieces.h{seed}, 0L, (sum, h) -> sum + (shiftrightunsigned(h, j) & 4294967297L)))"
        for seed in SEEDS)
    pieces = f"filter(split({text}, '{SENTENCE_END}'), s -> s != '')"
    hashed = ", ".join(f"'h{seed}', transform(found, s -> xxhash64(s, {seed}))" for seed in SEEDS)
    return F.expr(
        f"transform(array({pieces}), found -> named_struct({hashed}))[0]").alias("pieces"), F.expr(
        f"concat(array(cast(size(pieces.h{SEEDS[0]}) AS long)), flatten(array({lanes})))")


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the vector of column ``text`` as array column ``name``."""
    pieces, sums = sentence_sums(text)
    unpacked = (f"concat(slice({name}, 1, 1), transform(slice({name}, 2, {LANES // 2}), x -> x & 65535L), "
                f"transform(slice({name}, 2, {LANES // 2}), x -> shiftrightunsigned(x, 32) & 65535L))")
    return docs.withColumn("pieces", pieces).withColumn(name, sums).drop("pieces").withColumn(name, F.expr(unpacked))


def to_hex(name: str) -> F.Column:
    """The fingerprint as text: 8 hexadecimal digits for the number of sentences, 4 for each lane."""
    return F.expr(f"lower(concat(lpad(hex({name}[0]), 8, '0'), "
                  f"array_join(transform(slice({name}, 2, {LANES}), x -> lpad(hex(x), 4, '0')), '')))")


def likeness(a: str, b: str) -> F.Column:
    """Estimated share of common sentences, 0 to 1, from two fingerprint vectors.

    A lane that holds c of n bits stands for 2c - n, the sum of n signs.
    """
    signs = lambda v: f"transform(slice({v}, 2, {LANES}), x -> cast(pmod(2 * x - {v}[0] + 32768, 65536) - 32768 AS double))"
    dot = lambda x, y: f"aggregate(zip_with({signs(x)}, {signs(y)}, (p, q) -> p * q), 0D, (s, p) -> s + p)"
    return F.expr(f"CASE WHEN {a} = {b} THEN 1D WHEN {a}[0] = 0 OR {b}[0] = 0 THEN 0D "
                  f"ELSE greatest(0D, least(1D, coalesce(try_divide({dot(a, b)}, sqrt({dot(a, a)} * {dot(b, b)})), 0D))) END")


def with_next_text(docs: DataFrame, buckets: int) -> DataFrame:
    """Deal (id, text) into ranges of ids that each end with the document that follows.

    Documents follow one another in descending id order, the last by the first.
    The first document of each range is lent to the range before it, so
    every text moves once and windows stay inside a range (columns ``range``
    and ``lent``).
    """
    shares = [k / buckets for k in range(1, buckets)] or [0.5]
    bounds = sorted(set(docs.agg(F.percentile_approx("id", shares, 10 * buckets)).first()[0] or []))
    steps = range(math.ceil(math.log2(len(bounds) + 1)), -1, -1)
    edges = f"array({', '.join(f'{b}L' for b in bounds)})" if bounds else "array(0L)"
    # binary search: the number of bounds that are not above the id
    find = (f"aggregate(array({', '.join(str(1 << k) for k in steps)}), 0, (at, step) -> "
            f"if(at + step <= {max(1, len(bounds))} AND get(edges, at + step - 1) <= id, at + step, at))")
    ranged = docs.withColumn("edges", F.expr(edges)).withColumn("range", F.expr(find)).drop("edges")
    firsts = [tuple(row) for row in ranged.select("id", "range").groupBy("range").agg(F.max("id")).orderBy(F.desc("range")).collect()]
    if not firsts:
        return ranged.withColumn("lent", F.lit(False))
    first = {r: i for r, i in firsts}
    lends = {r: before for (r, _), (before, _) in zip(firsts, firsts[-1:] + firsts[:-1])}
    size = max(first) + 1
    listed = lambda known: f"array({', '.join('CAST(NULL AS long)' if known.get(r) is None else f'{known[r]}L' for r in range(size))})"
    return (ranged.withColumn("first", F.expr(listed(first))).withColumn("to", F.expr(listed(lends)))
            .withColumn("place", F.expr(
                "explode(if(id <=> get(first, range), array(named_struct('range', range, 'lent', false), "
                "named_struct('range', cast(get(to, range) AS int), 'lent', true)), array(named_struct('range', range, 'lent', false))))"))
            .select("id", "text", "place.range", "place.lent"))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and its edited text, whose last third comes from the next document.

    Returns (id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next).
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    order = Window.partitionBy("range").orderBy("lent", F.desc("id"), "text")
    cut = "cast(length(text) div 3 AS int)"
    edited = (with_next_text(texts, buckets)
              .withColumn("following", F.lead("text").over(order))
              .withColumn("edited", F.expr(f"concat(left(text, length(text) - {cut}), left(following, {cut}))"))
              .drop("following"))
    vectors = with_fingerprint(with_fingerprint(edited, "text", "own"), "edited", "changed")
    return (vectors.select("id", "range", "lent", "own", "changed", F.length("text").cast("long").alias("n_chars"),
                           F.sha2("edited", 256).alias("edited_sha256"), "text")
            .withColumn("next", F.lead("own").over(order)).filter("NOT lent")
            .select(F.col("id").alias(id_column), "n_chars", "edited_sha256", to_hex("own").alias("fingerprint"),
                    to_hex("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
                    likeness("own", "next").alias("near_next")))
