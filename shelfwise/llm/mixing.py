"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents, in a fixed random order, form one stream of words that
is cut into blocks of equal length.  The mix is a sequence of slots, and slot
*k* takes the *k*-th van der Corput point: mapped through the cumulative
numbers of slots per source, these points spread every source evenly over the
mix.  A source's slots are ranked and take its blocks in order, starting over
when all have been used.

Defined cases: null texts and texts of separators have size 0 and are never
taken; null is a source of its own, after all others; repeated rows count as
rows; an empty table gives an empty result; further columns are ignored.  The
result depends only on the rows, not on their partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 256
SHUFFLE_BUCKETS = 4096
SLOT_CHUNK = 4096


def word_count(text: F.Column) -> F.Column:
    """Runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """One row per source: its words, its target and the slots that reach it.

    Targets are in proportion to the weights, dealt to the sources in code
    point order, and stop at ``most`` times the source; what is left over is
    shared again.  That is filling a vessel up to one level per unit of weight:
    the level is the highest that any number of full sources would give.
    """
    everything, by_source = Window.partitionBy(), Window.orderBy(F.asc_nulls_last("source"))
    by_room = Window.orderBy("room", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(by_room), F.lit(0))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_source))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - before("most"))
                    / (F.sum("weight").over(everything) - before("weight")))
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target"))


def block_plan(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks per source and slots that take them, with each source's first slot position."""
    slots = F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    return (targets.filter("source_size > 0")
            .withColumn("blocks", F.ceil(F.col("source_size") / F.lit(block_words)))
            .withColumn("slots", slots)
            .withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0)))
            .withColumn("bits", F.length(F.bin(F.sum("slots").over(Window.partitionBy())))))


def slot_schedule(plan: DataFrame) -> DataFrame:
    """(source_no, slot, rank, block) of every slot of the mix.

    Reversing the binary digits of a position gives the slot whose van der
    Corput point falls there, and the other way round.  Ranks are counted in
    spans of slots and then over the spans, so no source is ranked in one task.
    """
    position = F.lpad(F.bin(F.col("first") + F.col("at")), F.col("bits"), "0")
    slots = (plan.filter("slots > 0")
             .select("source_no", "first", "slots", "blocks", "bits",
                     F.explode(F.expr(f"sequence(0L, slots - 1, {SLOT_CHUNK}L)")).alias("chunk"))
             .repartition("source_no", "chunk")
             .select("*", F.explode(F.expr(f"sequence(chunk, least(chunk + {SLOT_CHUNK}L, slots) - 1)")).alias("at"))
             .withColumn("slot", F.conv(F.reverse(position), 2, 10).cast("long"))
             .withColumn("span", F.expr("shiftright(slot, cast(bits div 2 AS int))")))
    spans = slots.groupBy("source_no", "span").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source_no").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("source_no", "span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("source_no", "span").orderBy("slot")) - 1
    return (slots.withColumn("in_span", rank).join(spans.hint("merge"), ["source_no", "span"])
            .withColumn("rank", F.col("before") + F.col("in_span"))
            .select("source_no", "slot", "rank", (F.col("rank") % F.col("blocks")).alias("block")))


def shuffled_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``: the words before a document in its source's shuffled stream."""
    hashed = sizes.withColumn("order", F.xxhash64("id", F.lit(seed))).withColumn("bucket", F.expr(f"pmod(order, {SHUFFLE_BUCKETS})"))
    in_bucket = Window.partitionBy("source_no", "bucket").orderBy("order", "id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = hashed.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
    buckets = buckets.select("source_no", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (hashed.withColumn("in_bucket", F.coalesce(F.sum("size").over(in_bucket), F.lit(0)))
            .join(buckets, ["source_no", "bucket"])
            .withColumn("offset", F.col("before") + F.col("in_bucket")).drop("order", "bucket", "before", "in_bucket"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS,
                block_words: int = BLOCK_WORDS, seed: int = 0, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """(id, size, source_size, target, taken): the words that the mix takes of each document."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "mix-sizes")
    # rows may repeat an id, so each is known by its number, which is fixed once it is stored
    docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                word_count(F.col(text_column)).alias("size")).write.parquet(folder)
    sizes = spark.read.parquet(folder)

    targets = source_targets(sizes, weights, share, most)
    plan = block_plan(targets, block_words)
    uses = slot_schedule(plan).groupBy("source_no", "block").agg(F.count("*").alias("uses"))

    known = targets.withColumnRenamed("source", "of")
    placed = shuffled_offsets(sizes.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("source", "of"), seed)
    # the blocks that hold a document's words; block b begins at b * source_size div blocks
    blocks = placed.filter("size > 0").withColumn("blocks", F.ceil(F.col("source_size") / F.lit(block_words)))
    parts = (blocks.withColumn("block", F.explode(F.expr(
                 "sequence(((offset + 1) * blocks - 1) div source_size, ((offset + size) * blocks - 1) div source_size)")))
             .withColumn("words", F.expr(
                 "least(offset + size, (block + 1) * source_size div blocks) - greatest(offset, block * source_size div blocks)")))
    # runs of blocks compress so well that their table can look small enough to broadcast
    taken = (parts.join(uses.hint("merge"), ["source_no", "block"])
             .select("row", "id", "size", "source_size", "target", (F.col("words") * F.col("uses")).alias("taken")))
    untouched = placed.select("row", "id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    return (taken.unionByName(untouched).groupBy("row", "id", "size", "source_size", "target")
            .agg(F.sum("taken").alias("taken"), F.count("*").alias("n"))
            .select(F.col("id").alias(id_column), "size", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """The documents of the mix, whole and repeated as often as it takes them.

    A document of which a part is taken comes once more with that part as its
    probability, drawn from its id, so that every source keeps its share.
    """
    mixed = mix_sources(docs, id_column=id_column, text_column=text_column, **settings).filter("taken > 0")
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit("part")), F.lit(1 << 20)) / F.lit(1 << 20)
    times = mixed.select(F.col(id_column).alias("mixed_id"), F.floor(F.col("taken") / F.col("size") + draw).cast("int").alias("mixed_times"))
    return (docs.join(times.filter("mixed_times > 0").hint("merge"), F.col(id_column) == F.col("mixed_id"))
            .withColumn("mixed_times", F.explode(F.sequence(F.lit(1), "mixed_times"))).select(*docs.columns))
