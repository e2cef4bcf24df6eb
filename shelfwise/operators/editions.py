"""Editions of one book that the catalogue lists under different ISBNs.

Two rows are linked when they agree in the author's last word and first initial and
in the title's digits, and their titles differ by at most one edit per full ten
characters.  Titles are not compared pair by pair: if the longer of two is cut into one
part more than there may be edits, at least one part is in the other title
unchanged, and shifted by no more than the edits beside it.  Only titles that share
such a part are measured.  Equal titles count as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir

BLOCK = ["last_name", "initial", "digits"]
LETTERS_A_EDIT = 10


def edition_keys(catalog: DataFrame) -> DataFrame:
    """(isbn, last_name, initial, digits, title): what editions of one book have in common.

    Words are runs of letters and digits in lower case; a title ends at its first
    '('.  Rows without words in title or author are left out.
    """
    words = lambda text: F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"))
    title = F.replace(F.substring_index("title", "(", 1), F.lit("&amp;"), F.lit("&"))
    return (catalog.select("isbn", words(title).alias("title"), words(F.col("author")).alias("author"))
            .where((F.size("title") > 0) & (F.size("author") > 0))
            .select("isbn", F.element_at("author", -1).alias("last_name"), F.substring(F.col("author")[0], 1, 1).alias("initial"),
                    F.array_join("title", " ").alias("title"))
            .withColumn("digits", F.regexp_replace("title", r"\P{N}", "")))


def in_parts(rows: DataFrame) -> DataFrame:
    """One row per part of a title of ``size`` letters: the edits allowed, and where part ``i`` starts and how wide it is."""
    return (rows.withColumn("edits", F.expr(f"cast(size div {LETTERS_A_EDIT} AS int)"))
            .withColumn("i", F.explode(F.expr("sequence(0, edits)")))
            .withColumn("start", F.expr("cast(i * size div (edits + 1) AS int)"))
            .withColumn("width", F.expr("cast((i + 1) * size div (edits + 1) AS int) - start")))


def similar_titles(titles: DataFrame) -> DataFrame:
    """(isbn, other) for titles of one block within the allowed edits; one row per title comes in."""
    # parts and titles travel as hashes: a very long title has many parts
    named = titles.withColumn("name", F.xxhash64(*BLOCK, "title"))
    sized = named.withColumn("length", F.length("title"))
    long = sized.where(F.col("length") >= LETTERS_A_EDIT)
    key = lambda at: F.xxhash64(*BLOCK, "size", "i", F.substring("title", F.expr(at), F.col("width"))).alias("key")
    parts = in_parts(long.withColumn("size", F.col("length"))).select(key("start + 1"), F.col("name").alias("other"))
    # every title looks for those as long as itself or longer, in the lengths that its block has
    lengths = long.select(*BLOCK, F.col("length").alias("size")).distinct()
    looking = sized.join(lengths, BLOCK).where(f"size >= length AND size - length <= size div {LETTERS_A_EDIT}")
    shifts = in_parts(looking).withColumn("low", F.expr("greatest(0, start - i, start - (size - length) - (edits - i))")).withColumn(
        "high", F.expr("least(length - width, start + i, start - (size - length) + (edits - i))")).where("low <= high")
    probes = shifts.withColumn("at", F.explode(F.expr("sequence(low, high)"))).select(key("at + 1"), "name").distinct()
    pairs = probes.join(parts, "key").where("name != other").select(
        F.least("name", "other").alias("name"), F.greatest("name", "other").alias("other")).distinct()
    others = named.select(F.col("name").alias("other"), F.col("title").alias("other_title"), F.col("isbn").alias("other_isbn"))
    most = F.expr(f"cast(greatest(length(title), length(other_title)) div {LETTERS_A_EDIT} AS int)")
    return (pairs.join(named, "name").join(others, "other").withColumn("edits", most)
            .where("levenshtein(title, other_title) <= edits").select("isbn", F.col("other_isbn").alias("other")))


def smallest_linked(links: DataFrame) -> DataFrame:
    """(id, smallest) of every id in the links (a, b): the smallest id it can reach.

    In each round all neighbours of an id move to the smallest of them, until every
    group is a star around its smallest id.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "linked")

    def moved(now: DataFrame, upward: bool) -> DataFrame:
        seen = now.union(now.select("b", "a")) if upward else now
        lowest = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        pairs = seen.join(lowest, "a")
        found = pairs.where("b > a").select("b", "low") if upward else pairs.select("b", "low").union(lowest)
        return found.toDF("a", "b").where("a != b").distinct()

    now, before, number = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), None, 0
    while True:
        now.write.parquet(f"{folder}/{number}")
        now = spark.read.parquet(f"{folder}/{number}")
        state = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return now.toDF("id", "smallest").union(now.select("b", "b").distinct())
        before, number, now = state, number + 1, moved(moved(now, True), False)


def linked_editions(catalog: DataFrame) -> DataFrame:
    """(isbn, work_isbn, n_editions) of every isbn that shares its work with another; links chain."""
    spark, folder = catalog.sparkSession, new_work_dir(catalog.sparkSession, "editions")
    edition_keys(catalog).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    keys.groupBy(*BLOCK, "title").agg(F.min("isbn").alias("isbn")).write.parquet(f"{folder}/titles")
    titles = spark.read.parquet(f"{folder}/titles")
    same = keys.join(titles.withColumnRenamed("isbn", "other"), [*BLOCK, "title"]).select("isbn", "other")
    works = smallest_linked(same.union(similar_titles(titles)).toDF("a", "b"))
    sizes = works.groupBy("smallest").agg(F.count("*").alias("n_editions"))
    return works.join(sizes, "smallest").select(F.col("id").alias("isbn"), F.col("smallest").alias("work_isbn"), "n_editions")
