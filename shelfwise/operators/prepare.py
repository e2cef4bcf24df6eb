"""Cleaning, filtering and dense encoding of ratings and the catalogue.

These operators turn the loaded tables into the ratings every analysis
reads:

* :func:`clean_ratings` keeps one row per rating event, cleans the ISBN and
  drops rows without reader, book or value;
* :func:`explicit_ratings` keeps ratings above zero (0 means an implicit
  interaction);
* :func:`sparsity_filter` drops ratings of readers and books with too few
  ratings, counting both once on the same input (not an iterated k-core);
* :func:`first_appearance_index` gives dense 0-based ids in order of first
  appearance, computed without funnelling all rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_text, strip_space, year_int

RATING_COLUMNS = ("event_id", "user_id", "isbn", "rating")


def clean_ratings(book_ratings: DataFrame) -> DataFrame:
    """One row per event, isbn cleaned, rows lacking user, isbn or rating dropped.

    Redelivered copies of an event are identical, so any copy may stay.
    Repeated (reader, book) pairs under different events are all kept, as are
    ratings outside 0..10.  Columns: event_id, user_id, isbn, rating (double),
    loaded_at.
    """
    cleaned = book_ratings.select(
        "event_id", "user_id",
        clean_text("isbn").alias("isbn"),
        F.col("rating").cast("double").alias("rating"),
        "loaded_at",
    ).where(F.col("user_id").isNotNull() & F.col("isbn").isNotNull()
            & F.col("rating").isNotNull())
    # Copies of an event are identical rows, so a distinct over the cleaned
    # columns keeps one per event; it is a hash aggregate, and filters on its
    # columns (such as rating > 0) are pushed below its shuffle.
    return cleaned.distinct()


def explicit_ratings(cleaned: DataFrame) -> DataFrame:
    """Ratings above zero; there is no upper bound."""
    return cleaned.where(F.col("rating") > 0)


def sparsity_filter(explicit: DataFrame, min_user_ratings: int = 10,
                    min_item_ratings: int = 10, user_col: str = "user_id",
                    item_col: str = "isbn") -> DataFrame:
    """Keep rows whose reader and book both reach a minimum count, in one pass.

    Both counts are taken on the same input before either filter, so a kept
    reader may end below the threshold.  The counts are partial aggregates
    (map-side combined).  The two lists of kept ids are written first: adaptive
    execution splits the partition of a very active reader or a best-seller only in
    joins of stored tables, not above an aggregate.
    """
    from shelfwise.session import new_work_dir

    def stored(ids: DataFrame) -> DataFrame:
        path = new_work_dir(explicit.sparkSession, "kept_ids")
        ids.write.parquet(path)
        return explicit.sparkSession.read.parquet(path)

    active_users = (explicit.groupBy(user_col).count()
                    .where(F.col("count") >= min_user_ratings).select(user_col))
    active_users = stored(active_users)
    active_items = (explicit.groupBy(item_col).count()
                    .where(F.col("count") >= min_item_ratings).select(item_col))
    active_items = stored(active_items)
    return (explicit
            .join(active_users, user_col, "left_semi")
            .join(active_items, item_col, "left_semi")
            .select(*explicit.columns))


def load_catalog(books: DataFrame) -> DataFrame:
    """Clean the catalogue: strip quotes and white space, coerce the year.

    Rows without isbn or title are dropped; repeated ISBNs (other editions)
    stay.  Columns: isbn, title, author, year (int), publisher.
    """
    cleaned = books.select(
        clean_text("isbn").alias("isbn"),
        clean_text("title").alias("title"),
        clean_text("author").alias("author"),
        year_int(clean_text("year")).alias("year"),
        clean_text("publisher").alias("publisher"),
    )
    return cleaned.where(F.col("isbn").isNotNull() & F.col("title").isNotNull())


def _offsets_by_partition(numbered: DataFrame) -> DataFrame:
    """Cumulative row counts of earlier partitions, one row per partition."""
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window below runs on a table whose size is
    # the partition count, not the data size.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))


def global_ordinal(df: DataFrame, order_cols: list, name: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in a total order without a single-task window.

    Rows are range-partitioned by the order, sorted within partitions and
    numbered locally; each partition's offset is the number of rows in the
    partitions before it.  The numbered table is written once under the
    shared work folder (``spark.checkpoint.dir``), which fixes the local
    numbers and cuts the lineage; the offset table has one row per
    partition, so it is broadcast.  ``order_cols`` must define a total order.
    """
    from shelfwise.session import new_work_dir

    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local_bits = 33
    path = new_work_dir(spark, "ordinal")
    (df.repartitionByRange(n, *order_cols)
     .sortWithinPartitions(*order_cols)
     .withColumn("_mid", F.monotonically_increasing_id())
     .withColumn("_part", F.shiftright(F.col("_mid"), local_bits))
     .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << local_bits) - 1)))
     .write.parquet(path))
    numbered = spark.read.parquet(path)
    offsets = _offsets_by_partition(numbered)
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_part", "_local", "_offset"))


def first_appearance_index(rows: DataFrame, key_col: str, index_col: str,
                           order_cols: tuple = ("loaded_at", "event_id")) -> DataFrame:
    """Dense 0-based index per distinct key, in order of its first row.

    The first row of each key is found with a partial aggregate (a skewed
    key costs nothing extra), then the distinct keys are numbered by
    :func:`global_ordinal`.  The index does not depend on partitioning.
    """
    first = F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_first")
    firsts = rows.groupBy(key_col).agg(first)
    order = [F.col(f"_first.{c}") for c in order_cols]
    ranked = global_ordinal(firsts, order, index_col)
    return ranked.select(key_col, index_col)


def encode_ratings(filtered: DataFrame, user_index: DataFrame,
                   book_index: DataFrame, strict: bool = True) -> DataFrame:
    """Attach user_idx and item_idx; fail if any row lacks either index."""
    encoded = (filtered
               .join(user_index, "user_id", "left")
               .join(book_index, "isbn", "left")
               .select(*filtered.columns, "user_idx", "item_idx"))
    if strict:
        missing = encoded.where(F.col("user_idx").isNull() | F.col("item_idx").isNull()).count()
        if missing:
            raise ValueError(f"{missing} ratings have no dense index")
    return encoded


def decode_ids(df: DataFrame, index: DataFrame, idx_col: str) -> DataFrame:
    """Map dense indexes back to original ids (a join on the index table)."""
    return df.join(index, idx_col, "left")


def missing_index_report(encoded: DataFrame) -> DataFrame:
    """Count rows lacking a user or book index (0 and 0 when encoding is complete)."""
    return encoded.agg(
        F.count_if(F.col("user_idx").isNull()).alias("missing_user_idx"),
        F.count_if(F.col("item_idx").isNull()).alias("missing_item_idx"),
    )


def location_parts(readers: DataFrame) -> DataFrame:
    """user_id, city, region, country: the first three parts of a location in lower case.

    Parts that are missing, empty or 'n/a' are null.
    """
    parts = F.split(F.lower("location"), ",")

    def part(number: int, name: str):
        text = strip_space(F.get(parts, F.lit(number)))
        return F.when(~text.isin("", "n/a"), text).alias(name)

    return readers.select("user_id", part(0, "city"), part(1, "region"), part(2, "country"))
