"""Profiles of rating and catalogue tables.

Every profile is one aggregate (partial, map-side combined) followed by at
most a reshaping of a handful of result rows, so each scales with a single
pass over its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feedback_counts(cleaned: DataFrame) -> DataFrame:
    """All ratings, implicit (rating 0) and explicit (rating above 0)."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("rating") == 0).alias("implicit"),
        F.count_if(F.col("rating") > 0).alias("explicit"),
    )


def rating_distribution(book_ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value over distinct events, nulls left out."""
    events = book_ratings.select("event_id", "rating").where(F.col("rating").isNotNull()).distinct()
    return (events
            .groupBy(F.col("rating").cast("int").alias("rating"))
            .agg(F.count(F.lit(1)).alias("n")))


ACTIVITY_BUCKETS = (("1", 1, 1), ("2-5", 2, 5), ("6-10", 6, 10), (">10", 11, None))


def activity_buckets(explicit: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Readers per activity bucket (1, 2-5, 6-10, >10 ratings); empty buckets stay."""
    per_user = explicit.groupBy(user_col).agg(F.count(F.lit(1)).alias("c"))
    counts = []
    for name, lo, hi in ACTIVITY_BUCKETS:
        cond = F.col("c") >= lo if hi is None else F.col("c").between(lo, hi)
        counts.append(F.count_if(cond).alias(f"b{len(counts)}"))
    one_row = per_user.agg(*counts)
    stack = ", ".join(f"'{name}', b{i}" for i, (name, _, _) in enumerate(ACTIVITY_BUCKETS))
    return one_row.selectExpr(f"stack({len(ACTIVITY_BUCKETS)}, {stack}) AS (bucket, n_users)")


def rating_matrix_stats(ratings: DataFrame, stage: str, user_col: str = "user_id",
                        item_col: str = "isbn") -> DataFrame:
    """Distinct readers and books, rows, and sparsity 1 - rows / (users * books)."""
    stats = ratings.agg(
        F.count_distinct(user_col).alias("n_users"),
        F.count_distinct(item_col).alias("n_items"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    cells = F.col("n_users").cast("double") * F.col("n_items").cast("double")
    return stats.select(
        F.lit(stage).alias("stage"), "n_users", "n_items", "n_rows",
        F.when(F.col("n_users") > 0, F.lit(1.0) - F.col("n_rows").cast("double") / cells)
        .alias("sparsity"),
    )


def matrix_stats(explicit: DataFrame, filtered: DataFrame) -> DataFrame:
    """Matrix statistics before ('explicit') and after ('filtered') the sparsity filter."""
    return rating_matrix_stats(explicit, "explicit").unionByName(
        rating_matrix_stats(filtered, "filtered"))


def table_profile(tables: dict) -> DataFrame:
    """Per column: Spark type name, table row count, non-null and null counts.

    One aggregate per table counts rows and every column's non-nulls; the
    single result row is unpivoted into one row per column.
    """
    parts = []
    for table_name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)])
        types = {c: df.schema[c].dataType.simpleString().lower() for c in cols}
        stack = ", ".join(f"'{c}', '{types[c]}', _nn{i}" for i, c in enumerate(cols))
        rows = agg.selectExpr("_rows", f"stack({len(cols)}, {stack}) AS (column_name, data_type, non_null)")
        parts.append(rows.select(
            F.lit(table_name).alias("table_name"), "column_name", "data_type",
            F.col("_rows").alias("n_rows"), F.col("non_null").cast("bigint").alias("non_null"),
            (F.col("_rows") - F.col("non_null")).alias("nulls")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_rows(cleaned: DataFrame, n: int = 5,
                 order_cols: tuple = ("loaded_at", "event_id")) -> DataFrame:
    """The first ``n`` rows in load order (a bounded top-k, no full sort)."""
    return cleaned.orderBy(*order_cols).limit(n)


def describe_column(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of one column.

    Quartiles interpolate linearly between order statistics (1, 2, 3, 10 gives
    1.75, 2.5, 4.75).  The exact percentile aggregate keeps a count per
    distinct value, which is small for ratings and ages.
    """
    c = F.col(col).cast("double")
    q = F.percentile(c, [0.25, 0.5, 0.75])
    return df.agg(
        F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"), q.alias("_q"), F.max(c).alias("max"),
    ).select("count", "mean", "std", "min",
             F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
             F.col("_q")[2].alias("q75"), "max")


def user_counts(explicit: DataFrame) -> DataFrame:
    """Explicit ratings per reader (repeated pairs count each time)."""
    return explicit.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def item_stats(filtered: DataFrame) -> DataFrame:
    """Rating count and mean rating per book."""
    return filtered.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"))


def user_summary(filtered: DataFrame) -> DataFrame:
    """Per reader: number of ratings, mean, lowest and highest rating."""
    return filtered.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rated"), F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def equal_width_histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over the observed range, empty bins included.

    Edges are ``lo + i * ((hi - lo) / bins)``; bin i holds e_i <= v < e_(i+1)
    and the last bin also holds ``hi``.  A constant column spans lo - 0.5 to
    hi + 0.5.  The input is read once: it is reduced by a partial aggregate
    to one row per distinct value with its count, written under the shared
    work folder, and the range and the bins are computed from that table.
    """
    from shelfwise.session import new_work_dir

    spark = values.sparkSession
    v = F.col(col).cast("double")
    path = new_work_dir(spark, "histogram_values")
    (values.where(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
     .write.parquet(path))
    distinct = spark.read.parquet(path)
    lo, hi = distinct.agg(F.min("_v"), F.max("_v")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = (lo - 0.5, hi + 0.5) if lo == hi else (float(lo), float(hi))
    width = (F.lit(hi) - F.lit(lo)) / F.lit(float(bins))

    def edge(i):
        return F.lit(lo) + i.cast("double") * width

    b0 = F.least(F.greatest(F.floor((F.col("_v") - F.lit(lo)) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    binned = distinct.withColumn("_b0", b0)
    b = (F.when(F.col("_v") < edge(F.col("_b0")), F.col("_b0") - 1)
         .when((F.col("_b0") < bins - 1) & (F.col("_v") >= edge(F.col("_b0") + 1)), F.col("_b0") + 1)
         .otherwise(F.col("_b0")))
    counts = binned.groupBy(b.alias("bin")).agg(F.sum("_c").alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def duplicate_ratings_report(book_ratings: DataFrame) -> DataFrame:
    """Redelivered copies, and (reader, book) pairs rated under several events."""
    totals = book_ratings.agg(F.count(F.lit(1)).alias("n_rows"),
                              F.count_distinct("event_id").alias("n_events"))
    events = (book_ratings.select("event_id", "user_id", "isbn")
              .where(F.col("user_id").isNotNull() & F.col("isbn").isNotNull()).distinct())
    pairs = (events.groupBy("user_id", "isbn").agg(F.count(F.lit(1)).alias("c"))
             .agg(F.count_if(F.col("c") >= 2).alias("repeated_pairs")))
    return totals.crossJoin(pairs).select(
        "n_rows", "n_events", (F.col("n_rows") - F.col("n_events")).alias("copies"), "repeated_pairs")
