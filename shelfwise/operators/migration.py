"""How readers move between segments from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import segment
from shelfwise.session import new_work_dir


def yearly_segments(book_ratings: DataFrame, centroids: DataFrame) -> DataFrame:
    """(user_id, year, cluster) of every reader in each year in which they were active.

    Features come from that year's ratings alone and are standardized over all years
    together, so a reader changes segment only by rating differently.
    """
    # the operators on readers take a reader's year as a reader of its own
    dated = book_ratings.where("user_id IS NOT NULL AND rated_at IS NOT NULL").withColumn(
        "user_id", F.struct("user_id", F.year("rated_at").alias("year")))
    active = segment.active_user_features(segment.user_features(dated))
    labelled = segment.assign_clusters(segment.standardize_features(active), centroids)
    return labelled.select("user_id.user_id", "user_id.year", "cluster")


def segment_migration(segments: DataFrame) -> DataFrame:
    """(year, from_cluster, to_cluster, n_readers) from yearly segments; null for readers who stopped.

    The last year, and any whose next year has no active reader, give no rows.
    """
    folder = new_work_dir(segments.sparkSession, "yearly-segments")
    segments.write.parquet(folder)
    now = segments.sparkSession.read.parquet(folder)
    later = now.select("user_id", (F.col("year") - 1).alias("year"), F.col("cluster").alias("to_cluster"))
    years = F.broadcast(later.select("year").distinct())  # one row a year
    return (now.join(years, "year", "left_semi").join(later, ["user_id", "year"], "left")
            .groupBy("year", F.col("cluster").alias("from_cluster"), "to_cluster").agg(F.count("*").alias("n_readers")))
