"""Jobs that answer rating questions approximately in bounded memory.

Their results are estimates with stated error bounds, so they have no
reference SQL; tests compare them with exact answers within those bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import sketches
from shelfwise.plans.ratings import RatingInputs


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct readers per book among explicit ratings (HyperLogLog)."""
    explicit = RatingInputs(spark, data_dir).explicit
    return sketches.approx_distinct_per_key(explicit, "isbn", "user_id", 0.02, "approx_readers")


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of explicit rating values."""
    return sketches.approx_quantiles(RatingInputs(spark, data_dir).explicit, "rating")


def approx_popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books with more than 1% of explicit ratings, from a frequent-items sketch."""
    return sketches.heavy_hitters(RatingInputs(spark, data_dir).explicit, "isbn", 0.01)
