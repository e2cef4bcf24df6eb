"""Bounded-memory approximate aggregates over ratings.

* distinct readers per book: HyperLogLog sketches (``hll_sketch_agg``), which stay
  small for books with few readers;
* rating quantiles: Greenwald-Khanna style ``percentile_approx``;
* heavy hitters (books rated by more than a share of all ratings):
  ``approx_top_k``, a frequent-items sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, value: str, rsd: float = 0.02,
                            name: str = "approx_count") -> DataFrame:
    """HyperLogLog estimate of distinct ``value`` per ``key`` (relative error ~rsd).

    A sketch lists its values until they take more room than its registers, so memory
    follows the rows, not the number of keys times the size of a full sketch.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return df.groupBy(key).agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, registers)), F.lit(0)).alias(name))


def approx_quantiles(df: DataFrame, col: str, probs: tuple = (0.1, 0.25, 0.5, 0.75, 0.9),
                     accuracy: int = 10000) -> DataFrame:
    """Values of ``col`` whose rank is within n / accuracy of p * n, one row per p."""
    q = df.agg(F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"), "value")


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, tracked: int = 16_000) -> DataFrame:
    """Keys occurring in more than ``share`` of the rows, with an upper-bound count.

    One aggregate keeps at most ``tracked`` counters.  ``est_count`` is never
    below the true count and exceeds it by well under a thousandth of the rows.
    """
    most = int(1.2 / share) + 1  # no more keys than this can come near the share
    found = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k({key}, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.explode("top").alias("top"))
            .where(F.col("top.count") > F.lit(share) * F.col("n"))
            .select(F.col("top.item").alias(key), F.col("top.count").alias("est_count")))
