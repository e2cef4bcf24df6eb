"""Properties of the jobs on the stored tables: conservation, bijections, exactness bounds."""

import os

import pytest
from pyspark.sql import functions as F

from paths import data_root
from shelfwise.operators import sketches
from shelfwise.operators.prepare import first_appearance_index
from shelfwise.plans import ratings, sketches as sketch_jobs
from shelfwise.plans.ratings import RatingInputs


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.01")


def test_dense_index_is_a_bijection_independent_of_partitioning(spark, small):
    rows = RatingInputs(spark, small).filtered_with_load_time
    a = first_appearance_index(rows.repartition(2), "isbn", "item_idx")
    b = first_appearance_index(rows.repartition(13), "isbn", "item_idx")
    n = rows.select("isbn").distinct().count()
    got = sorted(r[0] for r in a.select("item_idx").collect())
    assert got == list(range(n))
    assert a.exceptAll(b).count() == 0


def test_histogram_counts_sum_to_rows(spark, small):
    filtered = RatingInputs(spark, small).filtered
    for job in (ratings.rating_histogram, ratings.item_mean_histogram):
        total = job(spark, small).agg(F.sum("n")).first()[0]
        assert total in (filtered.count(), filtered.select("isbn").distinct().count())


def test_distinct_raters_estimate_within_bounds(spark, small):
    explicit = RatingInputs(spark, small).explicit
    exact = explicit.groupBy("isbn").agg(F.count_distinct("user_id").alias("exact"))
    est = sketch_jobs.approx_distinct_raters(spark, small)
    joined = exact.join(est, "isbn")
    rel = F.abs(F.col("approx_readers") - F.col("exact")) / F.col("exact")
    stats = joined.agg(F.avg((rel <= 0.05).cast("double")).alias("share"), F.max(rel).alias("worst"),
                       F.count_if((F.col("exact") == 1) & (F.col("approx_readers") != 1)).alias("bad_ones")).first()
    assert stats["share"] >= 0.95 and stats["worst"] <= 0.15 and stats["bad_ones"] == 0


def test_rating_quantiles_within_rank_error(spark, small):
    values = sorted(r[0] for r in RatingInputs(spark, small).explicit.select("rating").collect())
    n = len(values)
    for row in sketch_jobs.approx_rating_quantiles(spark, small).collect():
        lo = sum(v < row["value"] for v in values)
        hi = sum(v <= row["value"] for v in values)
        target = row["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, small):
    explicit = RatingInputs(spark, small).explicit
    n = explicit.count()
    exact = {r["isbn"]: r["c"] for r in explicit.groupBy("isbn").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["isbn"]: r["est_count"] for r in sketch_jobs.approx_popular_books(spark, small).collect()}
    assert {k for k, c in exact.items() if c > 0.01 * n} <= set(got)
    for k, est in got.items():
        assert exact[k] > 0.009 * n
        assert exact[k] <= est <= exact[k] + 0.001 * n + 1


def test_heavy_hitters_with_few_counters(spark):
    # many distinct keys and a small summary force pruning in every task
    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(7000)]
    df = spark.createDataFrame(rows, "isbn string").repartition(4)
    got = {r["isbn"]: r["est_count"] for r in sketches.heavy_hitters(df, "isbn", 0.05, tracked=1000).collect()}
    assert set(got) == {"hot"} and 3000 <= got["hot"] <= 3000 + 0.01 * 10000 + 1
