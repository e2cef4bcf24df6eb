"""Physical plans: no row-at-a-time Python, no single-task windows, pushdown reaches the scan."""

import os

import pytest

from paths import data_root
from shelfwise.plans import ranking, ratings


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(data_root(), "sf0.001")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_holdout_windows_are_partitioned(spark, tiny):
    df = ranking.user_holdout_split(spark, tiny)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in text


def test_filters_and_columns_reach_the_scan(spark, tiny):
    df = ratings.explicit_ratings(spark, tiny)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(rating), GreaterThan(rating,0)" in text
    assert "rated_at" not in text and "source" not in text


def test_holdout_numbering_is_partitioned_by_reader_and_bucket(spark, tiny):
    text = plan_text(ranking.user_holdout_split(spark, tiny))
    windows = [line for line in text.split("\n") if "Window [row_number()" in line]
    assert windows and all("_b#" in line.split("windowspecdefinition(")[1].split(",")[1] for line in windows)
