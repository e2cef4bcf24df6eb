"""Similar books, new readers, tuning and held-out lists against direct computations."""

import numpy as np
import pytest

from compare import duckdb_result
from shelfwise.operators import catalog, fold_in, model as mf
from shelfwise.plans import training


def small_model(spark, users, items, g=5.0):
    return mf.FactorModel(spark.createDataFrame(users, "user_id bigint, bias double, factors array<float>"),
                          spark.createDataFrame(items, "isbn string, bias double, factors array<float>"),
                          spark.createDataFrame([("m", g, len(items[0][2]))], "model_name string, global_bias double, n_factors int"))


@pytest.mark.parametrize("part_rows", [3, 65_536])
def test_new_readers_get_the_ridge_solution(spark, part_rows):
    draw = np.random.default_rng(5)
    items = [(f"b{k}", float(draw.normal()), draw.normal(size=3).tolist()) for k in range(30)]
    model = small_model(spark, [(1, 0.5, [0.0, 1.0, 2.0])], items)
    rows = [(k, int(user), f"b{draw.integers(0, 35)}", float(draw.integers(1, 12)))
            for k, user in enumerate([1] * 5 + [2] * 400 + [3] + [4, 4, 5])]
    rows += [(1000 + k, 6, isbn, rating) for k, (_, user, isbn, rating) in enumerate(rows) if user == 2] + [(9999, 7, "unknown", 3.0)]
    found = {r.user_id: r for r in fold_in.fold_in_users(
        spark.createDataFrame(rows, "event_id bigint, user_id bigint, isbn string, rating double"), model, part_rows=part_rows).collect()}
    books = {isbn: (bias, np.array(f, np.float32).astype(float)) for isbn, bias, f in items}
    expected = {}
    for user in {r[1] for r in rows} - {1}:
        used = [(books[isbn], rating) for _, u, isbn, rating in rows if u == user and isbn in books]
        if used:
            x = np.array([[1.0, *f] for (_, f), _ in used])
            y = np.array([rating - 5.0 - bias for (bias, _), rating in used])
            # least squares with one more row per parameter
            expected[user] = len(used), np.linalg.lstsq(np.vstack((x, 0.1 ** 0.5 * np.eye(4))), np.append(y, [0.0] * 4))[0]
    assert found.keys() == expected.keys()
    for user, (n, values) in expected.items():
        assert found[user].n_ratings == n
        assert np.allclose([found[user].bias, *found[user].factors], values, atol=2e-6)
    assert found[2][2:] == found[6][2:]


def test_refreshing_again_changes_nothing(spark):
    columns = "isbn string, title string, author string, year int, publisher string"
    current = spark.createDataFrame([("a", "A", "x", 1990, None), ("a", "A2", "x", 1991, None), ("b", "B", "y", 1, "p"), ("b", "B", "y", 1, "p")], columns)
    delivered = spark.createDataFrame([("a", "old", None, None, None, 1, 9), ("a", "new", None, None, None, 2, 1), ("a", "newer", None, None, None, 2, 3),
                                       ("A", "other", "z", 3, "q", 1, 1)], columns + ", received_at int, line_id int")
    newest = catalog.newest_rows(delivered)
    once = catalog.refresh_catalog(current, newest)
    rows = sorted(map(tuple, once.collect()), key=str)
    assert rows == sorted([("a", "newer", None, None, None), ("A", "other", "z", 3, "q"), ("b", "B", "y", 1, "p"), ("b", "B", "y", 1, "p")], key=str)
    assert sorted(map(tuple, catalog.refresh_catalog(once, newest).collect()), key=str) == rows


def test_held_out_lists(spark, sf001):
    rows = {r.model: r for r in training.held_out_top_ten(spark, sf001, rank=8, epochs=5).collect()}
    want = duckdb_result(training.HELD_OUT_POPULARITY_SQL, sf001).iloc[0]
    assert rows["popularity"].n_readers == rows["mf"].n_readers == want.n_readers > 0
    for name in ("precision", "recall", "hit_rate"):
        assert rows["popularity"][name] == pytest.approx(want[name], abs=1e-9)
    for row in rows.values():
        assert row.hit_rate >= row.recall >= 0 and row.hit_rate >= row.precision >= 0
