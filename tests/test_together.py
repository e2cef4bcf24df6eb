import random
from itertools import combinations

import pytest

from shelfwise.operators.together import association_rules, frequent_sets
from shelfwise.plans import ranking

SCHEMA = "user_id bigint, isbn string"


@pytest.mark.parametrize("least,percent", [(3, 2), (1, 30), (1000, 2)])
def test_rules_equal_direct_counts(spark, least, percent):
    draw = random.Random(least)
    baskets = {user: {b for b in "abcdefgh" if draw.random() < 0.45} | {f"own{user}"} for user in range(60)}
    baskets[99] = set("abcdefgh") | {f"x{k}" for k in range(3000)}  # a reader of nearly everything
    rows = [(user, b) for user, books in baskets.items() for b in books]
    sets, readers = frequent_sets(spark.createDataFrame(rows + rows[:50], SCHEMA), least, percent)
    count = lambda items: sum(set(items) <= books for books in baskets.values())
    frequent = {items: n for size in range(1, 9) for items in combinations("abcdefgh", size)
                if (n := count(items)) >= least and n * 100 >= percent * len(baskets)}
    assert readers == len(baskets)
    assert {tuple(r["items"]): r.n_readers for r in sets.collect()} == frequent
    found = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in association_rules(sets, readers).collect()}
    expected = {}
    for items, n in frequent.items():
        for book in items if len(items) > 1 else ():
            rest = tuple(b for b in items if b != book)
            expected[rest, book] = n, pytest.approx(n / count(rest)), pytest.approx(n / count(rest) / (count([book]) / len(baskets)))
    assert found == expected


def test_no_readers(spark):
    sets, readers = frequent_sets(spark.createDataFrame([], SCHEMA))
    assert readers == 0 and association_rules(sets, readers).count() == 0


def test_job_laws(spark, sf001):
    for rule in ranking.books_rated_together(spark, sf001).collect():
        assert rule.n_readers >= 20 and 0 < rule.confidence <= 1 and rule.consequent not in rule.antecedent
        assert rule.antecedent == sorted(rule.antecedent)
