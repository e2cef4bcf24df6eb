"""Current ratings and reasons, on small made-up rows."""

import datetime as dt

from shelfwise.functions.text import book_number
from shelfwise.operators.current import current_ratings
from shelfwise.operators.reasons import recommendation_reasons


def test_book_numbers(spark):
    typed = {" 978-0-306-40615-7": "0306406152", "0306406152": "0306406152", "978-0-306-40615-8": "9780306406158",
             "978-0-8044-2957-3": "080442957X", '"080442957x"': "080442957X", "9791034567890": "9791034567890",
             "\tn\u00e9 1": "N\u00e91", " - ": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in typed], "typed string").select("typed", book_number("typed").alias("isbn")).collect()
    assert {row.typed: row.isbn for row in rows} == typed


def test_late_delivery_of_an_older_rating_changes_nothing(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    schema = "user_id long, isbn string, rating double, rated_at timestamp"
    rows = [(1, "0306406152", 5.0, day(3)), (1, "978-0306406157", 9.0, day(2)), (1, "b", 0.0, day(9)), (None, "b", 4.0, day(1)), (2, "b", 4.0, None)]
    found = {(row.user_id, row.isbn): (row.rating, row.rated_at, row.n_ratings) for row in current_ratings(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(1, "0306406152"): (5.0, day(3), 2), (2, "B"): (4.0, None, 1)}
    assert current_ratings(spark.createDataFrame([], schema)).count() == 0


def test_reasons(spark):
    items = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [3.0, 0.0]), ("d", [0.0, 0.0]), ("e", [-1.0, 0.0])], "isbn string, factors array<float>")
    lists = spark.createDataFrame([(1, 1, "a"), (1, 2, "d"), (1, 3, "e"), (1, 4, "unknown"), (2, 1, "a"), (3, 1, "c")], "user_id long, rank int, isbn string")
    liked = spark.createDataFrame([(1, "c"), (1, "b"), (1, "b"), (1, "d"), (3, "c")], "user_id long, isbn string")
    found = {(row.user_id, row["rank"]): (row.reason_isbn, row.similarity) for row in recommendation_reasons(lists, liked, items).collect()}
    none = (None, None)
    assert found == {(1, 1): ("b", 1.0), (1, 2): none, (1, 3): none, (1, 4): none, (2, 1): none, (3, 1): none}
