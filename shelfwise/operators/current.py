"""One current rating per reader and book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import book_number


def current_ratings(ratings: DataFrame, order: tuple = ("rated_at",)) -> DataFrame:
    """(user_id, isbn, rating, rated_at, n_ratings): each reader's last rating of each book, by ``order``.

    Differently typed ISBNs of one book count as one; rows without a reader, a book
    or a rating above 0 don't count.  Both results are partial aggregates, so neither
    a best-seller nor a very active reader gathers in one task.
    """
    known = (ratings.withColumn("isbn", book_number("isbn"))
             .where(F.col("user_id").isNotNull() & F.col("isbn").isNotNull() & (F.col("rating") > 0)))
    last = F.max_by(F.struct("rating", "rated_at"), F.struct(*order)).alias("last")
    return (known.groupBy("user_id", "isbn").agg(last, F.count(F.lit(1)).alias("n_ratings"))
            .select("user_id", "isbn", "last.rating", "last.rated_at", "n_ratings"))
