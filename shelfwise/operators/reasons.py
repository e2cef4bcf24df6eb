"""Why a book is recommended: the book that the reader liked and that is most like it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recommendation_reasons(recommended: DataFrame, liked: DataFrame, items: DataFrame) -> DataFrame:
    """(user_id, rank, isbn, reason_isbn, similarity) of every row of ``recommended``.

    ``liked`` holds (user_id, isbn).  Books are as similar as the cosine between their
    factors in ``items``, to six decimals.  Books without factors, or with only zeros,
    are like no other.  Without a similarity above 0 there is no reason, and the last
    two columns are null.  A reader's books meet their few recommendations row by row,
    so memory doesn't grow with how many books a reader likes.
    """
    factors = F.col("factors").cast("array<double>")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    known = items.where(F.exists("factors", lambda x: x != 0)).select("isbn", factors.alias("f"), F.sqrt(dot(factors, factors)).alias("length"))
    books = liked.select("user_id", "isbn").distinct().join(known, "isbn").select(
        "user_id", F.col("isbn").alias("reason_isbn"), F.col("f").alias("g"), F.col("length").alias("other_length"))
    cosine = F.round(dot("f", "g") / (F.col("length") * F.col("other_length")), 6)
    # the smallest of these is the highest similarity, then the first isbn; the aggregate leaves out nulls
    reason = F.when((F.col("cosine") > 0) & (F.col("reason_isbn") != F.col("isbn")), F.struct((-F.col("cosine")).alias("less"), "reason_isbn"))
    return (recommended.select("user_id", "rank", "isbn").join(known, "isbn", "left").join(books, "user_id", "left")
            .withColumn("cosine", cosine)
            .groupBy("user_id", "rank", "isbn").agg(F.min(reason).alias("reason"))
            .select("user_id", "rank", "isbn", "reason.reason_isbn", (-F.col("reason.less")).alias("similarity")))
