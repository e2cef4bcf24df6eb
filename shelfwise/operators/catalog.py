"""Merging delivered catalogue rows into the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ("isbn", "title", "author", "year", "publisher")


def newest_rows(delivered: DataFrame, order: tuple = ("received_at", "line_id")) -> DataFrame:
    """The last delivered row of each isbn; a partial aggregate, however often a book is delivered."""
    row = F.max_by(F.struct(*CATALOG_COLUMNS), F.struct(*order)).alias("row")
    return delivered.groupBy(F.col("isbn").alias("_isbn")).agg(row).select("row.*")


def refresh_catalog(current: DataFrame, newest: DataFrame) -> DataFrame:
    """Rows of ``newest`` (one per isbn) in place of all current rows of the same isbn, and new ones added."""
    kept = current.join(newest.select("isbn"), "isbn", "left_anti")
    return kept.select(*CATALOG_COLUMNS).unionByName(newest.select(*CATALOG_COLUMNS))
