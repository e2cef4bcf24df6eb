"""Whole rating files, whatever their separator; a large file is read by several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_text, decimal_double, quote_aware_fields, signed_long, strip_space

FIELDS = 3


def read_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, user_id, isbn, rating of every sound line of the Latin-1 files in ``folder``.

    A file's first line that isn't blank is its header.  It shows the separator: a
    comma or else a semicolon outside quotes.  A header with neither belongs to a
    file whose lines are quoted as one column, and these are split at every
    semicolon.  Lines with more than three fields are dropped, even if the further
    ones are empty, and so are rows without a reader, a book or a number as rating.
    """
    # lines end at CR, LF or both; where a line stands: its part of the file, then its number in reading order
    place = F.struct(F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("row"))
    lines = (spark.read.text(folder)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"), place.alias("place"),
                     F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"))
             .where(strip_space("line") != ""))
    first = F.regexp_replace(F.min_by("line", "place"), '"[^"]*("|$)', "")
    separator = F.when(F.contains(first, F.lit(",")), ",").when(F.contains(first, F.lit(";")), ";")
    # one short row per file, of which Spark's driver lists all anyway
    headers = F.broadcast(lines.groupBy("path").agg(F.min("place").alias("header"), separator.alias("separator")))
    lines = lines.join(headers, "path").where("place != header")
    fields = (F.when(F.col("separator") == ",", quote_aware_fields("line", ","))
              .when(F.col("separator") == ";", quote_aware_fields("line", ";"))
              .otherwise(F.split("line", ";", -1)))
    field = lambda number: clean_text(F.get("fields", F.lit(number)))
    return (lines.select("file_name", fields.alias("fields")).where(F.size("fields") <= FIELDS)
            .select("file_name", signed_long(field(0)).alias("user_id"), field(1).alias("isbn"), decimal_double(field(2)).alias("rating"))
            .dropna())
