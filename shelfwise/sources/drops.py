"""Parsing raw CSV drops of ratings and catalogue rows.

Drops arrive as Latin-1 text files separated by ';'.  They are handled as a
table of lines ``(file_name, line_no, raw)`` -- either stored that way or
read from files with :func:`lines_from_text_files` -- and parsed with
built-in expressions only (decode, regular expressions, ``try_cast``), so
parsing runs in generated code on every executor.

Rating drops (``"User-ID";"ISBN";"Book-Rating"``) are split on ';' outside
double quotes; lines with more than three fields are rejected, missing
fields are null, and lines without a valid reader, ISBN or rating are
rejected with a reason.  Catalogue drops are read two ways: the repair path
keeps lines whose naive ';' split gives exactly eight fields (quotes
ignored), and the typed path splits outside quotes and pads short rows.

Positions of lines within a file are computed without a per-file window
(one file may be huge): lines are counted per (file, block of line numbers)
with a partial aggregate, block offsets come from a small per-file window
over those counts, and the final numbering runs per (file, block).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import (clean_text, decimal_double, is_blank, latin1_line,
                                      naive_fields, quote_aware_fields, signed_long, year_int)

RATING_FIELDS = 3
BOOK_FIELDS = 8
BOOK_COLUMNS = ("isbn", "title", "author", "year", "publisher",
                "image_url_s", "image_url_m", "image_url_l")
LINE_BLOCK = 4096


def decoded_lines(file_lines: DataFrame) -> DataFrame:
    """(file_name, line_no, text): Latin-1 text without one trailing CR, blank flag."""
    text = latin1_line("raw")
    return file_lines.select("file_name", "line_no", text.alias("text"),
                             is_blank(text).alias("blank"))


def _field(fields, i: int):
    return clean_text(F.try_element_at(fields, F.lit(i)))


# ---------------------------------------------------------------- ratings

def parse_rating_lines(file_lines: DataFrame) -> DataFrame:
    """Every data line of rating drops with its parsed fields and outcome.

    Columns: file_name, line_no, n_fields, user_id, isbn, rating, reason
    (null when the line is accepted).  Header lines (line 1) and blank lines
    are left out.
    """
    data = decoded_lines(file_lines).where((F.col("line_no") != 1) & ~F.col("blank"))
    fields = quote_aware_fields("text")
    parsed = data.select(
        "file_name", "line_no", F.size(fields).alias("n_fields"),
        signed_long(_field(fields, 1)).alias("user_id"),
        _field(fields, 2).alias("isbn"),
        decimal_double(_field(fields, 3)).alias("rating"))
    reason = (F.when(F.col("n_fields") > RATING_FIELDS, "too_many_fields")
              .when(F.col("user_id").isNull(), "missing_user")
              .when(F.col("isbn").isNull(), "missing_isbn")
              .when(F.col("rating").isNull(), "missing_rating"))
    return parsed.withColumn("reason", reason)


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    """Lines kept by the loader: file_name, line_no, user_id, isbn, rating."""
    return (parsed.where(F.col("reason").isNull())
            .select("file_name", F.col("line_no").cast("int").alias("line_no"),
                    "user_id", "isbn", "rating"))


def rejected_ratings(parsed: DataFrame) -> DataFrame:
    """Lines the loader rejects: file_name, line_no, n_fields, reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("file_name", F.col("line_no").cast("int").alias("line_no"),
                    F.col("n_fields").cast("int").alias("n_fields"), "reason"))


def rating_drop_audit(file_lines: DataFrame) -> DataFrame:
    """Per file, header-only ones too: data, accepted, rejected and blank lines (line 1 excluded)."""
    lines, data = decoded_lines(file_lines), F.col("line_no") != 1
    fields = quote_aware_fields("text")
    ok = ((F.size(fields) <= RATING_FIELDS)
          & signed_long(_field(fields, 1)).isNotNull()
          & _field(fields, 2).isNotNull()
          & decimal_double(_field(fields, 3)).isNotNull())
    return lines.groupBy("file_name").agg(
        F.count_if(data & ~F.col("blank")).alias("data_lines"),
        F.count_if(data & ~F.col("blank") & ok).alias("accepted"),
        F.count_if(data & ~F.col("blank") & ~ok).alias("rejected"),
        F.count_if(data & F.col("blank")).alias("blank_lines"))


# ---------------------------------------------------------------- catalogue

def repair_book_lines(file_lines: DataFrame) -> DataFrame:
    """Non-blank catalogue lines whose naive ';' split has exactly eight fields."""
    lines = decoded_lines(file_lines).where(~F.col("blank"))
    return (lines.where(F.size(naive_fields("text")) == BOOK_FIELDS)
            .select("file_name", F.col("line_no").cast("int").alias("line_no"), "text"))


def positions_in_file(lines: DataFrame, file_col: str = "file_name",
                      order_col: str = "line_no", name: str = "position",
                      block: int = LINE_BLOCK) -> DataFrame:
    """1-based position of each row within its file, in ``order_col`` order.

    Works per (file, block of ``block`` line numbers), so no task holds more
    than one block of a file however large the file is.
    """
    keyed = lines.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    counts = keyed.groupBy(file_col, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(file_col).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(file_col, "_blk", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(file_col, "_blk").orderBy(order_col)
    return (keyed.join(counts, [file_col, "_blk"])
            .withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("int"))
            .drop("_blk", "_off"))


def book_line_rejects(file_lines: DataFrame) -> DataFrame:
    """Rejected catalogue lines: file, position among non-blank lines, naive field count."""
    lines = decoded_lines(file_lines).where(~F.col("blank"))
    # only the field count is moved, not the text
    counted = lines.select("file_name", "line_no", F.size(naive_fields("text")).alias("n_fields"))
    return (positions_in_file(counted).where(F.col("n_fields") != BOOK_FIELDS)
            .select("file_name", "position", "n_fields"))


def book_line_audit(file_lines: DataFrame) -> DataFrame:
    """Per catalogue file, blank ones too: non-blank lines, lines with eight naive fields, the rest."""
    lines, filled = decoded_lines(file_lines), ~F.col("blank")
    valid = F.size(naive_fields("text")) == BOOK_FIELDS
    return lines.groupBy("file_name").agg(
        F.count_if(filled).alias("total"), F.count_if(filled & valid).alias("valid"),
        F.count_if(filled & ~valid).alias("rejected"))


def read_book_lines(file_lines: DataFrame) -> DataFrame:
    """Typed catalogue rows from drops, quote-aware, short rows padded with null."""
    data = decoded_lines(file_lines).where((F.col("line_no") != 1) & ~F.col("blank"))
    fields = quote_aware_fields("text")
    typed = data.where(F.size(fields) <= BOOK_FIELDS).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"),
        *[(year_int(_field(fields, i + 1)) if c == "year" else _field(fields, i + 1)).alias(c)
          for i, c in enumerate(BOOK_COLUMNS)])
    return typed.where(F.col("isbn").isNotNull() & F.col("title").isNotNull())


def write_repaired_book_files(repaired: DataFrame, path: str) -> None:
    """Write kept lines per input file as Latin-1 ';'-separated text, minimal quoting.

    Each line is split into its eight fields and written by the CSV writer,
    which quotes only fields holding a quote (doubling it).  Lines stay in
    order: rows are range-partitioned by (file, line) and sorted, and each
    input file gets its own folder whose part files follow that order.
    """
    cols = [F.element_at(naive_fields("text"), i + 1).alias(f"f{i}") for i in range(BOOK_FIELDS)]
    n = max(1, repaired.sparkSession.sparkContext.defaultParallelism)
    ordered = (repaired.select("file_name", "line_no", *cols)
               .repartitionByRange(n, "file_name", "line_no")
               .sortWithinPartitions("file_name", "line_no").drop("line_no"))
    (ordered.write.mode("overwrite").partitionBy("file_name")
     .option("sep", ";").option("encoding", "ISO-8859-1").option("header", False)
     .option("quote", '"').option("escape", '"').option("quoteAll", False)
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


# ---------------------------------------------------------------- files

def lines_from_text_files(text_df: DataFrame) -> DataFrame:
    """Turn a text-source read into (file_name, line_no, raw) with 1-based line numbers.

    ``text_df`` must come straight from ``spark.read.text`` (or its streaming
    counterpart) with ``lineSep='\\n'``, so the rows of one file block are
    consecutive within a task.  Each line's position in its block follows from
    a monotonically increasing id; block offsets are the line counts of the
    file's earlier blocks (a table with one row per block).
    """
    tagged = text_df.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").cast("binary").alias("raw"))
    blocks = tagged.groupBy("_path", "_start").agg(F.min("_mid").alias("_first"),
                                                     F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_start", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (tagged.join(blocks, ["_path", "_start"])
            .select("file_name",
                    (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("line_no"),
                    "raw"))
