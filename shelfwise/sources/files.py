"""Delimited-file sinks and sources for result tables.

Result lists (popular books, recommendations, metrics) are small and bounded,
so they are written as one comma-separated file with a header; large tables
are written as Parquet.  Reading a written CSV back uses an explicit schema,
never inference, so ISBNs keep leading zeros and a trailing 'X'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.functions.text import quote_aware_fields


def write_csv(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8",
              single_file: bool = True, header: bool = True) -> None:
    """Write ``df`` as delimited text with minimal quoting.

    ``single_file`` folds the output into one partition; use it only for
    results of bounded size.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
     .option("header", header).option("sep", sep).option("encoding", encoding)
     .option("quote", '"').option("escape", '"').option("nullValue", "")
     .csv(path))


def write_result(df: DataFrame, path: str) -> DataFrame:
    """Write a short result list as a table and, from it, as one CSV file; returns the table."""
    df.write.parquet(f"{path}/table")
    table = df.sparkSession.read.parquet(f"{path}/table")
    write_csv(table, f"{path}/csv")
    return table


def read_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
             encoding: str = "UTF-8", header: bool = True) -> DataFrame:
    """Read delimited text written by :func:`write_csv` with a fixed schema."""
    return (spark.read.schema(schema)
            .option("header", header).option("sep", sep).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
            .csv(path))


# Column names of the two delimited drop formats, in file order.
BOOK_FILE_COLUMNS = ("ISBN", "Book-Title", "Book-Author", "Year-Of-Publication", "Publisher",
                     "Image-URL-S", "Image-URL-M", "Image-URL-L")
RATING_FILE_COLUMNS = ("User-ID", "ISBN", "Book-Rating")
_OVERFLOW = "_line"


def header_line(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> str:
    """The first line of a delimited file (a scalar read from the first partition)."""
    from pyspark.sql import functions as F

    row = (spark.read.option("lineSep", "\n").text(path).limit(1)
           .select(F.decode(F.col("value").cast("binary"), encoding).alias("h")).first())
    return "" if row is None else row["h"].rstrip("\r")


def choose_separator(header: str) -> str:
    """';' when the header has more semicolons than commas, else ','."""
    return ";" if header.count(";") > header.count(",") else ","


def read_delimited(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                   null_tokens: tuple = ()) -> DataFrame:
    """Read a delimited file with a header, all columns as text.

    The separator is chosen from the header line.  Rows with more fields than
    the header are dropped, even if the further ones are empty, and shorter rows
    are padded with null.  Values listed in ``null_tokens`` become null.
    """
    from pyspark.sql import functions as F

    header = header_line(spark, path, encoding)
    sep = choose_separator(header)
    names = [h.strip().strip('"') for h in header.split(sep)]
    schema = ", ".join(f"`{n}` string" for n in names + [_OVERFLOW])
    df = (spark.read.schema(schema).option("header", True).option("columnNameOfCorruptRecord", _OVERFLOW).option("sep", sep)
          .option("encoding", encoding).option("quote", '"').option("escape", '"')
          .option("mode", "PERMISSIVE").option("enforceSchema", True).csv(path))
    # the reader keeps the whole line of a row that has more or fewer fields than the header
    few = F.size(quote_aware_fields(_OVERFLOW, sep)) <= len(names)
    df = df.where(F.col(_OVERFLOW).isNull() | few).drop(_OVERFLOW)
    if null_tokens:
        tokens = F.array(*[F.lit(t) for t in null_tokens])
        df = df.select(*[F.when(F.array_contains(tokens, F.col(f"`{c}`")), F.lit(None))
                         .otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])
    return df


def read_named_columns(spark: SparkSession, path: str, names: tuple, sep: str = ";",
                       encoding: str = "ISO-8859-1", header: bool = False) -> DataFrame:
    """Read a delimited file without inferring anything: supplied names, text columns.

    With ``header=False`` a header line in the file comes back as a data row.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    return (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("encoding", encoding).option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").csv(path))


def split_single_column(df: DataFrame, kind: str) -> DataFrame:
    """Split a table read as one column into the book or rating columns.

    A file separated by ';' but read as comma-separated arrives as a single
    column.  Quotes are removed and the text split on ';'; short rows are
    padded with null.  Raises ``ValueError`` for an unknown ``kind`` or when
    the widest row does not have the expected width.  Tables with more than
    one column pass through.
    """
    from pyspark.sql import functions as F

    columns = {"books": BOOK_FILE_COLUMNS, "ratings": RATING_FILE_COLUMNS}.get(kind)
    if columns is None:
        raise ValueError(f"unknown kind {kind!r}")
    if len(df.columns) != 1:
        return df
    parts = F.split(F.regexp_replace(F.col(f"`{df.columns[0]}`"), '"', ""), ";", -1)
    widest = df.agg(F.max(F.size(parts))).first()[0]
    if widest != len(columns):
        raise ValueError(f"widest row has {widest} fields, expected {len(columns)}")
    return df.select(*[F.try_element_at(parts, F.lit(i + 1)).alias(c) for i, c in enumerate(columns)])
