"""Jobs that load rating and catalogue CSV drops stored as line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import current
from shelfwise.plans.sql import clean_sql, year_sql
from shelfwise.session import new_work_dir
from shelfwise.sources import drops
from shelfwise.sources.tables import Tables

# Latin-1 text of a line without one trailing carriage return, in SQL: each
# byte is the code point of its character.
_LATIN1 = ("array_to_string(list_transform(range(0, octet_length(raw)), "
           "lambda i: chr(CAST(('0x' || substr(hex(raw), 2 * i + 1, 2)) AS INTEGER))), '')")
_QUOTE_AWARE = r"""regexp_extract_all(';' || text, ';((?:[^;"]|"[^"]*"|"[^"]*$)*)', 1)"""

LINES_CTE = rf"""
decoded AS (
  SELECT file_name, line_no, regexp_replace({_LATIN1}, '\r$', '') AS text FROM {{table}}
),
lines AS (
  SELECT *, regexp_replace(text, '^\s+|\s+$', '', 'g') = '' AS blank FROM decoded
)"""

RATING_LINES_CTE = LINES_CTE.format(table="rating_file_lines") + rf""",
parsed AS (
  SELECT file_name, line_no, len(f) AS n_fields,
         CASE WHEN regexp_matches(u, '^[+-]?[0-9]+$') THEN TRY_CAST(u AS BIGINT) END AS user_id,
         i AS isbn,
         CASE WHEN regexp_matches(r, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(r AS DOUBLE) END AS rating
  FROM (SELECT *, {clean_sql('f[1]')} AS u, {clean_sql('f[2]')} AS i, {clean_sql('f[3]')} AS r
        FROM (SELECT *, {_QUOTE_AWARE} AS f FROM lines WHERE line_no <> 1 AND NOT blank))
),
outcome AS (
  SELECT *, CASE WHEN n_fields > 3 THEN 'too_many_fields'
                 WHEN user_id IS NULL THEN 'missing_user'
                 WHEN isbn IS NULL THEN 'missing_isbn'
                 WHEN rating IS NULL THEN 'missing_rating' END AS reason
  FROM parsed
)"""


def _rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return drops.parse_rating_lines(Tables(spark, data_dir).rating_file_lines)


def read_rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from the drops; accepted rows and quarantined lines are written."""
    parsed = _rating_lines(spark, data_dir).persist()
    out = new_work_dir(spark, "rating_drops")
    drops.rejected_ratings(parsed).write.parquet(f"{out}/quarantine")
    drops.accepted_ratings(parsed).write.parquet(f"{out}/ratings")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/ratings")


READ_RATING_DROPS_SQL = f"""WITH {RATING_LINES_CTE}
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, user_id, isbn, rating FROM outcome WHERE reason IS NULL"""


def refresh_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table merged with the delivered ratings: each reader's latest of each book, written as a table."""
    tables, folder = Tables(spark, data_dir), new_work_dir(spark, "refreshed_ratings")
    own = (tables.book_ratings.select("event_id", "user_id", "isbn", "rating", "rated_at", "loaded_at").distinct()
           .select("user_id", "isbn", F.col("rating").cast("double").alias("rating"), F.coalesce("rated_at", "loaded_at").alias("rated_at"),
                   F.lit(1).alias("own"), F.col("event_id").alias("id")))
    # the parser hands the file's name through, so it can carry when the line came
    lines = tables.rating_file_lines.withColumn("file_name", F.struct("received_at", "line_id"))
    delivered = drops.accepted_ratings(drops.parse_rating_lines(lines)).select(
        "user_id", "isbn", "rating", F.col("file_name.received_at").alias("rated_at"), F.lit(0).alias("own"), F.col("file_name.line_id").alias("id"))
    current.current_ratings(own.unionByName(delivered), ("rated_at", "own", "id")).write.parquet(folder)
    return spark.read.parquet(folder)


REFRESH_RATINGS_SQL = f"""WITH {RATING_LINES_CTE.replace("file_name", "line_id")},
every AS (
  SELECT user_id, isbn, CAST(rating AS DOUBLE) AS rating, coalesce(rated_at, loaded_at) AS rated_at, 1 AS own, event_id AS id
  FROM (SELECT DISTINCT event_id, user_id, isbn, rating, rated_at, loaded_at FROM book_ratings)
  UNION ALL
  SELECT o.user_id, o.isbn, o.rating, l.received_at, 0, o.line_id FROM outcome o JOIN rating_file_lines l ON l.line_id = o.line_id
  WHERE o.reason IS NULL
),
bare AS (SELECT * REPLACE (translate(regexp_replace(isbn, '["\\s-]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS isbn)
         FROM every),
named AS (
  SELECT * REPLACE (CASE
    WHEN regexp_matches(isbn, '^978[0-9]{{10}}$')
         AND list_sum([TRY_CAST(substr(isbn, i, 1) AS INTEGER) * (CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END) for i in range(1, 14)]) % 10 = 0
    THEN substr(isbn, 4, 9) || substr('0123456789X',
         CAST(list_sum([TRY_CAST(substr(isbn, i + 3, 1) AS INTEGER) * i for i in range(1, 10)]) % 11 AS INTEGER) + 1, 1)
    ELSE nullif(isbn, '') END AS isbn)
  FROM bare
)
SELECT user_id, isbn, rating, rated_at, count(*) OVER (PARTITION BY user_id, isbn) AS n_ratings
FROM named WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND rating > 0
QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY rated_at DESC, own DESC, id DESC) = 1"""


def rating_drop_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-drop lines the loader rejects, with field count and reason."""
    return drops.rejected_ratings(_rating_lines(spark, data_dir))


RATING_DROP_REJECTS_SQL = f"""WITH {RATING_LINES_CTE}
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, CAST(n_fields AS INTEGER) AS n_fields, reason
FROM outcome WHERE reason IS NOT NULL"""


def rating_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating drop file: data, accepted, rejected and blank lines."""
    return drops.rating_drop_audit(Tables(spark, data_dir).rating_file_lines)


RATING_DROP_AUDIT_SQL = f"""WITH {RATING_LINES_CTE}
SELECT l.file_name,
       count(*) FILTER (WHERE l.line_no <> 1 AND NOT l.blank) AS data_lines,
       count(*) FILTER (WHERE l.line_no <> 1 AND NOT l.blank AND v.reason IS NULL) AS accepted,
       count(*) FILTER (WHERE l.line_no <> 1 AND NOT l.blank AND v.reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE l.line_no <> 1 AND l.blank) AS blank_lines
FROM lines l LEFT JOIN outcome v ON v.file_name = l.file_name AND v.line_no = l.line_no
GROUP BY l.file_name"""


BOOK_LINES_CTE = LINES_CTE.format(table="book_file_lines")


def repair_book_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines with exactly eight naive fields, rewritten per input file."""
    kept = drops.repair_book_lines(Tables(spark, data_dir).book_file_lines).persist()
    drops.write_repaired_book_files(kept, new_work_dir(spark, "repaired_catalog"))
    return kept


REPAIR_BOOK_FILE_SQL = f"""WITH {BOOK_LINES_CTE}
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, text FROM lines
WHERE NOT blank AND len(string_split(text, ';')) = 8"""


def book_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected catalogue lines by position among non-blank lines."""
    return drops.book_line_rejects(Tables(spark, data_dir).book_file_lines)


BOOK_LINE_REJECTS_SQL = f"""WITH {BOOK_LINES_CTE}
SELECT file_name, CAST(position AS INTEGER) AS position, CAST(n AS INTEGER) AS n_fields FROM (
  SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position,
         len(string_split(text, ';')) AS n
  FROM lines WHERE NOT blank)
WHERE n <> 8"""


def book_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue drop file: non-blank, valid and rejected lines."""
    return drops.book_line_audit(Tables(spark, data_dir).book_file_lines)


BOOK_LINE_AUDIT_SQL = f"""WITH {BOOK_LINES_CTE}
SELECT file_name, count(*) FILTER (WHERE NOT blank) AS total,
       count(*) FILTER (WHERE NOT blank AND len(string_split(text, ';')) = 8) AS valid,
       count(*) FILTER (WHERE NOT blank AND len(string_split(text, ';')) <> 8) AS rejected
FROM lines GROUP BY file_name"""


def read_book_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows from the drops, written as a table."""
    rows = drops.read_book_lines(Tables(spark, data_dir).book_file_lines)
    out = new_work_dir(spark, "catalog_drops")
    rows.write.parquet(out)
    return spark.read.parquet(out)


READ_BOOK_DROPS_SQL = f"""WITH {BOOK_LINES_CTE},
split AS (SELECT file_name, line_no, {_QUOTE_AWARE} AS f FROM lines WHERE line_no <> 1 AND NOT blank),
typed AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
         {clean_sql('f[1]')} AS isbn, {clean_sql('f[2]')} AS title, {clean_sql('f[3]')} AS author,
         {year_sql('f[4]')} AS year, {clean_sql('f[5]')} AS publisher,
         {clean_sql('f[6]')} AS image_url_s, {clean_sql('f[7]')} AS image_url_m, {clean_sql('f[8]')} AS image_url_l
  FROM split WHERE len(f) <= 8
)
SELECT * FROM typed WHERE isbn IS NOT NULL AND title IS NOT NULL"""


REPAIRED_CATALOG_SCHEMA = ", ".join(f"{c} string" for c in drops.BOOK_COLUMNS)


def load_repaired_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the catalogue drops, then read the written files with the CSV reader.

    The files are read the way the segmentation job loads them: Latin-1,
    ';'-separated, column names supplied and no header row expected, so the
    header line comes back as a data row.  Empty fields read as null.
    """
    kept = drops.repair_book_lines(Tables(spark, data_dir).book_file_lines)
    path = new_work_dir(spark, "repaired_catalog")
    drops.write_repaired_book_files(kept, path)
    books = (spark.read.schema(REPAIRED_CATALOG_SCHEMA)
             .option("sep", ";").option("encoding", "ISO-8859-1").option("header", False)
             .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
             .csv(path))
    return books.select("file_name", *drops.BOOK_COLUMNS)


LOAD_REPAIRED_CATALOG_SQL = f"""WITH {BOOK_LINES_CTE},
kept AS (SELECT file_name, string_split(text, ';') AS f FROM lines
         WHERE NOT blank AND len(string_split(text, ';')) = 8)
SELECT file_name, NULLIF(f[1], '') AS isbn, NULLIF(f[2], '') AS title, NULLIF(f[3], '') AS author,
       NULLIF(f[4], '') AS year, NULLIF(f[5], '') AS publisher, NULLIF(f[6], '') AS image_url_s,
       NULLIF(f[7], '') AS image_url_m, NULLIF(f[8], '') AS image_url_l
FROM kept"""
