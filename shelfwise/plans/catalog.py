"""Jobs that keep the catalogue up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog, prepare
from shelfwise.plans.drops import READ_BOOK_DROPS_SQL
from shelfwise.plans.sql import CATALOG_CTE
from shelfwise.session import new_work_dir
from shelfwise.sources import drops
from shelfwise.sources.tables import Tables


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with the newest delivered row of each book in place of its own, written as a table."""
    tables, folder = Tables(spark, data_dir), new_work_dir(spark, "refreshed_catalog")
    # the parser hands the file's name through, so it can carry when the line came
    lines = tables.book_file_lines.withColumn("file_name", F.struct("received_at", "line_id"))
    delivered = drops.read_book_lines(lines).select("file_name.*", *catalog.CATALOG_COLUMNS)
    catalog.newest_rows(delivered).write.parquet(f"{folder}/newest")
    newest = spark.read.parquet(f"{folder}/newest")
    catalog.refresh_catalog(prepare.load_catalog(tables.books), newest).write.parquet(f"{folder}/books")
    return spark.read.parquet(f"{folder}/books")


REFRESH_CATALOG_SQL = f"""WITH {CATALOG_CTE},
delivered AS (SELECT d.*, l.received_at, l.line_id FROM ({READ_BOOK_DROPS_SQL}) d
              JOIN book_file_lines l ON l.file_name = d.file_name AND l.line_no = d.line_no),
newest AS (SELECT isbn, title, author, year, publisher FROM delivered
           QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY received_at DESC, line_id DESC) = 1)
SELECT isbn, title, author, year, publisher FROM catalog WHERE isbn NOT IN (SELECT isbn FROM newest)
UNION ALL SELECT * FROM newest"""
