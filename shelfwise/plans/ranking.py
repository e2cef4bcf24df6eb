"""Jobs that rank books and readers, join catalogue metadata and split ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_text
from shelfwise.operators import ranking, split, together
from shelfwise.plans.ratings import RatingInputs
from shelfwise.plans.sql import CLEANED_CTE, DEMO_CTE, FILTERED_CATALOG_CTE, FILTERED_CTE, clean_sql
from shelfwise.session import new_work_dir
from shelfwise.sources.files import write_result
from shelfwise.sources.tables import Tables


def attach_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered ratings with title, author, year and publisher (left join)."""
    inputs = RatingInputs(spark, data_dir)
    return ranking.attach_metadata(inputs.filtered, inputs.catalog)


ATTACH_METADATA_SQL = f"""WITH {FILTERED_CATALOG_CTE}
SELECT f.event_id, f.user_id, f.isbn, f.rating, c.title, c.author, c.year, c.publisher
FROM filtered f LEFT JOIN catalog c ON f.isbn = c.isbn"""


def popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """avg_rating * ln(1 + rating_count) for books with at least 20 ratings."""
    return ranking.popularity_scores(RatingInputs(spark, data_dir).filtered)


POPULARITY_SCORES_SQL = f"""WITH {FILTERED_CTE}
SELECT isbn, count(*) AS rating_count, avg(rating) AS avg_rating,
       avg(rating) * ln(1 + count(*)) AS popularity_score
FROM filtered GROUP BY isbn HAVING count(*) >= 20"""

def popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most popular books with metadata, written as a CSV file."""
    inputs = RatingInputs(spark, data_dir)
    top = ranking.popular_books(ranking.popularity_scores(inputs.filtered), inputs.catalog, 20)
    path = new_work_dir(spark, "popular_books")
    return write_result(top, path)


POPULAR_BOOKS_SQL = f"""WITH {FILTERED_CATALOG_CTE},
scores AS (SELECT isbn, count(*) AS rating_count, avg(rating) AS avg_rating,
                  avg(rating) * ln(1 + count(*)) AS popularity_score
           FROM filtered GROUP BY isbn HAVING count(*) >= 20),
top AS (SELECT CAST(row_number() OVER (ORDER BY popularity_score DESC, isbn) AS INTEGER) AS rank, *
        FROM scores ORDER BY popularity_score DESC, isbn LIMIT 20)
SELECT t.rank, t.isbn, t.rating_count, t.avg_rating, t.popularity_score, c.title, c.author, c.year
FROM top t LEFT JOIN catalog c ON t.isbn = c.isbn"""


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten readers with the most filtered ratings."""
    return ranking.most_active_users(RatingInputs(spark, data_dir).filtered, 10)


MOST_ACTIVE_USERS_SQL = f"""WITH {FILTERED_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank,
       user_id, count(*) AS n_ratings
FROM filtered GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10"""


def user_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demo reader's five best-rated books with title and author."""
    inputs = RatingInputs(spark, data_dir)
    filtered = inputs.filtered
    return ranking.user_top_rated(filtered, inputs.catalog, ranking.demo_reader_id(filtered), 5)


USER_TOP_RATED_SQL = f"""WITH {FILTERED_CATALOG_CTE}{DEMO_CTE},
top AS (SELECT CAST(row_number() OVER (ORDER BY rating DESC, isbn, event_id) AS INTEGER) AS rank,
               isbn, rating
        FROM filtered WHERE user_id = (SELECT user_id FROM demo)
        ORDER BY rating DESC, isbn, event_id LIMIT 5)
SELECT t.rank, t.isbn, t.rating, c.title, c.author FROM top t LEFT JOIN catalog c ON t.isbn = c.isbn"""


def unseen_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books of the filtered ratings the demo reader has not rated."""
    filtered = RatingInputs(spark, data_dir).filtered
    return ranking.unseen_books(filtered, ranking.demo_reader_id(filtered))


UNSEEN_BOOKS_SQL = f"""WITH {FILTERED_CTE}{DEMO_CTE}
SELECT DISTINCT isbn FROM filtered
WHERE isbn NOT IN (SELECT isbn FROM filtered WHERE user_id = (SELECT user_id FROM demo))"""


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors with the most filtered ratings."""
    inputs = RatingInputs(spark, data_dir)
    return ranking.top_authors(inputs.filtered, inputs.catalog, 10)


TOP_AUTHORS_SQL = f"""WITH {FILTERED_CATALOG_CTE},
authors AS (SELECT DISTINCT isbn, author FROM catalog WHERE author IS NOT NULL),
per AS (SELECT a.author, count(*) AS n_ratings, count(DISTINCT f.isbn) AS n_books, avg(f.rating) AS avg_rating
        FROM filtered f JOIN authors a ON f.isbn = a.isbn GROUP BY a.author)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, author) AS INTEGER) AS rank,
       author, n_ratings, n_books, avg_rating
FROM per ORDER BY n_ratings DESC, author LIMIT 10"""


def unmatched_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated ISBNs missing from the catalogue, with rating counts."""
    inputs = RatingInputs(spark, data_dir)
    books = inputs.tables.books.select(clean_text("isbn").alias("isbn"))
    return ranking.unmatched_isbns(inputs.cleaned, books)


UNMATCHED_ISBNS_SQL = f"""WITH {CLEANED_CTE},
known AS (SELECT DISTINCT {clean_sql('isbn')} AS isbn FROM books)
SELECT isbn, count(*) AS n_ratings FROM cleaned
WHERE isbn NOT IN (SELECT isbn FROM known WHERE isbn IS NOT NULL)
GROUP BY isbn"""


def duplicate_catalog_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue ISBNs on several rows, with their number of distinct titles."""
    books = Tables(spark, data_dir).books
    return ranking.duplicate_catalog_isbns(books.select(clean_text("isbn").alias("isbn"), "title"))


DUPLICATE_CATALOG_ISBNS_SQL = f"""
SELECT isbn, count(*) AS n_rows, count(DISTINCT title) AS n_titles
FROM (SELECT {clean_sql('isbn')} AS isbn, title FROM books)
GROUP BY isbn HAVING count(*) > 1"""


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The popularity top ten for every reader without filtered ratings."""
    inputs = RatingInputs(spark, data_dir)
    filtered = inputs.filtered
    scores = ranking.popularity_scores(filtered)
    return ranking.cold_start_recommendations(inputs.tables.readers, filtered, scores, 10)


COLD_START_RECOMMENDATIONS_SQL = f"""WITH {FILTERED_CTE},
scores AS (SELECT isbn, avg(rating) * ln(1 + count(*)) AS popularity_score
           FROM filtered GROUP BY isbn HAVING count(*) >= 20),
top AS (SELECT CAST(row_number() OVER (ORDER BY popularity_score DESC, isbn) AS INTEGER) AS rank,
               isbn, popularity_score FROM scores ORDER BY popularity_score DESC, isbn LIMIT 10),
cold AS (SELECT user_id FROM readers WHERE user_id NOT IN (SELECT user_id FROM filtered))
SELECT c.user_id, t.rank, t.isbn, t.popularity_score FROM cold c, top t"""


def user_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reader holdout: max(1, floor(0.2 n)) test rows each, seed 42."""
    return split.user_holdout_split(RatingInputs(spark, data_dir).filtered, 0.2, 42)


HOLDOUT_CTE = FILTERED_CTE + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
              md5(concat_ws('|', '42', CAST(user_id AS VARCHAR), CAST(event_id AS VARCHAR))), event_id) AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM filtered
),
split AS (
  SELECT event_id, user_id, isbn, rating,
         CASE WHEN pos <= greatest(1, floor(CAST(n AS DOUBLE) * CAST(0.2 AS DOUBLE))) THEN 'test' ELSE 'train' END AS side
  FROM ordered
)"""

USER_HOLDOUT_SPLIT_SQL = f"WITH {HOLDOUT_CTE} SELECT * FROM split"


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and readers per side of the holdout, and readers on both sides."""
    return split.split_report(user_holdout_split(spark, data_dir))


SPLIT_REPORT_SQL = f"""WITH {HOLDOUT_CTE},
per AS (SELECT user_id, count(*) FILTER (WHERE side = 'train') AS tr,
               count(*) FILTER (WHERE side = 'test') AS te FROM split GROUP BY user_id)
SELECT CAST(sum(tr) AS BIGINT) AS train_rows, CAST(sum(te) AS BIGINT) AS test_rows,
       count(*) FILTER (WHERE tr > 0) AS train_users, count(*) FILTER (WHERE te > 0) AS test_users,
       count(*) FILTER (WHERE tr > 0 AND te > 0) AS both_users
FROM per"""


def books_rated_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 'who likes these books also likes that one'; the frequent sets behind them are written."""
    liked = RatingInputs(spark, data_dir).filtered.where(F.col("rating") >= 7)
    sets, readers = together.frequent_sets(liked)
    path = new_work_dir(spark, "frequent_sets")
    sets.write.parquet(path)
    return together.association_rules(spark.read.parquet(path), readers)
