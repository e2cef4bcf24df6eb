"""Jobs that clean, filter, encode and profile the rating tables.

Each job takes a session and the folder holding the stored tables and
returns a DataFrame.  The ``*_SQL`` constants state the same result in SQL
for an embedded engine over the same tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import prepare, profiling
from shelfwise.plans.sql import CATALOG_CTE, CLEANED_CTE, EXPLICIT_CTE, FILTERED_CTE, histogram_sql
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import Tables


class RatingInputs:
    """The shared chain: stored ratings -> cleaned -> explicit -> filtered."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 min_user_ratings: int = 10, min_item_ratings: int = 10):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.min_user_ratings = min_user_ratings
        self.min_item_ratings = min_item_ratings

    @property
    def cleaned(self) -> DataFrame:
        return prepare.clean_ratings(self.tables.book_ratings)

    @property
    def explicit(self) -> DataFrame:
        return prepare.explicit_ratings(self.cleaned).select(*prepare.RATING_COLUMNS)

    @property
    def filtered(self) -> DataFrame:
        return prepare.sparsity_filter(self.explicit, self.min_user_ratings, self.min_item_ratings)

    @property
    def filtered_with_load_time(self) -> DataFrame:
        explicit = prepare.explicit_ratings(self.cleaned)
        return prepare.sparsity_filter(explicit, self.min_user_ratings, self.min_item_ratings)

    @property
    def catalog(self) -> DataFrame:
        return prepare.load_catalog(self.tables.books)


def _write_and_read(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- cleaning

def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and de-duplicate the loaded ratings, and write the cleaned table."""
    return _write_and_read(RatingInputs(spark, data_dir).cleaned, "cleaned_ratings")


CLEAN_RATINGS_SQL = f"WITH {CLEANED_CTE} SELECT event_id, user_id, isbn, rating, loaded_at FROM cleaned"


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the catalogue and write it as a table."""
    return _write_and_read(RatingInputs(spark, data_dir).catalog, "catalog")


LOAD_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT isbn, title, author, year, publisher FROM catalog"


def explicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ratings above zero."""
    return RatingInputs(spark, data_dir).explicit


EXPLICIT_RATINGS_SQL = f"WITH {EXPLICIT_CTE} SELECT * FROM explicit"


def sparsity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings of readers and books with at least 10 ratings each (one pass)."""
    return RatingInputs(spark, data_dir).filtered


SPARSITY_FILTER_SQL = f"WITH {FILTERED_CTE} SELECT * FROM filtered"


# ---------------------------------------------------------------- encoding

def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense reader index in order of first appearance (load time, then event)."""
    rows = RatingInputs(spark, data_dir).filtered_with_load_time
    return prepare.first_appearance_index(rows, "user_id", "user_idx")


FILTERED_LOADED_CTE = CLEANED_CTE + """,
explicit_l AS (SELECT * FROM cleaned WHERE rating > 0),
filtered_l AS (
  SELECT * FROM explicit_l
  WHERE user_id IN (SELECT user_id FROM explicit_l GROUP BY user_id HAVING count(*) >= 10)
    AND isbn IN (SELECT isbn FROM explicit_l GROUP BY isbn HAVING count(*) >= 10)
)"""

USER_INDEX_SQL = f"""WITH {FILTERED_LOADED_CTE},
firsts AS (SELECT user_id, min((loaded_at, event_id)) AS f FROM filtered_l GROUP BY user_id)
SELECT user_id, CAST(row_number() OVER (ORDER BY f) - 1 AS BIGINT) AS user_idx FROM firsts"""


def book_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense book index in order of first appearance; ISBN case matters."""
    rows = RatingInputs(spark, data_dir).filtered_with_load_time
    return prepare.first_appearance_index(rows, "isbn", "item_idx")


BOOK_INDEX_SQL = f"""WITH {FILTERED_LOADED_CTE},
firsts AS (SELECT isbn, min((loaded_at, event_id)) AS f FROM filtered_l GROUP BY isbn)
SELECT isbn, CAST(row_number() OVER (ORDER BY f) - 1 AS BIGINT) AS item_idx FROM firsts"""


def _encoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The encoded ratings and the two index tables, all written."""
    # the filtered rows feed both indexes and the encoding: write them once
    rows = _write_and_read(RatingInputs(spark, data_dir).filtered_with_load_time, "filtered_ratings")
    users = _write_and_read(prepare.first_appearance_index(rows, "user_id", "user_idx"), "user_index")
    books = _write_and_read(prepare.first_appearance_index(rows, "isbn", "item_idx"), "book_index")
    encoded = prepare.encode_ratings(rows.select(*prepare.RATING_COLUMNS), users, books, strict=False)
    encoded = _write_and_read(encoded, "encoded_ratings")
    missing = prepare.missing_index_report(encoded).first()
    if missing["missing_user_idx"] or missing["missing_item_idx"]:
        raise ValueError(f"ratings without a dense index: {missing.asDict()}")
    return encoded, users, books


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach both dense indexes, fail if any is missing, write the index tables."""
    return _encoded(spark, data_dir)[0]


ENCODE_RATINGS_SQL = f"""WITH {FILTERED_LOADED_CTE},
uf AS (SELECT user_id, min((loaded_at, event_id)) AS f FROM filtered_l GROUP BY user_id),
bf AS (SELECT isbn, min((loaded_at, event_id)) AS f FROM filtered_l GROUP BY isbn),
ui AS (SELECT user_id, row_number() OVER (ORDER BY f) - 1 AS user_idx FROM uf),
bi AS (SELECT isbn, row_number() OVER (ORDER BY f) - 1 AS item_idx FROM bf)
SELECT r.event_id, r.user_id, r.isbn, r.rating,
       CAST(ui.user_idx AS BIGINT) AS user_idx, CAST(bi.item_idx AS BIGINT) AS item_idx
FROM filtered_l r JOIN ui USING (user_id) JOIN bi USING (isbn)"""


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the indexes of the encoded ratings back into readers and books."""
    encoded, users, books = _encoded(spark, data_dir)
    decoded = encoded.select("event_id", "user_idx", "item_idx")
    for index, idx, key in ((users, "user_idx", "user_id"), (books, "item_idx", "isbn")):
        decoded = prepare.decode_ids(decoded, index, idx).withColumn(
            key, F.coalesce(key, F.raise_error(F.lit(f"{idx} without a {key}")).cast(index.schema[key].dataType)))
    return decoded.select("event_id", "user_idx", "item_idx", "user_id", "isbn")


DECODE_IDS_SQL = f"SELECT event_id, user_idx, item_idx, user_id, isbn FROM ({ENCODE_RATINGS_SQL})"


# ---------------------------------------------------------------- profiles

def reader_location_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers, regions and cities per country; every reader's parts are written too."""
    parts = _write_and_read(prepare.location_parts(Tables(spark, data_dir).readers), "reader_locations")
    return parts.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_readers"), F.count_distinct("region").alias("n_regions"),
        F.count_distinct("city").alias("n_cities"))


READER_LOCATION_PROFILE_SQL = r"""WITH parts AS (
  SELECT list_transform(string_split(lower(location), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p FROM readers),
named AS (SELECT CASE WHEN p[1] NOT IN ('', 'n/a') THEN p[1] END AS city, CASE WHEN p[2] NOT IN ('', 'n/a') THEN p[2] END AS region,
                 CASE WHEN p[3] NOT IN ('', 'n/a') THEN p[3] END AS country FROM parts)
SELECT country, count(*) AS n_readers, count(DISTINCT region) AS n_regions, count(DISTINCT city) AS n_cities
FROM named GROUP BY country"""


def feedback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned ratings, implicit (0) and explicit (> 0)."""
    return profiling.feedback_counts(RatingInputs(spark, data_dir).cleaned)


FEEDBACK_COUNTS_SQL = f"""WITH {CLEANED_CTE}
SELECT count(*) AS total, count(*) FILTER (WHERE rating = 0) AS implicit,
       count(*) FILTER (WHERE rating > 0) AS explicit FROM cleaned"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw rating value (distinct events, nulls left out)."""
    return profiling.rating_distribution(Tables(spark, data_dir).book_ratings)


RATING_DISTRIBUTION_SQL = """
SELECT CAST(rating AS INTEGER) AS rating, count(*) AS n
FROM (SELECT DISTINCT event_id, rating FROM book_ratings)
WHERE rating IS NOT NULL GROUP BY 1"""


def activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers per number of explicit ratings: 1, 2-5, 6-10, >10."""
    return profiling.activity_buckets(RatingInputs(spark, data_dir).explicit)


ACTIVITY_BUCKETS_SQL = f"""WITH {EXPLICIT_CTE},
per_user AS (SELECT user_id, count(*) AS c FROM explicit GROUP BY user_id),
buckets(bucket, lo, hi) AS (VALUES ('1', 1, 1), ('2-5', 2, 5), ('6-10', 6, 10), ('>10', 11, NULL))
SELECT b.bucket, count(p.user_id) AS n_users
FROM buckets b LEFT JOIN per_user p ON p.c >= b.lo AND (b.hi IS NULL OR p.c <= b.hi)
GROUP BY b.bucket"""


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers, books, rows and sparsity before and after the sparsity filter."""
    inputs = RatingInputs(spark, data_dir)
    return profiling.matrix_stats(inputs.explicit, inputs.filtered)


MATRIX_STATS_SQL = f"""WITH {FILTERED_CTE},
s AS (
  SELECT 'explicit' AS stage, count(DISTINCT user_id) AS n_users, count(DISTINCT isbn) AS n_items,
         count(*) AS n_rows FROM explicit
  UNION ALL
  SELECT 'filtered', count(DISTINCT user_id), count(DISTINCT isbn), count(*) FROM filtered
)
SELECT stage, n_users, n_items, n_rows,
       CASE WHEN n_users > 0 THEN 1.0 - CAST(n_rows AS DOUBLE) / (CAST(n_users AS DOUBLE) * CAST(n_items AS DOUBLE)) END AS sparsity
FROM s"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count, non-null and null counts of every readers and books column."""
    t = Tables(spark, data_dir)
    return profiling.table_profile({"readers": t.readers, "books": t.books})


def _profile_sql(table: str, cols: list) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, "
             f"count(*) AS n_rows, count({c}) AS non_null, count(*) - count({c}) AS nulls FROM {table}"
             for c, ty in cols]
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = (_profile_sql("readers", [("user_id", "bigint"), ("location", "string"), ("age", "string")])
                     + "\nUNION ALL\n"
                     + _profile_sql("books", [(c, "string") for c in (
                         "isbn", "title", "author", "year", "publisher",
                         "image_url_s", "image_url_m", "image_url_l")]))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five cleaned ratings in load order."""
    return profiling.preview_rows(RatingInputs(spark, data_dir).cleaned).select(*prepare.RATING_COLUMNS)


PREVIEW_ROWS_SQL = f"""WITH {CLEANED_CTE}
SELECT event_id, user_id, isbn, rating FROM cleaned ORDER BY loaded_at, event_id LIMIT 5"""


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of filtered ratings."""
    return profiling.describe_column(RatingInputs(spark, data_dir).filtered, "rating")


def _describe_sql(source: str) -> str:
    return f"""SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max FROM ({source})"""


DESCRIBE_RATINGS_SQL = f"WITH {FILTERED_CTE} " + _describe_sql("SELECT rating AS v FROM filtered")


def reader_age_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe reader ages given as text ('34', '34.0'); other texts are missing."""
    from shelfwise.functions.text import strip_space
    readers = Tables(spark, data_dir).readers
    digits = F.regexp_extract(strip_space("age"), r"^([0-9]+)(\.0)?$", 1)
    ages = readers.select(F.when(digits != "", digits.cast("double")).alias("age"))
    return profiling.describe_column(ages, "age")


READER_AGE_DESCRIBE_SQL = _describe_sql(
    r"""SELECT CAST(regexp_extract(a, '^([0-9]+)(\.0)?$', 1) AS DOUBLE) AS v
        FROM (SELECT regexp_replace(age, '^\s+|\s+$', '', 'g') AS a FROM readers)
        WHERE regexp_matches(a, '^[0-9]+(\.0)?$')""")


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings per reader."""
    return profiling.user_counts(RatingInputs(spark, data_dir).explicit)


USER_COUNTS_SQL = f"WITH {EXPLICIT_CTE} SELECT user_id, count(*) AS n_ratings FROM explicit GROUP BY user_id"


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per book over the filtered ratings."""
    return profiling.item_stats(RatingInputs(spark, data_dir).filtered)


ITEM_STATS_SQL = f"""WITH {FILTERED_CTE}
SELECT isbn, count(*) AS rating_count, avg(rating) AS avg_rating FROM filtered GROUP BY isbn"""


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader: ratings, mean, lowest and highest rating (filtered ratings)."""
    return profiling.user_summary(RatingInputs(spark, data_dir).filtered)


USER_SUMMARY_SQL = f"""WITH {FILTERED_CTE}
SELECT user_id, count(*) AS n_rated, avg(rating) AS avg_rating, min(rating) AS min_rating,
       max(rating) AS max_rating FROM filtered GROUP BY user_id"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of filtered rating values."""
    return profiling.equal_width_histogram(RatingInputs(spark, data_dir).filtered, "rating", 10)


RATING_HISTOGRAM_SQL = histogram_sql("SELECT rating AS v FROM filtered", 10, FILTERED_CTE)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty bins of ratings per reader."""
    per_user = RatingInputs(spark, data_dir).filtered.groupBy("user_id").count()
    return profiling.equal_width_histogram(per_user, "count", 50)


USER_ACTIVITY_HISTOGRAM_SQL = histogram_sql(
    "SELECT count(*) AS v FROM filtered GROUP BY user_id", 50, FILTERED_CTE)


def item_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty bins of ratings per book."""
    stats = profiling.item_stats(RatingInputs(spark, data_dir).filtered)
    return profiling.equal_width_histogram(stats, "rating_count", 50)


ITEM_ACTIVITY_HISTOGRAM_SQL = histogram_sql(
    "SELECT count(*) AS v FROM filtered GROUP BY isbn", 50, FILTERED_CTE)


def item_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty bins of mean rating per book."""
    stats = profiling.item_stats(RatingInputs(spark, data_dir).filtered)
    return profiling.equal_width_histogram(stats, "avg_rating", 20)


ITEM_MEAN_HISTOGRAM_SQL = histogram_sql(
    "SELECT avg(rating) AS v FROM filtered GROUP BY isbn", 20, FILTERED_CTE)


def duplicate_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered copies and reader-book pairs rated under several events."""
    return profiling.duplicate_ratings_report(Tables(spark, data_dir).book_ratings)


DUPLICATE_RATINGS_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT event_id, user_id, isbn FROM book_ratings),
pairs AS (SELECT user_id, isbn FROM ev WHERE user_id IS NOT NULL AND isbn IS NOT NULL
          GROUP BY user_id, isbn HAVING count(DISTINCT event_id) >= 2)
SELECT (SELECT count(*) FROM book_ratings) AS n_rows,
       (SELECT count(DISTINCT event_id) FROM book_ratings) AS n_events,
       (SELECT count(*) FROM book_ratings) - (SELECT count(DISTINCT event_id) FROM book_ratings) AS copies,
       (SELECT count(*) FROM pairs) AS repeated_pairs"""
