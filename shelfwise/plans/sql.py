"""Building blocks of the reference SQL that states what the jobs return.

The reference SQL is written for an embedded SQL engine (DuckDB) over the
same Parquet tables registered as views under their table names.  Tests run
a job and its SQL and compare the rows.  The fragments here are the shared
cleaning steps, written once so every statement uses the same definitions.
"""

from __future__ import annotations


def clean_sql(expr: str) -> str:
    """Remove double quotes, strip surrounding white space, empty -> NULL."""
    return (f"NULLIF(regexp_replace(replace({expr}, '\"', ''), "
            r"'^\s+|\s+$', '', 'g'), '')")


def year_sql(expr: str) -> str:
    """Digits optionally followed by '.0' as an integer, else NULL."""
    c = clean_sql(expr)
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]+(\\.0)?$') "
            f"THEN TRY_CAST(regexp_extract({c}, '^([0-9]+)(\\.0)?$', 1) AS INTEGER) END")


# Ratings every analysis reads: one row per event, isbn cleaned, rows
# without reader, book or value dropped.
CLEANED_CTE = f"""
cleaned_raw AS (
  SELECT event_id, user_id, {clean_sql('isbn')} AS isbn,
         CAST(rating AS DOUBLE) AS rating, loaded_at
  FROM (SELECT DISTINCT event_id, user_id, isbn, rating, loaded_at FROM book_ratings)
),
cleaned AS (
  SELECT * FROM cleaned_raw
  WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND rating IS NOT NULL
)"""

EXPLICIT_CTE = CLEANED_CTE + """,
explicit AS (SELECT event_id, user_id, isbn, rating FROM cleaned WHERE rating > 0)"""

FILTERED_CTE = EXPLICIT_CTE + """,
filtered AS (
  SELECT * FROM explicit
  WHERE user_id IN (SELECT user_id FROM explicit GROUP BY user_id HAVING count(*) >= 10)
    AND isbn IN (SELECT isbn FROM explicit GROUP BY isbn HAVING count(*) >= 10)
)"""

CATALOG_CTE = f"""
catalog AS (
  SELECT * FROM (
    SELECT {clean_sql('isbn')} AS isbn, {clean_sql('title')} AS title,
           {clean_sql('author')} AS author, {year_sql('year')} AS year,
           {clean_sql('publisher')} AS publisher
    FROM books)
  WHERE isbn IS NOT NULL AND title IS NOT NULL
)"""

# Filtered ratings and the cleaned catalogue together.
FILTERED_CATALOG_CTE = FILTERED_CTE + "," + CATALOG_CTE

# The most active reader of the filtered ratings (ties by user_id).
DEMO_CTE = """,
demo AS (
  SELECT user_id FROM filtered GROUP BY user_id
  ORDER BY count(*) DESC, user_id LIMIT 1
)"""


def histogram_sql(values_sql: str, bins: int, ctes: str = "") -> str:
    """Equal-width histogram of ``v`` over the rows of ``values_sql``.

    ``ctes`` are common table expressions that ``values_sql`` may use.
    """
    prefix = f"{ctes}," if ctes else ""
    return f"""
WITH {prefix}
vals AS ({values_sql}),
rng0 AS (SELECT min(CAST(v AS DOUBLE)) AS lo0, max(CAST(v AS DOUBLE)) AS hi0 FROM vals),
rng AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rng0),
edges AS (
  SELECT CAST(i AS INTEGER) AS bin,
         lo + CAST(i AS DOUBLE) * ((hi - lo) / {float(bins)}) AS lower,
         lo + CAST(i + 1 AS DOUBLE) * ((hi - lo) / {float(bins)}) AS upper
  FROM rng, range(0, {bins}) t(i)
)
SELECT e.bin, e.lower, e.upper,
       (SELECT count(*) FROM vals
        WHERE CAST(v AS DOUBLE) >= e.lower
          AND (CAST(v AS DOUBLE) < e.upper OR (e.bin = {bins - 1} AND CAST(v AS DOUBLE) <= (SELECT hi FROM rng)))
       ) AS n
FROM edges e
ORDER BY e.bin"""
