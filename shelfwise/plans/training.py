"""Jobs that train the biased factor model and run the recommendation job.

Training results are not fixed numbers (ALS starts from random factors), so
these jobs have no reference SQL; tests check their laws instead: the model
beats the train-mean predictor on held-out ratings, MAE does not exceed
RMSE, and the precision and recall values are proportions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import (evaluate, factorization as fz, held_out, model as mf, prepare, profiling,
                                 ranking, recommend, split, tuning)
from shelfwise.plans.ranking import USER_HOLDOUT_SPLIT_SQL
from shelfwise.session import new_work_dir
from shelfwise.sources.files import write_result
from shelfwise.sources.tables import Tables

DEFAULT_RANK = 100
DEFAULT_EPOCHS = 20
DEFAULT_REG = 0.1


def _split(spark: SparkSession, data_dir: str) -> tuple:
    t = Tables(spark, data_dir)
    filtered = prepare.sparsity_filter(prepare.explicit_ratings(prepare.clean_ratings(t.book_ratings))
                                       .select(*prepare.RATING_COLUMNS))
    sides = split.user_holdout_split(filtered)
    path = new_work_dir(spark, "holdout")
    sides.write.parquet(path)
    sides = spark.read.parquet(path)
    train = sides.where(F.col("side") == "train").drop("side")
    test = sides.where(F.col("side") == "test").drop("side")
    return train, test


def fit_biased_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on the training side of the holdout; one row per parameter set."""
    train, _ = _split(spark, data_dir)
    model = fz.fit_biased_mf(train, DEFAULT_RANK, DEFAULT_EPOCHS, DEFAULT_REG)
    path = new_work_dir(spark, "mf_model")
    mf.save_model(model, path)
    return mf.model_entities(mf.read_model(spark, path), F.lit(None).cast("string"))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train MSE and test RMSE and MAE after 1, 5, 10, 15 and 20 passes."""
    train, test = _split(spark, data_dir)
    return fz.training_history(train, test, (1, 5, 10, 15, 20), DEFAULT_RANK, DEFAULT_REG)


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and MAE of the global mean, the book mean and the factor model."""
    train, test = _split(spark, data_dir)
    global_mean, book_mean = fz.mean_predictors(train, test)
    path = new_work_dir(spark, "compared_model")
    mf.save_model(fz.fit_biased_mf(train, DEFAULT_RANK, DEFAULT_EPOCHS, DEFAULT_REG), path)
    scored = mf.predict(test, mf.read_model(spark, path))
    parts = [evaluate.rating_errors(df).select(F.lit(name).alias("model"), "rmse", "mae")
             for name, df in (("global_mean", global_mean), ("book_mean", book_mean), ("mf", scored))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def recommendation_run(spark: SparkSession, data_dir: str, rank: int = DEFAULT_RANK,
                       epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """The recommendation job end to end; returns the six-row metrics table.

    Under a run folder it writes: the filtered ratings, profile and histogram
    tables, the popular-books CSV, the holdout, the fitted model tables, the
    demo reader's top-10 CSV and the metrics CSV.
    """
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "recommendation_run")

    # cleaned once; everything below reads the stored table
    prepare.clean_ratings(t.book_ratings).write.parquet(f"{out}/cleaned")
    cleaned = spark.read.parquet(f"{out}/cleaned")
    explicit = prepare.explicit_ratings(cleaned).select(*prepare.RATING_COLUMNS)
    prepare.sparsity_filter(explicit).write.parquet(f"{out}/filtered")
    filtered = spark.read.parquet(f"{out}/filtered")
    catalog = prepare.load_catalog(t.books)

    profiling.feedback_counts(cleaned).write.parquet(f"{out}/profile/feedback_counts")
    profiling.matrix_stats(explicit, filtered).write.parquet(f"{out}/profile/matrix_stats")
    profiling.describe_column(filtered, "rating").write.parquet(f"{out}/profile/describe_ratings")
    stats = profiling.item_stats(filtered).persist()
    per_user = filtered.groupBy("user_id").count()
    for name, values, col, bins in (("rating", filtered, "rating", 10),
                                    ("user_activity", per_user, "count", 50),
                                    ("item_activity", stats, "rating_count", 50),
                                    ("item_mean", stats, "avg_rating", 20)):
        profiling.equal_width_histogram(values, col, bins).write.parquet(f"{out}/profile/hist_{name}")

    scores = stats.where(F.col("rating_count") >= 20).withColumn(
        "popularity_score", F.col("avg_rating") * F.log1p("rating_count"))
    write_result(ranking.popular_books(scores, catalog, 20), f"{out}/popular_books")
    stats.unpersist()

    split.user_holdout_split(filtered).write.parquet(f"{out}/holdout")
    sides = spark.read.parquet(f"{out}/holdout")
    train = sides.where(F.col("side") == "train").drop("side")
    test = sides.where(F.col("side") == "test").drop("side")

    model = fz.fit_biased_mf(train, rank, epochs, DEFAULT_REG)
    mf.save_model(model, f"{out}/model")
    model = mf.read_model(spark, f"{out}/model")
    g = model.global_bias()

    scored_test = mf.predict(test, model, g).persist()
    errors = evaluate.rating_errors(scored_test)
    at_k = evaluate.precision_recall_at_k(evaluate.user_precision_recall(scored_test, (5, 10)), (5, 10))
    metrics = evaluate.metrics_table(errors, at_k)
    result = write_result(metrics, f"{out}/metrics")
    scored_test.unpersist()

    demo = ranking.demo_reader_id(filtered)
    recs = recommend.recommend_for_user(filtered, model, catalog, demo, 10, g)
    write_result(recs, f"{out}/recommendations")
    return result


def held_out_top_ten(spark: SparkSession, data_dir: str, rank: int = DEFAULT_RANK,
                     epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Quality of top-ten lists of all books on held-out ratings, by popularity and by the factor model.

    Writes the fitted model and both lists of every reader.
    """
    train, test = _split(spark, data_dir)
    out = new_work_dir(spark, "held_out_lists")
    mf.save_model(fz.fit_biased_mf(train, rank, epochs, DEFAULT_REG), f"{out}/model")
    readers = train.select("user_id").union(test.select("user_id")).distinct()
    held_out.popularity_lists(train, readers).write.parquet(f"{out}/popularity")
    held_out.model_lists(train, readers, mf.read_model(spark, f"{out}/model")).write.parquet(f"{out}/mf")
    held_out.relevant_books(train, test).write.parquet(f"{out}/relevant")
    relevant = spark.read.parquet(f"{out}/relevant")
    rows = [held_out.list_quality(spark.read.parquet(f"{out}/{name}"), relevant).select(F.lit(name).alias("model"), "*")
            for name in ("popularity", "mf")]
    return rows[0].unionByName(rows[1])


# the row of the popularity lists; the model's depends on its random start
HELD_OUT_POPULARITY_SQL = f"""WITH sides AS ({USER_HOLDOUT_SPLIT_SQL}),
train AS (SELECT * FROM sides WHERE side = 'train'),
seen AS (SELECT DISTINCT user_id, isbn FROM train),
relevant AS (SELECT DISTINCT user_id, isbn FROM sides WHERE side = 'test' AND rating >= 7 EXCEPT SELECT * FROM seen),
scores AS (SELECT isbn, avg(rating) * ln(1 + count(*)) AS score FROM train GROUP BY isbn HAVING count(*) >= 20),
lists AS (SELECT u.user_id, s.isbn FROM (SELECT DISTINCT user_id FROM relevant) u CROSS JOIN scores s
          ANTI JOIN seen ON seen.user_id = u.user_id AND seen.isbn = s.isbn
          QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY s.score DESC, s.isbn) <= 10),
per_reader AS (SELECT r.user_id, count(l.isbn) AS hits, count(*) AS relevant
               FROM relevant r LEFT JOIN lists l ON l.user_id = r.user_id AND l.isbn = r.isbn GROUP BY r.user_id)
SELECT 'popularity' AS model, count(*) AS n_readers, coalesce(avg(hits / 10), 0) AS precision,
       coalesce(avg(hits / relevant), 0) AS recall, coalesce(avg(CAST(hits > 0 AS INTEGER)), 0) AS hit_rate FROM per_reader"""


def tune_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of every size and regularization, and the test error of the best, which is saved."""
    train, test = _split(spark, data_dir)
    return tuning.tune_factor_model(train, test, new_work_dir(spark, "tuned_model"))[0]
