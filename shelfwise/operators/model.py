"""The biased matrix-factorization model as tables, and scoring with it.

A model is three tables keyed by original ids: readers ``(user_id, bias,
factors)``, books ``(isbn, bias, factors)`` and one row of metadata
``(model_name, global_bias, n_factors)``.  A prediction is

    global_bias + user bias + book bias + dot(user factors, book factors)

where a reader or book without a model row contributes zeros.  Scoring is
two left joins and a dot product written with ``zip_with`` and
``aggregate``, so it stays inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACTORS_TYPE = T.ArrayType(T.FloatType())


@dataclass
class FactorModel:
    users: DataFrame   # user_id bigint, bias double, factors array<float>
    items: DataFrame   # isbn string, bias double, factors array<float>
    meta: DataFrame    # model_name string, global_bias double, n_factors int

    def global_bias(self) -> float:
        """The model's global bias (a scalar read from the one-row metadata)."""
        return float(self.meta.select("global_bias").first()[0])


def load_model(reader_factors: DataFrame, book_factors: DataFrame,
               model_meta: DataFrame) -> FactorModel:
    return FactorModel(reader_factors.select("user_id", "bias", "factors"),
                       book_factors.select("isbn", "bias", "factors"),
                       model_meta.select("model_name", "global_bias", "n_factors"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays, summed in double; null arrays give 0."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return F.coalesce(total, F.lit(0.0))


def predict(rows: DataFrame, model: FactorModel, global_bias: float | None = None,
            out_col: str = "prediction") -> DataFrame:
    """Add the unclipped model score of each (user_id, isbn) row."""
    g = model.global_bias() if global_bias is None else global_bias
    users = model.users.select("user_id", F.col("bias").alias("_bu"), F.col("factors").alias("_pu"))
    items = model.items.select("isbn", F.col("bias").alias("_bi"), F.col("factors").alias("_qi"))
    score = (F.lit(float(g)) + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bi", F.lit(0.0))
             + dot(F.col("_pu"), F.col("_qi")))
    return (rows.join(users, "user_id", "left").join(items, "isbn", "left")
            .withColumn(out_col, score)
            .select(*rows.columns, out_col))


def model_summary(model: FactorModel) -> DataFrame:
    """Readers, books, factors and parameter count (users + items) * (k + 1) + 1."""
    n_users = model.users.agg(F.count(F.lit(1)).alias("n_users"))
    n_items = model.items.agg(F.count(F.lit(1)).alias("n_items"))
    meta = model.meta.select("n_factors")
    out = n_users.crossJoin(n_items).crossJoin(meta)
    return out.select(
        "n_users", "n_items", F.col("n_factors").cast("int").alias("n_factors"),
        ((F.col("n_users") + F.col("n_items")) * (F.col("n_factors").cast("bigint") + 1) + 1)
        .alias("n_params"))


def save_model(model: FactorModel, path: str) -> None:
    """Write the three model tables as Parquet under ``path``."""
    model.users.write.mode("overwrite").parquet(f"{path}/reader_factors")
    model.items.write.mode("overwrite").parquet(f"{path}/book_factors")
    model.meta.write.mode("overwrite").parquet(f"{path}/model_meta")


def read_model(spark: SparkSession, path: str) -> FactorModel:
    """Read a model written by :func:`save_model`."""
    return load_model(spark.read.parquet(f"{path}/reader_factors"),
                      spark.read.parquet(f"{path}/book_factors"),
                      spark.read.parquet(f"{path}/model_meta"))


def model_entities(model: FactorModel, global_id: Column | None = None) -> DataFrame:
    """One table of all parameters: entity 'user', 'book' and one 'global' row."""
    empty = F.array().cast(FACTORS_TYPE)
    users = model.users.select(F.lit("user").alias("entity"), F.col("user_id").cast("string").alias("id"),
                               F.col("bias").cast("double").alias("bias"),
                               F.col("factors").cast(FACTORS_TYPE).alias("factors"))
    items = model.items.select(F.lit("book").alias("entity"), F.col("isbn").alias("id"),
                               F.col("bias").cast("double").alias("bias"),
                               F.col("factors").cast(FACTORS_TYPE).alias("factors"))
    gid = F.col("model_name") if global_id is None else global_id
    meta = model.meta.select(F.lit("global").alias("entity"), gid.cast("string").alias("id"),
                             F.col("global_bias").cast("double").alias("bias"), empty.alias("factors"))
    return users.unionByName(items).unionByName(meta)
