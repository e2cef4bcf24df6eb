"""Parameters for new readers of a trained factor model, without training it again.

With the books' parameters fixed, a reader's bias and factors are the solution of
a ridge regression.  Its normal equations are sums over the reader's ratings, so
they are added up in parts: a reader with very many ratings is dealt to several
tasks, and only the parts' sums meet.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.model import FACTORS_TYPE, FactorModel
from shelfwise.session import new_work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMS = "user_id long, n long, equations array<double>"


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of each run of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)])


def fold_in_users(ratings: DataFrame, model: FactorModel, strength: float = 0.1, part_rows: int = 65_536) -> DataFrame:
    """(user_id, n_ratings, bias, factors) of readers whom the model lacks, from ratings (event_id, user_id, isbn, rating).

    Minimizes the squared error of the reader's ratings of books that the model
    knows plus ``strength`` times the squared parameters.  Readers without such a
    rating are left out; values are rounded to 6 decimals.
    """
    spark, folder = ratings.sparkSession, new_work_dir(ratings.sparkSession, "fold-in")
    books = model.items.select("isbn", F.col("bias").alias("book_bias"), "factors")
    (ratings.join(model.users.select("user_id"), "user_id", "left_anti").join(books, "isbn")
     .select("user_id", F.xxhash64("event_id").alias("draw"), "factors",
             (F.col("rating") - F.lit(model.global_bias()) - F.col("book_bias")).alias("rest"))
     .write.parquet(f"{folder}/ratings"))
    known = spark.read.parquet(f"{folder}/ratings")
    known.groupBy("user_id").agg(F.ceil(F.count("*") / part_rows).alias("parts")).write.parquet(f"{folder}/parts")
    dealt = (known.join(spark.read.parquet(f"{folder}/parts"), "user_id").withColumn("part", F.expr("pmod(draw, parts)"))
             .repartition("user_id", "part").sortWithinPartitions("user_id", "part", "draw"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of each run of one reader's ratings: x x' and x y for x = (1, factors, y)."""
        for batch in batches:
            if not batch.num_rows:
                continue
            users = batch.column(0).to_numpy()
            factors = batch.column(1).flatten().to_numpy().reshape(len(users), -1).astype(np.float64)
            rows = np.column_stack((np.ones(len(users)), factors, batch.column(2).to_numpy()))
            found = [(users[low], high - low, (rows[low:high].T @ rows[low:high]).ravel()) for low, high in runs(users)]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*found), (pa.int64(), pa.int64(), pa.list_(pa.float64())))], ["user_id", "n", "equations"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, count, total = None, 0, None

        def row() -> pa.RecordBatch:
            size = int(len(total) ** 0.5)
            sums = total.reshape(size, size)[:-1]
            values = np.linalg.solve(sums[:, :-1] + strength * np.eye(size - 1), sums[:, -1]).round(6) + 0.0
            return pa.record_batch([pa.array([user], pa.int64()), pa.array([count], pa.int64()), pa.array(values[:1]),
                                    pa.array([values[1:].astype(np.float32)], pa.list_(pa.float32()))],
                                   ["user_id", "n_ratings", "bias", "factors"])

        for batch in batches:
            for name, n, equations in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if name != user:
                    if user is not None:
                        yield row()
                    user, count, total = name, 0, 0.0
                count, total = count + n, total + equations.values.to_numpy()
        if user is not None:
            yield row()

    sums = dealt.select("user_id", "factors", "rest").mapInArrow(add_up, SUMS)
    return (sums.repartition("user_id").sortWithinPartitions("user_id")
            .mapInArrow(solve, "user_id long, n_ratings long, bias double, factors array<float>"))


def with_new_users(model: FactorModel, folded: DataFrame) -> FactorModel:
    """The model with the folded-in readers added to its own, which stay as they are."""
    added = folded.select("user_id", "bias", F.col("factors").cast(FACTORS_TYPE).alias("factors"))
    return FactorModel(model.users.unionByName(added), model.items, model.meta)
