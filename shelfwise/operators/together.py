"""Sets of books that many readers like together, and the rules they give."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir


def frequent_sets(liked: DataFrame, min_readers: int = 20, min_percent: int = 2) -> tuple[DataFrame, int]:
    """((items, n_readers) of every frequent set, number of readers) from (user_id, isbn).

    A set is frequent if at least ``min_readers`` readers, and ``min_percent`` % of
    all, like all of it.  Books that are not frequent by themselves are dropped
    first, so even a reader of the whole catalogue has a short basket: no more than
    100 / ``min_percent`` times the mean basket can be left.  An FP-tree, dealt by
    book, finds the larger sets.
    """
    spark, folder = liked.sparkSession, new_work_dir(liked.sparkSession, "baskets")
    liked.select("user_id", "isbn").distinct().write.parquet(f"{folder}/liked")
    liked = spark.read.parquet(f"{folder}/liked")
    readers = liked.select("user_id").distinct().count()
    least = max(min_readers, -(-readers * min_percent // 100), 1)
    liked.groupBy("isbn").count().where(F.col("count") >= least).select("isbn").write.parquet(f"{folder}/books")
    (liked.join(spark.read.parquet(f"{folder}/books"), "isbn", "left_semi")
     .groupBy("user_id").agg(F.collect_list("isbn").alias("items")).write.parquet(f"{folder}/baskets"))
    baskets = spark.read.parquet(f"{folder}/baskets")
    # half a reader less, as the share is rounded up to readers again
    share = min(1.0, (least - 0.5) / max(1, baskets.count()))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    return found.where(F.col("freq") >= least).select(F.sort_array("items").alias("items"), F.col("freq").alias("n_readers")), readers


def association_rules(sets: DataFrame, readers: int) -> DataFrame:
    """One row per frequent set of two or more books and each book in it, as what the others lead to."""
    rules = sets.where(F.size("items") > 1).select("items", "n_readers", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    held = sets.select(F.col("items").alias("antecedent"), F.col("n_readers").alias("held"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n_readers").alias("alone"))
    confidence = F.col("n_readers") / F.col("held")
    return rules.join(held, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "n_readers", confidence.alias("confidence"),
        (confidence / (F.col("alone") / F.lit(readers))).alias("lift"))
