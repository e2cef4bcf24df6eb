"""Objects that all tasks of a worker share."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


def share(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object; tasks call the result to get it.

    The object travels with its class, so executors need not have this package.  A
    worker builds it once and keeps it from task to task, with the caches it filled.
    """
    box = spark.sparkContext.broadcast([cloudpickle.dumps(value)])

    def get() -> Value:
        held = box.value
        if isinstance(held[0], bytes):
            held[0] = cloudpickle.loads(held[0])
        return held[0]

    return get
