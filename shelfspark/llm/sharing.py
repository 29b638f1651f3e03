"""Objects that tasks share: models, vocabularies and test items of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def share(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object with its class, so executors need no copy of this
    package. The function returned gives it to a task; a worker unpacks it once
    and keeps it, with all that it has learnt, for its later tasks."""
    box = spark.sparkContext.broadcast([cloudpickle.dumps(value)])

    def get() -> T:
        held = box.value
        if isinstance(held[0], bytes):
            held[0] = pickle.loads(held[0])
        return held[0]

    return get
