"""Admission control that limits concurrent model fits to the available executor memory.

A tree learner caches every row with a per-tree count and scans that cache once per level. Data that
does not fit in memory spills to disk, and the serialisation and I/O cost more than the level itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.ml import Estimator
from pyspark.sql import SparkSession

from cabstand.session import executor_heap_bytes

FIT_MEMORY_SETTING = "spark.cabstand.fitMemoryBytes"

# Spark can use just under 0.6 of the heap for caching, and the training data needs part of that.
HEAP_SHARE = 0.5

_BYTES_PER_ROW = 96
_BYTES_PER_ARRAY = 20
_BYTES_PER_TREE = 4
_NODE_ID_LEVELS = 3

_reservations: list[int] = []
_memory_released = Condition()


@contextmanager
def admitted(spark: SparkSession, learner: Estimator, rows: int) -> Iterator[Estimator]:
    """Wait for enough memory to fit ``learner`` on ``rows`` rows, and reserve it until exit.

    Yields the learner to fit, with ``cacheNodeIds`` disabled if it would exceed the memory budget.
    A fit that still exceeds the budget runs alone. Neither affects the fitted model.
    """
    configured_bytes = spark.conf.get(FIT_MEMORY_SETTING, None)
    budget = int(configured_bytes or HEAP_SHARE * executor_heap_bytes(spark))
    if estimate_cache_bytes(learner, rows) > max(budget, 0):
        learner = learner.copy({learner.cacheNodeIds: False})
    required_bytes = estimate_cache_bytes(learner, rows)
    with _memory_released:
        _memory_released.wait_for(
            lambda: not _reservations or sum(_reservations) + required_bytes <= budget
        )
        _reservations.append(required_bytes)
    try:
        yield learner
    finally:
        with _memory_released:
            _reservations.remove(required_bytes)
            _memory_released.notify_all()


def estimate_cache_bytes(learner: Estimator, rows: int) -> int:
    """Estimate the bytes ``learner`` caches on the executors when fitted on ``rows`` rows."""
    if not learner.hasParam("cacheNodeIds"):
        return 0
    num_trees = learner.getNumTrees() if learner.hasParam("numTrees") else 1
    num_arrays = 1 + _NODE_ID_LEVELS * learner.getCacheNodeIds()
    return rows * (
        _BYTES_PER_ROW + num_arrays * (_BYTES_PER_ARRAY + num_trees * _BYTES_PER_TREE)
    )
