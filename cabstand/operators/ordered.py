"""Running totals and exact quantiles for groups of any size.

A window function sorts each group in one task. These operators first range-partition groups into
blocks, so that a task sorts either one block or one summary row per block.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, floor, log1p, signum, when

from cabstand.functions.aggregates import row_count
from cabstand.operators.joins import join_lookup

BUCKETS_PER_LOG_UNIT = 2048


def log_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID, non-decreasing in finite ``value``; each spans about 0.05%."""
    return floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * BUCKETS_PER_LOG_UNIT
    )


def with_running_aggregates(
    df: DataFrame,
    aggregations: Mapping[str, tuple[Callable[[str], Column], str]],
    *,
    key: Sequence[str],
    order: str,
    block: Column,
) -> DataFrame:
    """Add cumulative aggregates per key, up to and including each row's ``order`` value.

    ``aggregations`` maps each output column to its function (sum, min or max) and input column.
    ``order`` must be non-null and ``block`` must be non-decreasing in it; keys known to be small
    may use a null block. Each block gets one carry-in row that aggregates all preceding blocks.
    """
    bucketed = df.withColumn("_block", block)
    agg_exprs = {value: agg_func(value) for agg_func, value in aggregations.values()}
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_rows = (
        bucketed.filter(col("_block").isNotNull())
        .groupBy(*key, "_block")
        .agg(*(expr.alias(value) for value, expr in agg_exprs.items()))
        .withColumns(
            {value: expr.over(preceding_window) for value, expr in agg_exprs.items()}
        )
    )
    running_window = Window.partitionBy(*key, "_block").orderBy(asc_nulls_first(order))
    return (
        bucketed.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_exprs[value].over(running_window)
                for name, (_, value) in aggregations.items()
            }
        )
        .filter(col(order).isNotNull())
        .drop("_block")
    )


def discrete_quantiles(
    counts: DataFrame, key: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact quantiles of a low-cardinality measure, such as whole seconds.

    The ``trips`` column of ``counts`` is the frequency of each value per key. The result has the
    key, its total ``trips`` (n) and, for each name in ``percentiles``, the value at rank
    ceil(n * percent / 100).
    """
    key_window = Window.partitionBy(*key)
    cumulative_counts = counts.select(
        *key,
        value,
        F.sum("trips").over(key_window.orderBy(value)).alias("_through"),
        F.sum("trips").over(key_window).alias("_n"),
    )
    return _select_quantiles(cumulative_counts, key, value, percentiles)


def continuous_quantiles(
    df: DataFrame, key: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Like ``discrete_quantiles``, but for high-cardinality values with one row per trip.

    The first pass counts rows per block to find the blocks that contain the quantiles. The second
    sorts only the distinct values in those blocks. Keys and values must not be null.
    """
    bucketed = df.select(*key, value, log_bucket(col(value)).alias("_block"))
    key_window = Window.partitionBy(*key)
    block_counts = (
        bucketed.groupBy(*key, "_block")
        .agg(row_count().alias("_size"))
        .select(
            "*",
            (F.sum("_size").over(key_window.orderBy("_block")) - col("_size")).alias(
                "_below"
            ),
            F.sum("_size").over(key_window).alias("_n"),
        )
    )
    contains_quantile = [
        (_percentile_rank(percent) - col("_below")).between(1, col("_size"))
        for percent in percentiles.values()
    ]
    quantile_blocks = block_counts.filter(reduce(operator.or_, contains_quantile)).drop(
        "_size"
    )
    block_window = Window.partitionBy(*key, "_block").orderBy(value)
    cumulative_counts = (
        join_lookup(bucketed, quantile_blocks, [*key, "_block"])
        .groupBy(*key, "_block", "_below", "_n", value)
        .agg(row_count().alias("_size"))
        .withColumn("_through", col("_below") + F.sum("_size").over(block_window))
    )
    return _select_quantiles(cumulative_counts, key, value, percentiles)


def _select_quantiles(
    cumulative_counts: DataFrame,
    key: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    quantiles = [
        F.min(when(col("_through") >= _percentile_rank(percent), col(value))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return cumulative_counts.groupBy(*key).agg(F.max("_n").alias("trips"), *quantiles)


def _percentile_rank(percent: int) -> Column:
    """Return ceil(n * percent / 100), using integer arithmetic to avoid floating-point error."""
    return F.expr(f"(_n * {int(percent)} + 99) div 100")
