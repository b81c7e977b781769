"""Filters that limit a scan of stored history to the rows relevant to a micro-batch.

They are pushed down to Parquet, which skips non-matching pages if the table is clustered by the
same columns. Each matches a superset of the requested rows, so data skipping never affects results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

# An IN list is pushed down to Parquet as a chain of comparisons, which must not nest too deeply.
MOST_LISTED_KEYS = 2000
KEYS_PER_IN_LIST = 200


def build_key_filter(keys: DataFrame) -> Column:
    """Build an IN filter from single-column ``keys``, or match all rows if there are too many."""
    key_values = [key for (key,) in keys.take(MOST_LISTED_KEYS + 1)]
    return (
        _is_in(keys.columns[0], key_values)
        if len(key_values) <= MOST_LISTED_KEYS
        else lit(True)
    )


def build_lookback_filter(
    rows: DataFrame, key: str, since: Column, time_column: str
) -> Column:
    """Build a filter for each ``key`` in ``rows`` with ``time_column`` at or after its ``since``.

    ``since`` is in epoch microseconds. The keys with the longest lookback, which come from late
    messages, are listed explicitly. All other keys share one short time range.
    """
    lower_bounds = rows.groupBy(key).agg(F.min(since).alias("since"))
    oldest_bounds = lower_bounds.orderBy("since").take(MOST_LISTED_KEYS + 1)
    if not oldest_bounds:
        return lit(False)
    earliest, latest = (
        timestamp_micros(lit(oldest_bounds[index].since)) for index in (0, -1)
    )
    key_filter = _is_in(key, [row[key] for row in oldest_bounds]) & (
        col(time_column) >= earliest
    )
    return (
        key_filter
        if len(oldest_bounds) <= MOST_LISTED_KEYS
        else key_filter | (col(time_column) >= latest)
    )


def _is_in(column: str, values: list) -> Column:
    predicate = lit(False)
    for start in range(0, len(values), KEYS_PER_IN_LIST):
        predicate |= col(column).isin(values[start : start + KEYS_PER_IN_LIST])
    return predicate
