"""Aggregate and boolean expression helpers shared across reports."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit


def row_count() -> Column:
    """Count all rows, including those with nulls."""
    return count(lit(1))


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def mean_positive_duration() -> Column:
    """Return the mean of the positive trip durations."""
    return expr("avg(if(trip_duration > 0, trip_duration, NULL))")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return whether all of the named columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in column_names))
