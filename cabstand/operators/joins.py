"""Joins against lookup tables whose size depends on the data.

A lookup is materialized once and its size estimated. Small lookups are broadcast, which avoids
shuffling the other side regardless of skew. Larger ones use a sort-merge join with salted hot keys.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from cabstand.functions.aggregates import total
from cabstand.operators.skew import is_hot_key, get_salt_bucket_count
from cabstand.sources.workspace import materialize_with_metrics

BROADCAST_THRESHOLD_KEY = "spark.cabstand.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_NUMBER = 8
_BYTES_PER_ENTRY = 32


class Lookup(NamedTuple):
    """A materialized table with few rows per key that uses at most ``size`` bytes in memory."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Materialize ``df`` and estimate its size, for use in one or more joins."""
        table, metrics = materialize_with_metrics(
            df, size=total(estimate_row_bytes(df))
        )
        return cls(table, metrics["size"])

    @classmethod
    def large(cls, table: DataFrame) -> Lookup:
        """Wrap a materialized table that must never be broadcast."""
        return cls(table, sys.maxsize)

    @property
    def is_small(self) -> bool:
        threshold = self.table.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size <= int(threshold)

    def join_to(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join a possibly skewed ``df`` to this lookup. Supports inner and all left join types."""
        if self.is_small:
            return df.join(broadcast(self.table), list(join_keys), how)
        num_buckets = when(
            is_hot_key(df, join_keys), get_salt_bucket_count(df.sparkSession)
        ).otherwise(1)
        # Salt by partition id: stable across retries (unlike rand) and spreads duplicates (unlike a hash).
        salted_df = df.withColumn("_lane", spark_partition_id() % num_buckets)
        replicated_df = self.table.withColumn(
            "_lane", explode(sequence(lit(0), num_buckets - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*join_keys, "_lane"], how
        ).drop("_lane")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use lookup table."""
    return Lookup.of(lookup_df).join_to(df, join_keys, how)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table, for numeric, string and numeric array columns."""
    size = lit(_BYTES_PER_ENTRY + _BYTES_PER_NUMBER * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size += zeroifnull(octet_length(name))
        elif dtype.startswith("array"):
            size += zeroifnull(array_size(name)) * _BYTES_PER_NUMBER
    return size
