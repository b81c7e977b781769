"""General-purpose row operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    inline,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from cabstand.sources.filesystem import StoragePath

MIN_SPLIT_BYTES = 4 * 2**20


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so expensive columns are evaluated only once.

    Spark pushes an ordinary filter below the projections it depends on and inlines their
    expressions, so every reference to a decoded field would split and parse the line again.
    A generator that yields zero or one row is not pushed down.
    """
    filter_generator = explode(when(condition, array(lit(True))))
    return rows.select("*", filter_generator.alias("_kept")).drop("_kept")


def latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key.

    Unlike a ranking window, this uses map-side aggregation, so hot keys do not cause skew.
    """
    payload = struct(*(name for name in rows.columns if name not in key_cols))
    latest = rows.groupBy(*key_cols).agg(
        max_by(payload, struct(*order_cols)).alias("latest")
    )
    return latest.select(*key_cols, "latest.*")


def create_literal_df(
    spark: SparkSession, values: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows and a DDL schema, without Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in values]
    )
    parsed = from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too small to give each core a split."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < cores:
        return rows
    input_bytes = sum(StoragePath(spark, unquote(file)).size() for file in files)
    return rows.repartition(cores) if input_bytes < cores * MIN_SPLIT_BYTES else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
