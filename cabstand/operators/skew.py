"""Hot key detection, so that skewed keys can be salted across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

HOT_KEY_ROWS = 2000
SAMPLE_FRACTION = 0.01

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000


def is_hot_key(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return a predicate matching the hot keys of ``df``, usable on any table with ``key_cols``.

    Hot keys are estimated from a sample. They affect only how work is partitioned, never the
    results.
    """
    key_hash = xxhash64(*key_cols)
    counts = (
        df.select(*key_cols)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("hash"))
        .count()
    )
    hot_keys = counts.filter(col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION).orderBy(
        desc("count")
    )
    return key_hash.isin([row.hash for row in hot_keys.take(MAX_HOT_KEYS)])


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key, equal to the shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
