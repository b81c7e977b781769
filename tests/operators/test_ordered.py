import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cabstand.operators.ordered import (
    continuous_quantiles,
    discrete_quantiles,
    with_running_aggregates,
)
from tests.comparing import assert_same_rows

PERCENTILES = {"low": 7, "median": 50, "top": 100}


@pytest.mark.parametrize("block", ["place div 7", "if(key = 0, place div 7, NULL)"])
def test_running_aggregates_match_single_window_per_key(spark, block):
    df = spark.range(900).selectExpr(
        "id % 3 AS key",
        "pmod(hash(id), 100) AS place",
        "nullif(hash(id, 1) % 5, 0) AS amount",
        "hash(id, 2) AS level",
    )
    aggregates = {"total": (F.sum, "amount"), "peak": (F.max, "level")}
    window = Window.partitionBy("key").orderBy("place")
    assert_same_rows(
        with_running_aggregates(
            df, aggregates, key=["key"], order="place", block=expr(block)
        ).collect(),
        df.select(
            "*", F.sum("amount").over(window), F.max("level").over(window)
        ).collect(),
    )


def test_quantiles_match_nearest_rank_values(spark):
    rng = Random(2)
    groups = {
        "single": [4.5],
        "tied": [0.0] * 93 + [1e-300] * 7,
        "close": [1 + step * 1e-12 for step in range(100)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(777)],
    }
    expected = [
        (
            key,
            len(values),
            *(sorted(values)[_place(values, p)] for p in PERCENTILES.values()),
        )
        for key, values in sorted(groups.items())
    ]
    pairs = [(key, value) for key, values in groups.items() for value in values]
    values_df = spark.createDataFrame(pairs, "key string, value double")
    count_rows = [(*pair, count) for pair, count in Counter(pairs).items()]
    counts_df = spark.createDataFrame(
        count_rows, "key string, value double, trips bigint"
    )
    assert (
        sorted(continuous_quantiles(values_df, ["key"], "value", PERCENTILES).collect())
        == expected
    )
    assert (
        sorted(discrete_quantiles(counts_df, ["key"], "value", PERCENTILES).collect())
        == expected
    )


def _place(values, percentile):
    return math.ceil(len(values) * percentile / 100) - 1
