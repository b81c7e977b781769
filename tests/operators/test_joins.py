import pytest
from pyspark.sql.functions import spark_partition_id

from cabstand.operators.joins import Lookup, join_lookup
from cabstand.operators.skew import is_hot_key
from cabstand.session import default_settings
from tests.comparing import assert_same_rows, get_physical_plan

NUM_ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the keys are 6 and a third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS key"
    return spark.range(0, NUM_ROWS, numPartitions=8).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "string(id) AS name")


def test_only_frequent_keys_are_hot(rows):
    assert {row.key for row in rows.filter(is_hot_key(rows, ["key"])).collect()} == {
        6,
        None,
    }


def test_small_lookup_is_broadcast(rows, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(join_lookup(rows, lookup, ["key"]))


def test_lookup_size_uses_uncompressed_string_size(spark):
    assert not Lookup.of(
        spark.range(100).selectExpr("id", "repeat('x', 700000)")
    ).is_small


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    salted_df = join_lookup(rows, lookup, ["key"], how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(salted_df.collect(), rows.join(lookup, "key", how).collect())


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_is_spread_across_partitions(spark, rows, lookup):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(rows, lookup, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        partition_counts = joined_df.filter("key = 6").groupBy("task").count().collect()
    assert max(row["count"] for row in partition_counts) <= NUM_ROWS / 3 / 2
