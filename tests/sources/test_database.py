from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from cabstand.sources.database import Database
from cabstand.sources.filesystem import unique_name
from tests.comparing import assert_same_rows, select

DAYS = [datetime(2024, 1, 1) + timedelta(days=day) for day in range(400)]


@pytest.fixture
def database(spark):
    return Database.of_session(spark)


@pytest.fixture
def table():
    return unique_name("numbers")


def test_replace_table_overwrites_existing_rows(spark, database, table):
    database.replace_table(table, spark.range(50))
    assert database.replace_table(table, spark.range(3)) == 3
    assert_same_rows(database.read_table(table).collect(), zip(range(3)))


def test_failed_replace_preserves_existing_table(spark, database, table):
    database.replace_table(table, spark.range(5))
    with pytest.raises(Exception, match="bad input"):
        database.replace_table(
            table, spark.range(1).selectExpr("int(raise_error('bad input')) id")
        )
    assert database.count(table) == 5


def test_load_is_retried_after_duplicate_inserts(spark, database, table, monkeypatch):
    counts = iter([7, 5])
    monkeypatch.setattr(Database, "count", lambda *_: next(counts))
    assert database.replace_table(table, spark.range(5)) == 5
    assert database.read_table(table).count() == 5


def test_readers_see_old_table_until_replace_completes(
    spark, database, table, monkeypatch
):
    database.replace_table(table, spark.range(5))
    observed_counts = []
    original_count = Database.count
    monkeypatch.setattr(
        Database,
        "count",
        lambda db, name: observed_counts.append(original_count(db, table))
        or original_count(db, name),
    )
    database.replace_table(table, spark.range(9), index_on="id")
    assert observed_counts == [5]
    assert database.ask(f"SELECT * FROM {table}").columns == ["id"]


@pytest.mark.parametrize(
    "kind, values",
    [
        ("int", [-(2**31), 2**31 - 1, *range(0, 400_000, 1000)]),
        ("bigint", [-(2**63), 2**63 - 1, *range(0, 400 * 2**50, 2**50)]),
        ("double", [-1e6, *(i / 4 for i in range(400))]),
        ("timestamp", [datetime(1900, 1, 1), datetime(9999, 12, 30), *DAYS]),
        ("date", [day.date() for day in DAYS]),
        ("string", ["", "x", *(f"id{i}" for i in range(400))]),
    ],
)
def test_partitioned_read_is_balanced_and_returns_nulls_and_extremes_once(
    spark, database, table, kind, values
):
    rows = list(zip([None, None, *values, values[-1]]))
    database.replace_table(table, spark.createDataFrame(rows, f"value {kind}"))
    result_df = database.read_query(f'SELECT "value" FROM {table}')
    assert_same_rows(result_df.collect(), rows)
    max_partition_rows = (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < len(rows) / 3
