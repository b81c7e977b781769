"""Results are unaffected by retries of tasks that fail near completion, e.g. on executor loss."""

import pytest
from pyspark import TaskContext
from cabstand.plans import archive, indexing, maps
from cabstand.session import default_settings
from cabstand.sources.search_index import FolderIndex
from cabstand.sources.tables import read_table
from tests.comparing import assert_matches_reference_sql


def inject_first_attempt_failure(df):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure that is made up for the test")

    return df.mapInArrow(yield_then_fail_first_attempt, df.schema)


@pytest.fixture
def flaky_table(spark, odd_data):
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        yield lambda table_name: inject_first_attempt_failure(
            read_table(spark, odd_data, table_name)
        )


def test_task_retries_do_not_inflate_pickup_density_totals(flaky_table, odd_data):
    density_df = maps.pickup_density(flaky_table("labeled_trips"))
    assert_matches_reference_sql(density_df, "pickup_grid", odd_data)


def test_task_retries_do_not_duplicate_documents_in_rebuilt_index(
    spark, flaky_table, odd_data, tmp_path
):
    index = FolderIndex(spark, str(tmp_path))
    indexing.rebuild_index(flaky_table("trip_file_lines"), index)
    assert_matches_reference_sql(index.read(), "rebuild_trip_index", odd_data)


def test_task_retries_do_not_duplicate_archived_trips(
    spark, flaky_table, odd_data, tmp_path
):
    monthly_archive = archive.MonthlyArchive(spark, str(tmp_path))
    monthly_archive.load(flaky_table("labeled_trips"))
    assert_matches_reference_sql(
        monthly_archive.manifest(), "archive_trips_by_month", odd_data
    )
