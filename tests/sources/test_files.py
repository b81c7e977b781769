from pathlib import Path

import pytest

from cabstand.operators.decode import cast_trip_types
from cabstand.schemas import SchemaMismatchError
from cabstand.session import default_settings
from cabstand.sources import csv_files, workspace
from cabstand.sources.tables import read_table, table_path, write_table
from cabstand.sources.versions import VersionedFolder, VersionedTable
from tests.building import make_df, trip
from tests.comparing import assert_same_rows


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "large 100%+.csv": [f"line {i}" for i in range(3000)],
        "small.csv": ["a", "", "b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual = csv_files.read_numbered_lines(spark, str(tmp_path)).collect()
    expected = [
        (name, *entry) for name, lines in files.items() for entry in enumerate(lines, 1)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_preserves_values(spark, tmp_path, header):
    rows = [
        trip(id=" İd,7 ", store_and_fwd_flag="a\\b", pickup_latitude=1 / 3e9),
        trip(id="#7", trip_duration=-(2**31)),
        dict.fromkeys(trip()),
    ]
    trips_df = cast_trip_types(make_df(spark, "labeled_trips", rows))
    path = str(tmp_path / "export")
    csv_files.write_trips(trips_df, path, header)
    reloaded_df = csv_files.read_trips(spark, path, header=header)
    assert set(reloaded_df.collect()) == set(trips_df.collect())


def test_write_table_converts_typed_trips_to_storage_schema(spark, tmp_path):
    raw_df = make_df(spark, "labeled_trips", [trip()])
    write_table(cast_trip_types(raw_df), str(tmp_path), "labeled_trips")
    assert (
        read_table(spark, str(tmp_path), "labeled_trips").collect() == raw_df.collect()
    )


def test_read_table_reports_all_schema_mismatches(spark, tmp_path):
    spark.range(1).write.parquet(table_path(str(tmp_path), "labeled_trips"))
    with pytest.raises(
        SchemaMismatchError, match="id should be string but is bigint.*is missing"
    ):
        read_table(spark, str(tmp_path), "labeled_trips")


def test_failed_replace_preserves_existing_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('stopped midway')) id"
            )
        )
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert table.read().count() == 5


def test_only_one_concurrent_writer_commits(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), folder.new_version(), folder.new_version() as first_to_commit:
        first_to_commit.notes["writer"] = "faster"
    assert [version.notes for version in folder.history()] == [{"writer": "faster"}]


def test_materialized_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope():
        file = Path(
            workspace.materialize(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()
