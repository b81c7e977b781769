"""End-to-end CLI tests that chain commands into typical workflows, starting from CSV files."""

import shlex
from pathlib import Path

import pytest

from cabstand import cli
from cabstand.cli.arguments import open_index, open_topic
from cabstand.schemas import UNLABELED
from cabstand.session import default_settings
from cabstand.sources.search_index import ElasticsearchIndex
from cabstand.sources.topics import KafkaTopic
from tests.building import HEADER, line, request

NUM_TRIPS = 120
AVAILABLE_NOW_ARGS = "--checkpoint {out}/checkpoint --trigger available-now"


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write CSV files of labeled and unlabeled trips and publish each to its own topic."""
    input_dir = tmp_path_factory.mktemp("inputs")
    trips = [
        {
            "id": f"id{i}",
            "dropoff_latitude": 37.61 + i / 1000,
            "trip_duration": 100 + 10 * i,
        }
        for i in range(NUM_TRIPS)
    ]
    (input_dir / "train.csv").write_text(
        "\n".join([HEADER, *(line(**trip) for trip in trips)])
    )
    unlabeled_lines = [",".join(UNLABELED.names), *(request(**trip) for trip in trips)]
    (input_dir / "test.csv").write_text("\n".join(unlabeled_lines))
    for command in (
        f"publish-files --input {input_dir}/train.csv --topic {input_dir}/topics#trips",
        f"publish-trips --input {input_dir}/test.csv --layout unlabeled --topic {input_dir}/topics#asks",
    ):
        cli.run(spark, cli.build_parser().parse_args(command.split()))
    return input_dir


@pytest.fixture
def run(spark, inputs, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""
    placeholders = {
        "out": tmp_path,
        "train": inputs / "train.csv",
        "test": inputs / "test.csv",
        "trips": f"{inputs}/topics#trips",
        "requests": f"{inputs}/topics#asks",
    }

    def run_command(command):
        cli.run(
            spark,
            cli.build_parser().parse_args(shlex.split(command.format(**placeholders))),
        )
        return capsys.readouterr().out.strip()

    return run_command


def test_load_is_idempotent_and_table_can_be_queried_and_copied(spark, run, tmp_path):
    for _ in range(2):
        assert run("load --input {train} --table loaded") == f"loaded {NUM_TRIPS} rows"
    long_trips_sql = """'SELECT "id" FROM loaded WHERE "trip_duration" >= 700'"""
    run(f"query --sql {long_trips_sql} --output {{out}}/long")
    assert spark.read.parquet(f"{tmp_path}/long").count() == NUM_TRIPS / 2
    copy_path = run(
        "copy-table --table loaded --range-column trip_duration --output {out}/copy"
    )
    assert spark.read.parquet(copy_path).count() == NUM_TRIPS


def test_load_by_header_handles_reordered_columns_and_custom_separator(
    spark, run, tmp_path
):
    (tmp_path / "moved.csv").write_text(
        'Trip_Duration |extra|"vendor_id"|id|id\n7|x|2|"a|b,c"|other'
    )
    table_path = run(
        "load-by-header --input {out}/moved.csv --separator | --table {out}/table"
    )
    loaded_df = spark.read.parquet(table_path).select(
        "id", "vendor_id", "trip_duration", "passenger_count"
    )
    assert loaded_df.collect() == [("a|b,c", 2, 7, None)]
    input_args = "--input {out}/moved.csv --separator | --columns header"
    assert "|14 " in run(
        f"sql {input_args} --sql 'SELECT vendor_id * trip_duration FROM trips'"
    )


def test_save_and_score_with_tuning_run(spark, run, tmp_path):
    for _ in range(2):
        run(
            "save-tuning-run --input {train} --model {out}/run --trees 2 --depths 1 3 --folds 2"
        )
    run("score-with-run --input {test} --model {out}/run --output {out}/scored")
    has_best_depth = "max_depth = if(mean_rmses[0] <= mean_rmses[1], 1, 3)"
    assert (
        spark.read.parquet(f"{tmp_path}/scored").filter(has_best_depth).count()
        == NUM_TRIPS
    )
    assert f"{tmp_path}/run/v1_" in run("list-obsolete --table {out}/run --keep 1")


def test_import_report_archive_and_merge(run):
    assert "test.csv" in run("check-files --input {test}")
    assert "test.csv" not in run("check-files --input {test} --layout unlabeled")
    run("import-trips --input {train} --data {out}")
    assert f"|{NUM_TRIPS} " in run("report profile_trips --data {out}")
    trips_path = "{out}/labeled_trips.parquet"
    assert "2024-03" in run(
        f"archive --input {trips_path} --format parquet --archive {{out}}/archive"
    )
    merge_output = run(
        f"merge --input {{train}} --table {{out}}/all --start-from {trips_path}"
    )
    assert f"updated|{NUM_TRIPS}" in merge_output


def test_sql_command_registers_trip_functions(run):
    weekdays_sql = "SELECT DISTINCT switch_tr(dayofweek(pickup_datetime)) FROM trips"
    assert "Pazartesi" in run(f"sql --input {{train}} --sql '{weekdays_sql}'")


def test_export_index_and_search(spark, run, tmp_path):
    (csv_path,) = Path(
        run("export --input {train} --output {out}/subset --records 2")
    ).glob("*.csv")
    assert [csv_line[:4] for csv_line in csv_path.read_text().splitlines()] == [
        "id0,",
        "id1,",
    ]
    assert "seconds" in run("rebuild-index --input {train} --index {out}/flat")
    assert open_index(spark, f"{tmp_path}/flat").read().count() == NUM_TRIPS
    json_dir = run("render-json --input {train} --output {out}/json")
    assert spark.read.json(f"{json_dir}/documents").count() == NUM_TRIPS
    run("index-prefixes --input {train} --index {out}/prefixes")
    assert "|11 " in run("search --index {out}/prefixes --text 'ID11 mart'")


def test_training_to_serving_workflow(spark, run, tmp_path):
    run(
        "train --input {train} --model {out}/model --feature-model {out}/scaling --seed 1"
    )
    assert (
        run("score --input {test} --model {out}/model --table etas")
        == f"scored {NUM_TRIPS} trips"
    )
    run("release --model {out}/model --registry {out}/registry")
    assert "promoted" in run(
        "retrain --input {train} --registry {out}/registry --depth 3"
    )
    model_args_by_command = {
        "route": "--model {out}/model --feature-model {out}/scaling",
        "serve": "--registry {out}/registry",
    }
    for command, model_args in model_args_by_command.items():
        stream_args = AVAILABLE_NOW_ARGS.replace(
            "/checkpoint", f"/{command}-checkpoint"
        )
        topic_args = (
            f"--requests {{requests}} --target {{out}}/{command} --long-topic long"
        )
        run(f"{command} {model_args} {topic_args} {stream_args}")
        routed_df = open_topic(spark, f"{tmp_path}/{command}").read()
        topic_counts = dict(routed_df.groupBy("topic").count().collect())
        assert (
            set(topic_counts) == {"long", "trip-dur-lt700"}
            and sum(topic_counts.values()) == NUM_TRIPS
        )
    monitor_args = "--requests {requests} --trips {trips} --registry {out}/registry"
    run(f"monitor-errors {monitor_args} --output {{out}}/errors {AVAILABLE_NOW_ARGS}")
    assert f"2024-03-11 |{NUM_TRIPS} " in run("snapshot --table {out}/errors/totals")


def test_registry_can_be_initialized_from_exported_tables(run, empty_data):
    release_output = run(
        f"release --model {empty_data} --format tables --registry {{out}}/registry"
    )
    assert release_output.startswith("version 1 is serving")


@pytest.mark.parametrize(
    "command",
    ["train-scaling", "train-classifier", "tune --trees 2 3 --depths 2 --folds 2"],
)
def test_training_command_saves_model(run, tmp_path, command):
    run(f"{command} --input {{train}} --model {{out}}/model")
    assert list(tmp_path.glob("model/v1_*/stages"))


@pytest.mark.parametrize(
    "command, table, rows",
    [
        ("upsert --source {trips}", "", NUM_TRIPS),
        ("validate --source {trips} --quarantine {out}/held", "", NUM_TRIPS),
        ("rollup --kind demand --source {requests}", "", 4),
        ("corrected-rollup --source {trips}", "/totals", 1),
        ("close-hours --source {trips} --wait 5", "/open", 1),
        ("track-sessions --source {trips} --pause 30", "", 0),
        ("match-requests --requests {requests} --trips {trips}", "/matches", NUM_TRIPS),
        ("refresh-model --requests {requests} --trips {trips}", "/scored", NUM_TRIPS),
    ],
)
def test_streaming_table_snapshot_has_expected_row_count(
    spark, run, tmp_path, command, table, rows
):
    run(f"{command} --output {{out}}/kept {AVAILABLE_NOW_ARGS}")
    run(f"snapshot --table {{out}}/kept{table} --output {{out}}/snapshot")
    assert spark.read.parquet(f"{tmp_path}/snapshot").count() == rows


@pytest.mark.parametrize(
    "command",
    [
        "tail --source {trips} --output {out}/sent",
        "republish --source {trips} --target {out}/sent#calendar --layout csv",
        "drop-resent --source {trips} --target {out}/sent#distinct",
        "request-features --requests {requests} --output {out}/sent",
    ],
)
def test_append_only_stream_writes_all_rows(spark, run, tmp_path, command):
    run(f"{command} {AVAILABLE_NOW_ARGS}")
    assert spark.read.parquet(f"{tmp_path}/sent").count() == NUM_TRIPS


@pytest.mark.parametrize(
    "command",
    ["watch-files --output {out}/sent", "feed-topic --target {out}/sent#trips"],
)
def test_export_can_be_replayed(spark, run, tmp_path, command):
    landing_dir = run("export --input {train} --output {out}/landing --records 5")
    run(f"{command} --input {landing_dir} {AVAILABLE_NOW_ARGS}")
    assert spark.read.parquet(f"{tmp_path}/sent").count() == 5


def test_published_trips_are_written_to_live_index(spark, run, tmp_path):
    run(f"feed-index --source {{trips}} --index {{out}}/live {AVAILABLE_NOW_ARGS}")
    assert open_index(spark, f"{tmp_path}/live").read().count() == NUM_TRIPS


def test_cluster_urls_resolve_with_options_from_session_config(spark):
    settings = {"spark.cabstand.kafka.startingOffsets": "earliest"}
    with default_settings(spark, settings):
        topic = open_topic(spark, "kafka://a.example:9092/trips")
    assert topic == KafkaTopic(
        spark, "a.example:9092", "trips", {"startingOffsets": "earliest"}
    )
    index = open_index(spark, "https://search.example:9200/trips")
    assert index == ElasticsearchIndex(spark, "https://search.example:9200", "trips")
