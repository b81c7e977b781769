"""Test the persisted outputs of batch jobs and their behaviour on reruns."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from cabstand.plans import indexing, search
from cabstand.plans.archive import TripUpsertTable, MonthlyArchive
from cabstand.sources.csv_files import read_trips
from cabstand.sources.tables import read_table
from cabstand.sources.versions import VersionedFolder
from tests.building import HEADER, make_file_lines, make_df, line, trip
from tests.comparing import assert_same_rows, select

FEBRUARY_TIMESTAMP = "2024-02-10 12:00:00"


def get_file_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in Path(directory).iterdir()}


def test_reload_month_leaves_other_partitions_unchanged(spark, tmp_path):
    archive = MonthlyArchive(spark, str(tmp_path))
    trips = [
        trip(),
        trip(pickup_datetime=FEBRUARY_TIMESTAMP),
        trip(pickup_datetime="2024-02-31 00:00:00"),
    ]
    archive.load(make_df(spark, "labeled_trips", trips))
    march_mtimes = get_file_mtimes(archive.month_paths()["2024-03"])

    archive.reload_month(make_df(spark, "labeled_trips", trips * 3), "2024-02")
    counts = dict(archive.manifest().select("pickup_month", "trips").collect())
    assert counts == {"2024-02": 3, "2024-03": 1, "unknown": 1}
    assert get_file_mtimes(archive.month_paths()["2024-03"]) == march_mtimes
    assert archive.read("2024-02").count() == 3

    archive.reload_month(make_df(spark, "labeled_trips", [trip()]), "2024-02")
    assert set(archive.month_paths()) == {"2024-03", "unknown"}


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = TripUpsertTable(spark, str(tmp_path))
    csv_lines = [
        HEADER,
        line(id="a", trip_duration=1),
        line(id=" a", trip_duration=None),
        line(id="c"),
    ]
    lines_df = make_df(
        spark,
        "trip_file_lines",
        make_file_lines("x.csv", [*csv_lines, "cut,off", line(id=" ")]),
    )
    table.merge(
        lines_df,
        into=make_df(spark, "labeled_trips", [trip(id=trip_id) for trip_id in "aabb"]),
    )
    merged_rows = table.read().select("id", "trip_duration", "outcome").collect()
    unchanged_rows = [("b", 600, "kept")] * 2
    assert_same_rows(
        merged_rows, [("a", None, "updated"), *unchanged_rows, ("c", 600, "inserted")]
    )
    rejected_rows = table.refused().select("file_name", "line_no", "reason").collect()
    assert_same_rows(
        rejected_rows, [("x.csv", 5, "field_count"), ("x.csv", 6, "no_id")]
    )

    rows_before = table.read().drop("outcome").collect()
    with pytest.raises(Exception, match="stopped midway"):
        table.merge(
            lines_df.withColumn("line_no", raise_error("stopped midway").cast("bigint"))
        )
    assert_same_rows(table.read().drop("outcome").collect(), rows_before)
    table.merge(lines_df)
    assert_same_rows(table.read().drop("outcome").collect(), rows_before)


def test_small_merge_rewrites_only_affected_files(spark, tmp_path):
    def make_lines_df(*ids):
        return make_df(
            spark,
            "trip_file_lines",
            make_file_lines("x.csv", [line(id=trip_id) for trip_id in ids]),
        )

    table = TripUpsertTable(spark, str(tmp_path), file_rows=10)
    table.merge(
        make_lines_df("id3"),
        into=make_df(spark, "labeled_trips", [trip(id=f"id{n}") for n in range(100)]),
    )
    files_before = table.files()
    table.merge(make_lines_df("id50", "new"))
    assert len(files_before) >= 10 and len(set(files_before) - set(table.files())) == 1
    outcomes = {f"id{n}": "kept" for n in range(100)} | {
        "id50": "updated",
        "new": "inserted",
    }
    assert_same_rows(table.read().select("id", "outcome").collect(), outcomes.items())
    table.merge(make_lines_df("newer"))
    assert table.read().count() == 102
    assert VersionedFolder(spark, str(tmp_path)).obsolete(keep=1) == []


def test_json_documents_round_trip(spark, any_data):
    columns = (
        "id",
        "vendor_id",
        "passenger_count",
        "store_and_fwd_flag",
        "trip_duration",
    )
    query = f"""
        SELECT [pickup_longitude, pickup_latitude], [dropoff_longitude, dropoff_latitude],
            pickup_datetime::DATE::TEXT, dropoff_datetime::DATE::TEXT, {", ".join(columns)}
        FROM typed_records WHERE origin = 'labeled_trips'
    """
    expected = Counter()
    for pickup, dropoff, *values in select(any_data, query):
        points = {"pickup_location": pickup, "dropoff_location": dropoff}
        points = {
            name: point for name, point in points.items() if point != [None, None]
        }
        fields = dict(zip(["pickup_datetime", "dropoff_datetime", *columns], values))
        invalid_field = next(
            (name for name, point in points.items() if _is_invalid_coordinate(*point)),
            None,
        )
        document = {
            name: value for name, value in fields.items() if value is not None
        } | points
        expected[
            fields["id"],
            invalid_field,
            None if invalid_field else _to_canonical_json(document),
        ] += 1

    json_rows = indexing.index_json_documents(spark, any_data).collect()
    actual = [
        (*row[:2], row.doc and _to_canonical_json(json.loads(row.doc)))
        for row in json_rows
    ]
    assert Counter(actual) == expected


@pytest.mark.parametrize("searches", [search.DEFAULT_SEARCHES, ("n", "", "id0 KÖP")])
def test_index_search_matches_full_scan(spark, odd_data, tmp_path, searches):
    trips_df = read_table(spark, odd_data, "labeled_trips")
    index = search.PrefixIndex(spark, str(tmp_path))
    index.build(trips_df)
    expected_df = search.run_searches(search.build_text_documents(trips_df), searches)
    assert_same_rows(index.search(searches).collect(), expected_df.collect())


@pytest.mark.parametrize("trips", [1000, 3000])
def test_index_file_sizes_stay_bounded_as_trip_count_grows(
    spark, tmp_path, monkeypatch, trips
):
    monkeypatch.setattr(search, "POSTINGS_PER_TASK", 1000)
    monkeypatch.setattr(search, "DOCUMENTS_PER_FILE", 100)
    ids = ["id777777" if i % 5 == 0 else f"id{i:06}" for i in range(trips)]
    index = search.PrefixIndex(spark, str(tmp_path))
    index.build(make_df(spark, "labeled_trips", [trip(id=trip_id) for trip_id in ids]))

    postings_tables = [
        pq.read_table(file) for file in sorted(index.postings().inputFiles())
    ]
    assert max(map(len, postings_tables)) <= 1500
    keys = [
        (row["gram"], row["doc_no"])
        for table in postings_tables
        for row in table.to_pylist()
    ]
    assert keys == sorted(keys)
    counts = Counter(gram for gram, _ in keys)
    assert (counts["id"], counts["id777777"]) == (trips, trips // 5)
    assert (
        max(len(pq.read_table(file)) for file in index.documents().inputFiles()) <= 100
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


@pytest.mark.parametrize(
    "ids, counts",
    [
        ([], {}),
        ([None, None], {}),
        ([None, "", "x", "ab abc AB", "ab abc AB", "ab"], {"ab": 3, "abc": 2}),
    ],
    ids=["no trips", "no text", "blanks and repeats"],
)
def test_ngram_document_frequency_counts_each_row_once(spark, tmp_path, ids, counts):
    trips = [
        trip(id=trip_id, store_and_fwd_flag=None, pickup_datetime=None)
        for trip_id in ids
    ]
    index = search.PrefixIndex(spark, str(tmp_path))
    index.build(make_df(spark, "labeled_trips", trips))
    assert dict(index.gram_counts().select("gram", "docs").collect()) == counts
    assert index.documents().count() == len(ids)


def _is_invalid_coordinate(longitude, latitude):
    return None in (longitude, latitude) or abs(longitude) > 180 or abs(latitude) > 90


def _to_canonical_json(document):
    return json.dumps(document, sort_keys=True)
