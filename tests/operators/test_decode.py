import pytest
from pyspark.sql.functions import col

from cabstand.operators import decode
from cabstand.operators.rows import filter_without_pushdown
from cabstand.schemas import LABELED
from cabstand.sources.tables import read_table
from cabstand.streaming.documents import build_geo_documents
from tests.building import (
    HEADER,
    make_file_lines,
    make_df,
    line,
    message,
    request,
    trip,
)
from tests.comparing import get_physical_plan, records


def test_lines_messages_and_stored_rows_decode_to_same_trip(spark):
    stored_df = decode.cast_trip_types(make_df(spark, "labeled_trips", [trip()]))
    lines_df = make_df(
        spark, "trip_file_lines", make_file_lines("a.csv", [HEADER, "", line()])
    )
    messages_df = make_df(spark, "trip_messages", [message(line(), 0)])
    for decoded_df in (
        decode.decode_lines(lines_df),
        decode.decode_messages(messages_df),
    ):
        assert records(decoded_df.select(*LABELED.names)) == records(stored_df)
    assert records(decode.cast_trip_types(stored_df)) == records(stored_df)


def test_csv_quoting_applies_to_files_but_not_messages(spark):
    csv_line = line(id=" id1 ", store_and_fwd_flag='"N,5"')
    from_file_df = decode.decode_lines(
        make_df(spark, "trip_file_lines", make_file_lines("a.csv", [csv_line]))
    )
    from_message_df = decode.decode_messages(
        make_df(spark, "trip_messages", [message(csv_line, 0)])
    )
    columns = "id", "store_and_fwd_flag", "trip_duration"
    assert from_file_df.select(*columns).first() == (" id1 ", "N,5", 600)
    assert from_message_df.select(*columns).first() == ("id1", '"N', None)


def test_requests_are_decoded_with_single_precision(spark):
    requests_df = make_df(
        spark, "request_messages", [message(request(dropoff_latitude=1e39), 0)]
    )
    decoded = decode.decode_requests(requests_df).first()
    assert decoded.pickup_longitude == pytest.approx(-68.41000366, abs=1e-8)
    assert decoded.dropoff_latitude is None


def test_geo_documents_plan_splits_once_without_python_udfs_or_shuffle(
    spark, usual_data
):
    plan = get_physical_plan(
        build_geo_documents(read_table(spark, usual_data, "trip_messages"))
    )
    assert plan.count("split(") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_filtering_on_decoded_fields_does_not_decode_again(spark, usual_data):
    trips_df = decode.decode_messages(read_table(spark, usual_data, "trip_messages"))
    condition = (col("trip_duration") > 700) & (col("vendor_id") == 1)
    assert (
        get_physical_plan(filter_without_pushdown(trips_df, condition)).count("split(")
        == 1
    )
    assert (
        filter_without_pushdown(trips_df, condition).count()
        == trips_df.filter(condition).count()
    )
