import pytest
from pyspark.sql.functions import col, now

from cabstand.functions.calendar import calendar_fields
from cabstand.functions.parsing import parse_time
from cabstand.functions.records import (
    PREDICTION_FIELDS,
    calendar_record,
    prediction_record,
)
from cabstand.functions.sql_functions import register_sql_functions
from cabstand.functions.text import tokens
from tests.comparing import evaluate_column, get_physical_plan


def test_weeks_begin_on_sunday(spark):
    df = spark.sql("SELECT TIMESTAMP '2023-12-31 23:59:59' AS dropoff_datetime")
    assert df.select(*calendar_fields("dropoff")).first() == (
        2023,
        12,
        1,
        23,
        "Pazar",
        "Aralik",
    )


@pytest.mark.parametrize(
    "layout, numbers", [("compact", "20243,27"), ("csv", "2024,3,2,7")]
)
def test_calendar_record(spark, layout, numbers):
    record = calendar_record(parse_time("text"), layout)
    actual = evaluate_column(
        spark, record, "text string", zip(["2024-03-11 07:05:09", "soon"])
    )
    assert actual == [f"2024-03-11 07:05:09,{numbers}", None]


def test_unknown_calendar_layout_raises(spark):
    with pytest.raises(ValueError, match="compact"):
        calendar_record(now(), "tsv")


def test_prediction_record_writes_null_as_empty_field(spark):
    schema = ", ".join(f"{name} int" for name in PREDICTION_FIELDS)
    assert evaluate_column(
        spark, prediction_record(), schema, [(3, 2, None, 1, 4, 9)]
    ) == ["3,2,,1,4,9"]


def test_tokens_ignore_case_and_turkish_accents(spark):
    actual = evaluate_column(
        spark, tokens(col("text")), "text string", [("ÇARŞAMBA, Salı_İd7",)]
    )
    assert actual == [["carsamba", "sali", "id7"]]


def test_sql_functions_return_null_for_invalid_input(spark):
    register_sql_functions(spark)
    expected = {
        "haversine_distance(0, 0, 0, 1)": pytest.approx(111.19493),
        "haversine_distance(NULL, 0, 0, 1)": None,
        "haversine_distance(double('NaN'), 0, 0, 1)": None,
        "switch_tr(3)": "Salı",
        "switch_day_func(7)": "Cumartesi",
        "switch_month(8)": "Agustos",
        **dict.fromkeys(
            ["switch_tr(0)", "switch_tr(8)", "switch_month(13)", "switch_month(NULL)"]
        ),
    }
    result_df = spark.sql(f"SELECT {', '.join(expected)}")
    assert dict(zip(expected, result_df.first())) == expected
    assert "Python" not in get_physical_plan(result_df)
