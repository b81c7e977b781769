"""Tests for the parsing functions. Inputs are synthetic, and most are deliberately malformed."""

import csv
import re
from datetime import datetime
from itertools import product
from math import inf, nan

from cabstand.functions import parsing
from tests.comparing import evaluate_column


def assert_parsed_values(spark, parse_fn, expected):
    actual = evaluate_column(spark, parse_fn("text"), "text string", zip(expected))
    assert dict(zip(expected, actual)) == expected


def test_parse_int_truncates_decimals_and_rejects_int32_overflow(spark):
    valid = {"2": 2, "+2": 2, " 3\r": 3, "2.9": 2, "-68.4": -68, "37.": 37, "007": 7}
    boundary = {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31), "2147483648": None}
    invalid = dict.fromkeys([None, "", "NA", "-", "1 2", "1e3", "1L", "٣", "1.2.3"])
    assert_parsed_values(spark, parsing.parse_int, valid | boundary | invalid)


def test_parse_double_accepts_only_finite_decimal_or_scientific_notation(spark):
    valid = {"37.": 37.0, ".5": 0.5, " -68.4\r": -68.4, "3.76E1": 37.6, "1e-400": 0.0}
    invalid = dict.fromkeys(
        [None, "", ".", "NaN", "-Infinity", "1e400", "1d", "0x1p3", "1,5"]
    )
    assert_parsed_values(spark, parsing.parse_double, valid | invalid)


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    def parse_strict(text):
        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
            return None
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None

    def generate_mutations(text):
        edits = product(range(len(text) + 1), (0, 1), ["", *"06 -:.TZ+\t"])
        return {
            text[:pos] + inserted + text[pos + num_deleted :]
            for pos, num_deleted, inserted in edits
        }

    single_edits = generate_mutations("2024-02-29 23:59:59")
    double_edits = {
        text
        for mutated in single_edits
        for text in generate_mutations(mutated)
        if len(text) == 19
    }
    texts = (
        single_edits
        | double_edits
        | {"2023-02-29 10:00:00", "0000-01-01 00:00:00", "9999-12-31 23:59:59"}
    )
    assert_parsed_values(
        spark, parsing.parse_time, {text: parse_strict(text) for text in texts}
    )


def test_finite_or_null_replaces_only_nan_and_infinity(spark):
    numbers = [nan, inf, -inf, None, 1.7e308, -5e-324, -68.4]
    actual = evaluate_column(
        spark, parsing.finite_or_null("number"), "number double", zip(numbers)
    )
    assert actual == [None] * 4 + numbers[4:]


def test_csv_parsing_matches_standard_library(spark):
    lines = [
        ",".join(fields)
        for fields in product(["", "a", " b ", '""', '"c,d"'], repeat=3)
    ]
    fields = dict(zip(lines, csv.reader(lines)))
    assert_parsed_values(spark, parsing.csv_fields, fields)
    assert_parsed_values(
        spark, parsing.csv_width, {text: len(fields[text]) for text in lines}
    )


def test_is_record_rejects_blank_lines_and_headers(spark):
    non_records = dict.fromkeys([None, "", "  ", "x,vendor_id"], False)
    assert_parsed_values(
        spark,
        parsing.is_record,
        {"\t": True, "VENDOR_ID": True, ",": True} | non_records,
    )


def test_short_id_removes_every_lowercase_id_substring(spark):
    assert_parsed_values(
        spark, parsing.short_id, {"id07-paid": "07-pa", "ID7": "ID7", None: None}
    )
