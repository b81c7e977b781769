"""Parse raw text into typed values. Malformed values become null instead of failing the job.

Spark's casts are more lenient than the trip formats (accepting ``1d`` as a double and ``2024-3``
as a timestamp), and failed casts are slow, so each value's format is checked before casting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_extract_all, split, when
from pyspark.sql.types import DataType

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
HEADER_MARKER = "vendor_id"

DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DOUBLE = rf"\A\s*+{DECIMAL_NUMBER}\s*+\z"
_INT_BEFORE_FRACTION = r"\A\s*+[+-]?\d++(?=(?:\.\d*+)?\s*+\z)"
_CSV_FIELD = r'"?((?<=")[^"]*+|[^{0}]*+)"?{0}'
_QUOTED = r'"[^"]*+"'


def parse_int(text: str) -> Column:
    """Parse a 32-bit integer, truncating any fraction and ignoring surrounding whitespace."""
    return expr(f"try_cast(regexp_substr({text}, r'{_INT_BEFORE_FRACTION}') AS INT)")


def parse_double(text: str) -> Column:
    """Parse a finite double in decimal or scientific notation, ignoring surrounding whitespace."""
    return finite_or_null(
        f"try_cast(if({text} RLIKE r'{_DOUBLE}', {text}, NULL) AS DOUBLE)"
    )


def parse_time(text: str) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``.

    The cast allows at most two digits per component after the year, so checking the length,
    three separators and both ends of the string is sufficient. This is twice as fast as a regex.
    """
    matches_format = f"""
        octet_length({text}) = {len(TIME_FORMAT)} AND {text} >= '0001'
        AND substr({text}, 5, 1) = '-' AND substr({text}, 11, 1) = ' '
        AND substr({text}, 17, 1) = ':' AND contains('0123456789', substr({text}, 19, 1))
    """
    return expr(f"try_cast(if({matches_format}, {text}, NULL) AS TIMESTAMP)")


def parse_as(text: str, data_type: DataType) -> Column:
    """Parse ``text`` as a trip field of type ``data_type``. Strings are returned unchanged."""
    parsers = {
        "int": parse_int,
        "double": parse_double,
        "timestamp": parse_time,
        "string": expr,
    }
    return parsers[data_type.simpleString()](text)


def finite_or_null(number: str) -> Column:
    """Return ``number`` as a double, or null if it is NaN or infinite.

    Modulo infinity yields NaN only for those. Unlike a conditional, it evaluates ``number`` once.
    """
    return expr(f"nanvl(({number}) % double('Infinity'), NULL)")


def is_header(line: str) -> Column:
    """Return whether a line or message value is a header row."""
    return expr(f"contains({line}, '{HEADER_MARKER}')")


def is_blank(text: str) -> Column:
    """Return whether ``text`` is null, empty or all spaces."""
    return expr(f"{text} IS NULL OR trim({text}) = ''")


def is_record(line: str) -> Column:
    """Return whether a line or message value is a data row, even if malformed."""
    return ~(is_blank(line) | is_header(line))


def csv_fields(line: str, separator: str = ",") -> Column:
    """Split a CSV line with any number of fields into an array, stripping enclosing quotes."""
    if len(separator) != 1 or separator == '"':
        raise ValueError("the separator must be one character other than the quote")
    line_col = expr(line)
    separator_pattern = re.escape(separator)
    terminated_line = concat(line_col, lit(separator))
    unquoted_fields = regexp_extract_all(
        terminated_line, lit(_CSV_FIELD.format(separator_pattern)), 1
    )
    return when(line_col.contains('"'), unquoted_fields).otherwise(
        split(line_col, separator_pattern)
    )


def csv_width(line: str) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quotes."""
    quote_aware_count = count_comma_fields(f"regexp_replace({line}, r'{_QUOTED}', '')")
    return when(expr(line).contains('"'), quote_aware_count).otherwise(
        count_comma_fields(line)
    )


def count_comma_fields(text: str) -> Column:
    """Count fields, treating every comma as a delimiter, as in message values."""
    return expr(f"octet_length({text}) - octet_length(replace({text}, ',')) + 1")


def short_id(trip_id: str = "id") -> Column:
    """Remove every lowercase ``i`` and ``d`` from a trip id, usually leaving its numeric part."""
    return expr(f"replace(replace({trip_id}, 'i'), 'd')")
