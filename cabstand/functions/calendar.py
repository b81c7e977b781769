"""Calendar fields derived from timestamps, including Turkish weekday and month names."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Dashboards display and filter on these names. Weekdays start on Sunday and keep their diacritics;
# months start in January and are plain ASCII.
WEEKDAY_NAMES = "Pazar Pazartesi Salı Çarşamba Perşembe Cuma Cumartesi".split()
MONTH_NAMES = (
    "Ocak Subat Mart Nisan Mayis Haziran Temmuz Agustos Eylul Ekim Kasim Aralik".split()
)

HOUR_OF_WEEK = ("pickup_dayofweek", "pickup_hour")

DAYS_PER_WEEK = 7
HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds for exact timestamp comparisons."""
    return duration // timedelta(microseconds=1)


def name_lookup_sql(names: Sequence[str], index_expr: str) -> str:
    """Build SQL that maps a 1-based index to its name, or to null if it is out of range."""
    entries = ", ".join(f"{index}L, '{name}'" for index, name in enumerate(names, 1))
    return f"try_element_at(map({entries}), {index_expr})"


def weekday_name(timestamp: str) -> Column:
    """Return the Turkish weekday name for a timestamp."""
    return expr(name_lookup_sql(WEEKDAY_NAMES, f"dayofweek({timestamp})"))


def month_name(timestamp: str) -> Column:
    """Return the Turkish month name for a timestamp."""
    return expr(name_lookup_sql(MONTH_NAMES, f"month({timestamp})"))


def year_month(timestamp: str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return expr(f"date_format({timestamp}, 'yyyy-MM')")


def calendar_fields(endpoint: str) -> list[Column]:
    """Return year, month, weekday, hour and weekday/month names for ``pickup`` or ``dropoff``."""
    timestamp = f"{endpoint}_datetime"
    parts = ("year", "month", "dayofweek", "hour")
    return [
        *(expr(f"{part}({timestamp}) AS {endpoint}_{part}") for part in parts),
        weekday_name(timestamp).alias(f"{endpoint}_dayofweek_tr"),
        month_name(timestamp).alias(f"{endpoint}_month_tr"),
    ]


def hour_of_week() -> list[Column]:
    """Return the pickup weekday (Sunday is 1) and hour columns, named as in ``HOUR_OF_WEEK``."""
    return [
        expr(f"{part}(pickup_datetime) AS pickup_{part}")
        for part in ("dayofweek", "hour")
    ]
