"""Distance and calendar name lookup functions for Spark SQL.

These are SQL UDFs, which Spark inlines into the calling query, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cabstand.functions.calendar import MONTH_NAMES, WEEKDAY_NAMES, name_lookup_sql
from cabstand.functions.geo import haversine_km_sql

_DISTANCE_FUNCTION_SQL = f"""
    haversine_distance(lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE) RETURNS FLOAT
    RETURN CASE WHEN greatest(abs(lon1), abs(lat1), abs(lon2), abs(lat2)) < double('Infinity')
        THEN float({haversine_km_sql("lon1", "lat1", "lon2", "lat2")})
    END
"""

# Maps each function name used in analysts' queries to the calendar names it looks up.
_NAME_LOOKUPS = {
    "switch_month": MONTH_NAMES,
    "switch_tr": WEEKDAY_NAMES,
    "switch_day_func": WEEKDAY_NAMES,
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``haversine_distance``, ``switch_month``, ``switch_tr`` and ``switch_day_func``.

    They return null for null or non-finite coordinates and for out-of-range calendar numbers.
    """
    lookup_definitions = [
        f"{function}(number BIGINT) RETURNS STRING RETURN {name_lookup_sql(names, 'number')}"
        for function, names in _NAME_LOOKUPS.items()
    ]
    for definition in (_DISTANCE_FUNCTION_SQL, *lookup_definitions):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
