"""Builders for test trips, messages and data directories. All values are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cabstand.ml.features import FEATURES
from cabstand.schemas import FEATURE_SCALES, FOREST_NODES, LABELED, UNLABELED
from cabstand.sources.tables import TABLES, table_path

Record = dict[str, Any]

HEADER = ",".join(LABELED.names)
MONDAY_MORNING = datetime(2024, 3, 11, 7, tzinfo=timezone.utc)

# Single-tree model: predicts 300 seconds up to 1 km, 700 up to 3 km inclusive, otherwise 1500.
SMALL_MODEL = {
    "feature_scales": [
        dict(zip(FEATURE_SCALES.names, (index, name, 2.0)))
        for index, name in enumerate(FEATURES)
    ],
    "forest_nodes": [
        dict(zip(FOREST_NODES.names, node))
        for node in [
            (50, 7, 0, False, 5, 0.5, 10, 30, 0.0),
            (10, 7, 1, True, 99, 0.0, 10, 10, 300.0),
            (30, 7, 1, False, 5, 1.5, -4, 90, 0.0),
            (-4, 7, 2, True, -1, 0.0, -4, -4, 700.0),
            (90, 7, 2, True, 0, 0.0, 90, 90, 1500.0),
        ]
    ],
}


def trip(**fields: Any) -> Record:
    """Build a typical trip record of about 2 km, with ``fields`` overriding the defaults."""
    timestamps = "2024-03-11 07:05:09", "2024-03-11 07:15:09"
    defaults = (
        "id000000001",
        1,
        *timestamps,
        2,
        -68.41,
        37.61,
        -68.39,
        37.62,
        "N",
        600,
    )
    return dict(zip(LABELED.names, defaults)) | fields


def line(names: Sequence[str] = LABELED.names, **fields: Any) -> str:
    """Build a trip and format it as a CSV line."""
    record = trip(**fields)
    return ",".join("" if record[name] is None else str(record[name]) for name in names)


def request(**fields: Any) -> str:
    """Build the unlabeled CSV line that is sent when a trip starts."""
    return line(UNLABELED.names, **fields)


def message(
    value: str | None,
    offset: int,
    minutes: float = 0,
    key: str | None = "meter",
    partition: int = 0,
) -> Record:
    """Build a message timestamped ``minutes`` after ``MONDAY_MORNING``."""
    return {
        "msg_key": None if key is None else key.encode(),
        "msg_value": None if value is None else value.encode(),
        "topic": "trips",
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": MONDAY_MORNING + timedelta(minutes=minutes),
        "timestamp_type": 0,
    }


def make_file_lines(file_name: str, lines: Iterable[str]) -> list[Record]:
    """Build one record per line of an input file, numbered from 1."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Record]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), TABLES[table_name])


def write_data(folder: Path, **tables: Iterable[Record]) -> str:
    """Write all tables as Parquet. Model tables default to ``SMALL_MODEL``, others to empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        rows = (SMALL_MODEL | tables).get(name, [])
        pq.write_table(_to_arrow_table(name, rows), table_path(str(folder), name))
    return str(folder)


def haversine_km(lon1: float, lat1: float, lon2: float, lat2: float) -> float:
    """Compute the great-circle distance in km from the chord length between two points."""

    def to_unit_vector(lon: float, lat: float) -> tuple[float, float, float]:
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(lon1, lat1), to_unit_vector(lon2, lat2))
    return 2 * 6371 * math.asin(min(1, chord / 2))


def _to_arrow_table(table_name: str, rows: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))
