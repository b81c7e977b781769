"""Small tables covering data quality edge cases. Rows are synthetic and deliberately corrupted."""

from __future__ import annotations

from datetime import timedelta
from math import inf, nan
from random import Random

from cabstand.schemas import COORDINATE_COLUMNS, TIMESTAMP_COLUMNS
from tests.building import (
    HEADER,
    MONDAY_MORNING,
    Record,
    make_file_lines,
    haversine_km,
    line,
    message,
    request,
    trip,
)

_EDGE_CASE_TIMESTAMPS = [
    *(None, "", "2024-02-30 10:00:00", "2024-02-29 23:59:59", "2023-01-01 00:00:00"),
    *(
        "2024-03-11T07:05:09",
        "2024-3-11 07:05:09",
        " 2024-03-11 07:05:09",
        "2024-03-11",
    ),
    *(
        "2024-03-11 24:00:00",
        "2024-03-11 07:05:60",
        "2024-03-11 07:05:09.5",
        "11/03/2024 07:05",
    ),
]
_EDGE_CASE_VALUES = {
    "id": [
        None,
        "",
        "  ",
        " id000000001 ",
        "ID000000001",
        "id07-paid",
        "İd çağrı 5",
        "id0\t",
    ],
    "vendor_id": [None, 0, -3, 2**31 - 1],
    "passenger_count": [None, 0, -1, 2**31 - 1],
    "store_and_fwd_flag": [None, "", " ", "y", " N ", "Hayır", "N köprü kapalı " * 40],
    "trip_duration": [None, 0, -5, -(2**31), 1, 59, 60, 700, 10_800, 21_601, 4_000_000],
    **dict.fromkeys(TIMESTAMP_COLUMNS, _EDGE_CASE_TIMESTAMPS),
    **dict.fromkeys(
        COORDINATE_COLUMNS,
        [None, nan, inf, -inf, 0.0, -0.0, 90.0, 180.0, -180.0, -684.1],
    ),
}
_EDGE_CASE_NUMBERS = [
    "NA",
    "2.0",
    "2.9",
    "37.",
    " 3 ",
    "+2",
    "-68.4",
    "2147483648",
    "1d",
    "0x1p3",
    "٣",
]


def make_edge_case_tables() -> dict[str, list[Record]]:
    """Build the five trip tables, skewed so one id, pickup point and sender each cover about a third of rows."""
    rng = Random(7)
    trips = [_make_valid_trip(rng, index) for index in range(420)]
    trips += [
        trip(**{column: value})
        for column, values in _EDGE_CASE_VALUES.items()
        for value in values
    ]
    trips += [
        rng.choice(trips[:420]) | {column: value}
        for column, values in _EDGE_CASE_VALUES.items()
        for value in values
    ]
    trips += [
        trip(**dict.fromkeys(COORDINATE_COLUMNS, value)) for value in (0.0, 37.5, None)
    ]
    trips += [dict.fromkeys(trip())] * 2 + [trips[1]] * 25
    rng.shuffle(trips)
    lines = [line(**fields) for fields in trips[::2]] + _make_malformed_lines()
    return {
        "labeled_trips": trips,
        "unlabeled_trips": trips[::2],
        "trip_messages": _make_messages(rng, [line(**fields) for fields in trips]),
        "request_messages": _make_messages(
            rng, [request(**fields) for fields in trips[::2]]
        ),
        "trip_file_lines": [
            *make_file_lines(
                "a.csv",
                [HEADER, *lines[:200], HEADER, line(store_and_fwd_flag='"N, ok"')],
            ),
            *make_file_lines(
                "b c+%20.csv", [*lines[150:], line(id='""'), line(id='" id7 "')]
            ),
            *make_file_lines(
                "ç=1.csv",
                [",".join(reversed(HEADER.split(","))), line(vendor_id='"2"')],
            ),
            *make_file_lines(
                "d.csv", [' ID ,"vendor_id",,tip,tip', line(trip_duration=10**12)]
            ),
            *make_file_lines("e.csv", ["", " "]),
        ],
    }


def _make_valid_trip(rng: Random, index: int) -> Record:
    coordinates = [round(rng.gauss(centre, 0.008), 6) for centre in (-68.41, 37.61) * 2]
    if index % 3 == 0:
        coordinates[:2] = -68.4145, 37.6135
    duration_seconds = int(120 + 330 * haversine_km(*coordinates) + rng.uniform(0, 200))
    start = MONDAY_MORNING + timedelta(
        days=rng.randint(-45, 25), seconds=rng.randrange(9000)
    )
    timestamps = [
        f"{time:%Y-%m-%d %H:%M:%S}"
        for time in (start, start + timedelta(seconds=duration_seconds))
    ]
    return trip(
        id="id000000001" if index % 4 == 0 else f"id{index:09d}",
        vendor_id=rng.randint(1, 2),
        passenger_count=rng.randint(1, 4),
        trip_duration=duration_seconds,
        **dict(
            zip([*TIMESTAMP_COLUMNS, *COORDINATE_COLUMNS], [*timestamps, *coordinates])
        ),
    )


def _make_malformed_lines() -> list[str]:
    columns = ("vendor_id", "pickup_latitude", "trip_duration")
    numeric_overrides = [
        {column: text} for column in columns for text in _EDGE_CASE_NUMBERS
    ]
    return [
        *(
            "",
            "   ",
            ",",
            "," * 10,
            "id9",
            HEADER,
            line()[:40],
            f"{line()},",
            f"{line()},a,b",
        ),
        *(line(), request(), line().replace(",", ";"), line(pickup_latitude="3.761e1")),
        line() + "," * 30_000,
        *(
            serialize(**fields)
            for serialize in (line, request)
            for fields in numeric_overrides
        ),
    ]


def _make_messages(rng: Random, values: list[str]) -> list[Record]:
    """Build messages on a 30-minute grid so that many time gaps and delays exactly equal their thresholds."""
    values = [
        *values,
        *_make_malformed_lines(),
        None,
        None,
        f"{values[0]}\r",
        *values[:10],
    ]
    offsets = rng.sample(range(16_000, 16_000 + 2 * len(values)), len(values))
    return [
        message(
            value,
            offset,
            minutes=30 * rng.randrange(200) + rng.choice([0, 0, 0, 1 / 60e6]),
            key=rng.choice(["gateway", "gateway", "meter", "Meter ", "", None]),
            partition=rng.choice([0, 0, 3]),
        )
        for value, offset in zip(values, offsets)
    ]
