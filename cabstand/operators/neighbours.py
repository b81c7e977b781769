"""K-nearest-neighbour search over historical trips by pickup and dropoff location.

The distance between two trips (``gap_km``) is their pickup distance plus their dropoff distance.

1. Build a spatial tree by splitting history at quantiles of each coordinate in turn, until each
   leaf holds a few hundred trips. Quantiles adapt to the data, so dense areas get small leaves.
2. Search each query trip's own leaf to get an upper bound on its k-th nearest distance.
3. Traverse the tree with joins, pruning boxes that cannot improve on this bound by more than the
   tolerance, and search the remaining leaves.

Candidates are not capped, so the tolerance holds for every trip and zero tolerance is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    nullifzero,
    percentile_approx,
    pmod,
    posexplode,
    rint,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cabstand.functions.aggregates import row_count, total
from cabstand.functions.geo import EARTH_RADIUS_KM, arc_km_sql
from cabstand.operators.joins import Lookup, estimate_row_bytes
from cabstand.schemas import COORDINATE_COLUMNS, TRIP_ENDS
from cabstand.sources.workspace import materialize, materialize_with_metrics

TRIPS_PER_LEAF = 384
PROBES_PER_GROUP = 1024

_LEAF_SLACK = 8
_QUANTILE_STEPS = 32
_MAX_CHILDREN = _QUANTILE_STEPS // 2
_NEAREST_TYPE = "array<struct<gap_km: double, trip_duration: int>>"


class Tolerance(NamedTuple):
    """Error bound: the i-th distance is at most ``km`` plus ``factor`` times the exact one."""

    factor: float = 1.0
    km: float = 0.0


def nearest_trips(
    trips: DataFrame,
    history: DataFrame,
    k: int,
    tolerance: Tolerance = Tolerance(),
    leaf_trips: int = TRIPS_PER_LEAF,
) -> DataFrame:
    """Add ``nearest``: ``gap_km`` and ``trip_duration`` of the ``k`` nearest history rows.

    Neighbours are sorted by ascending distance. Both inputs must contain only valid coordinates.
    If ``history`` has fewer than ``k`` rows, all of them are returned.
    """
    if history.isEmpty():
        return trips.withColumn("nearest", array().cast(_NEAREST_TYPE))
    levels, leaves = _build_tree(_limit_duplicate_points(history, k), leaf_trips)
    trips_with_id = trips.withColumn("trip_no", monotonically_increasing_id())
    probes = materialize(
        trips_with_id.select("*", lit(np.inf).alias("reach"), _root_box_id())
    )
    for depth, level in enumerate(levels[:-1]):
        probes = _assign_child_box(probes, level, depth)
    own_leaf_matches = materialize(_find_nearest_in_leaves(probes, leaves, k))

    kth_distance = coalesce(get("nearest", k - 1)["gap_km"], "reach")
    bounded = own_leaf_matches.select(
        "trip_no", *COORDINATE_COLUMNS, "box", kth_distance.alias("reach")
    )
    distance_window = Window.partitionBy("trip_no").orderBy(
        "found.gap_km", "found.trip_duration"
    )
    other_leaf_matches = (
        _find_nearest_in_leaves(
            materialize(_find_candidate_leaves(bounded, levels, tolerance)), leaves, k
        )
        .select("trip_no", explode("nearest").alias("found"))
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= k)
        .groupBy("trip_no")
        .agg(collect_list("found").alias("closer"))
    )
    neighbours = sort_array(concat("nearest", coalesce("closer", array())))
    joined = own_leaf_matches.join(other_leaf_matches.hint("merge"), "trip_no", "left")
    return joined.select(*trips.columns, F.slice(neighbours, 1, k).alias("nearest"))


def _limit_duplicate_points(history: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` trips with identical coordinates, since they tie in every search."""
    columns = [*COORDINATE_COLUMNS, "trip_duration"]
    coordinate_window = Window.partitionBy(*COORDINATE_COLUMNS).orderBy(
        xxhash64(*columns)
    )
    ranked = history.select(
        *columns, row_number().over(coordinate_window).alias("copy")
    )
    return ranked.filter(col("copy") <= k).drop("copy")


def _root_box_id() -> Column:
    """Return the empty root ID. A box ID is its path from the root, one letter per level."""
    return lit("").alias("box")


def _build_tree(history: DataFrame, leaf_trips: int) -> tuple[list[Lookup], DataFrame]:
    """Return the bounding boxes and split points of each level, and the trips in each leaf."""
    levels: list[Lookup] = []
    history = history.select("*", _root_box_id())
    prev_box_count = 0
    for depth in count():
        starts_axis_cycle = depth % len(COORDINATE_COLUMNS) == 0
        if starts_axis_cycle:
            history = materialize(history)
        level, box_count, max_box_trips = _build_level(history, depth, leaf_trips)
        has_oversized_box = max_box_trips > _LEAF_SLACK * leaf_trips
        if starts_axis_cycle and (box_count == prev_box_count or not has_oversized_box):
            if has_oversized_box:
                unsplit_boxes = level.table.withColumn(
                    "cuts", lit(None).cast("array<double>")
                )
                levels.append(level._replace(table=unsplit_boxes))
                history = materialize(_split_by_hash(history, leaf_trips))
                level, *_ = _build_level(history, depth + 1, leaf_trips)
            members = collect_list(struct(*COORDINATE_COLUMNS, "trip_duration"))
            return [*levels, level], history.groupBy("box").agg(
                members.alias("members")
            )
        prev_box_count = box_count if starts_axis_cycle else prev_box_count
        levels.append(level)
        history = _assign_child_box(history, level, depth)


def _build_level(
    history: DataFrame, depth: int, leaf_trips: int
) -> tuple[Lookup, int, int]:
    """Return a level's box lookup, its box count and the maximum trip count per box."""
    level = _compute_box_stats(history, depth, leaf_trips)
    level, metrics = materialize_with_metrics(
        level,
        size=total(estimate_row_bytes(level)),
        boxes=row_count(),
        fullest=F.max("trips"),
    )
    return Lookup(level, metrics["size"]), metrics["boxes"], metrics["fullest"]


def _split_by_hash(history: DataFrame, leaf_trips: int) -> DataFrame:
    """Hash-partition boxes that quantiles cannot split. The first child is never empty."""
    row_hash = F.hash(*COORDINATE_COLUMNS, "trip_duration").cast("bigint")
    boxes = history.groupBy("box").agg(
        ceil(row_count() / leaf_trips).alias("parts"), F.min(row_hash).alias("least")
    )
    bucket = nullifzero(pmod(row_hash - col("least"), col("parts")))
    joined = Lookup.of(boxes).join_to(history, ["box"])
    return joined.withColumn("box", concat_ws("", "box", lit("a"), bucket)).drop(
        "parts", "least"
    )


def _split_axis(depth: int) -> str:
    return COORDINATE_COLUMNS[depth % len(COORDINATE_COLUMNS)]


def _compute_box_stats(history: DataFrame, depth: int, leaf_trips: int) -> DataFrame:
    probabilities = [step / _QUANTILE_STEPS for step in range(_QUANTILE_STEPS)]
    boxes = history.groupBy("box").agg(
        row_count().alias("trips"),
        percentile_approx(_split_axis(depth), probabilities, 1000).alias("quantiles"),
        *(F.min(name).alias(f"least_{name}") for name in COORDINATE_COLUMNS),
        *(F.max(name).alias(f"greatest_{name}") for name in COORDINATE_COLUMNS),
    )
    remaining_axes = len(COORDINATE_COLUMNS) - depth % len(COORDINATE_COLUMNS)
    target_fanout = rint(F.pow(col("trips") / leaf_trips, 1 / remaining_axes)).cast(
        "int"
    )
    fanout = least(target_fanout, lit(_MAX_CHILDREN))
    return boxes.withColumn("cuts", _cuts(col("quantiles"), fanout)).drop("quantiles")


def _cuts(quantiles: Column, fanout: Column) -> Column:
    """Return evenly spaced quantile splits, skipping any where ties leave a child nearly empty."""

    def quantile_index(split: Column) -> Column:
        return (split * _QUANTILE_STEPS / fanout).cast("int")

    def is_valid_split(split: Column) -> Column:
        exceeds_previous = (split == 1) | (
            quantiles[quantile_index(split) - 1] > quantiles[quantile_index(split - 1)]
        )
        return exceeds_previous & (
            quantiles[quantile_index(split)] < quantiles[_QUANTILE_STEPS - 1]
        )

    valid_splits = F.filter(sequence(lit(1), fanout - 1), is_valid_split)
    return when(
        fanout > 1,
        transform(valid_splits, lambda split: quantiles[quantile_index(split)]),
    )


def _assign_child_box(rows: DataFrame, level: Lookup, depth: int) -> DataFrame:
    """Replace each row's ``box`` with the child whose range on the split axis contains the row."""
    upper_bounds = coalesce(array_append("cuts", np.inf), lit([np.inf]))
    children = level.table.select(
        "box", "cuts", posexplode(upper_bounds).alias("no", "end")
    ).select(
        "box",
        coalesce(get("cuts", col("no") - 1), lit(-np.inf)).alias("_above"),
        col("end").alias("_through"),
        concat("box", char(ord("a") + col("no"))).alias("_child"),
    )
    value = col(_split_axis(depth))
    joined = Lookup(children, level.size * _MAX_CHILDREN).join_to(rows, ["box"])
    matched = joined.filter((col("_above") < value) & (value <= col("_through")))
    return _materialize_if_shuffled(
        matched.withColumn("box", col("_child")).select(*rows.columns), level
    )


def _find_candidate_leaves(
    probes: DataFrame, levels: list[Lookup], tolerance: Tolerance
) -> DataFrame:
    """Pair each probe with the other leaves that could improve its bound beyond the tolerance."""
    min_distance = sum(_min_km_to_box(end) for end in TRIP_ENDS)
    probes = probes.withColumns({"home": col("box"), "box": substring("box", 1, 0)})
    for depth, level in enumerate(levels[1:]):
        boxes = level._replace(
            table=level.table.withColumn("parent", substring("box", 1, depth))
        )
        children = boxes.join_to(probes.withColumnRenamed("box", "parent"), ["parent"])
        candidates = children.filter(
            min_distance * tolerance.factor + tolerance.km < col("reach")
        )
        probes = _materialize_if_shuffled(candidates.select(*probes.columns), level)
    return probes.filter(col("box") != col("home")).drop("home")


def _materialize_if_shuffled(rows: DataFrame, level: Lookup) -> DataFrame:
    """Materialize rows shuffled by a large level, since the next level's join reads them twice."""
    return rows if level.is_small else materialize(rows)


def _min_km_to_box(end: str) -> Column:
    """Return a lower bound on the great-circle distance from a trip endpoint to a box.

    The bound also holds across the antimeridian and near the poles.
    """
    lon, lat = f"{end}_longitude", f"{end}_latitude"
    lon_from_centre = (
        f"abs(pmod({lon} - (least_{lon} + greatest_{lon}) / 2 + 180, 360) - 180)"
    )
    delta_lon = (
        f"radians(greatest({lon_from_centre} - (greatest_{lon} - least_{lon}) / 2, 0))"
    )
    delta_lat = f"radians(greatest(least_{lat} - {lat}, {lat} - greatest_{lat}, 0))"
    min_cos_lat = f"cos(radians(greatest(abs(least_{lat}), abs(greatest_{lat}))))"
    lon_term = f"cos(radians({lat})) * {min_cos_lat} * pow(sin({delta_lon} / 2), 2)"
    return expr(arc_km_sql(f"pow(sin({delta_lat} / 2), 2) + {lon_term}"))


def _find_nearest_in_leaves(probes: DataFrame, leaves: DataFrame, k: int) -> DataFrame:
    """Add ``nearest``: the ``k`` nearest trips in each probe's leaf within the radius ``reach``.

    Hot leaves are salted to bound the number of probes per group.
    """
    hot_leaves = Lookup.of(
        probes.groupBy("box")
        .agg(ceil(row_count() / PROBES_PER_GROUP).alias("groups"))
        .filter(col("groups") > 1)
    )
    salt_count = coalesce("groups", lit(1))
    salted_probes = (
        hot_leaves.join_to(probes, ["box"], "left")
        .groupBy("box", pmod(xxhash64("trip_no"), salt_count).alias("group"))
        .agg(collect_list(struct(*probes.columns)).alias("probes"))
    )
    replicated_leaves = hot_leaves.join_to(leaves, ["box"], "left").select(
        "box", explode(sequence(lit(0), salt_count - 1)).alias("group"), "members"
    )
    joined = salted_probes.join(
        replicated_leaves.hint("merge"), ["box", "group"]
    ).select("probes", "members")
    output_schema = f"probe {probes.schema.simpleString()}, nearest {_NEAREST_TYPE}"
    return joined.mapInArrow(_make_leaf_search(k), output_schema).select(
        "probe.*", "nearest"
    )


def _make_leaf_search(
    k: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a closure that searches each probe group's leaf and needs only NumPy and Arrow."""

    def to_unit_vectors(rows: pa.StructArray, end: str) -> np.ndarray:
        lon, lat = (
            np.radians(rows.field(f"{end}_{axis}"))
            for axis in ("longitude", "latitude")
        )
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    def compute_half_angles(
        probe_xyz: np.ndarray, member_xyz: np.ndarray
    ) -> np.ndarray:
        haversines = np.abs(1 - probe_xyz @ member_xyz.T, dtype=np.float32) / 2
        return np.arcsin(np.sqrt(haversines, out=haversines), out=haversines)

    def search_leaf(probes: pa.StructArray, members: pa.StructArray) -> pa.ListArray:
        vectors = [
            (to_unit_vectors(probes, end), to_unit_vectors(members, end))
            for end in TRIP_ENDS
        ]
        # Rank cheaply with dot products, then use chord lengths for precise top-k distances.
        angles = sum(
            compute_half_angles(probe_xyz, member_xyz)
            for probe_xyz, member_xyz in vectors
        )
        top_k = np.argpartition(angles, min(k, len(members)) - 1, axis=1)[:, :k]
        chords = [
            np.linalg.norm(probe_xyz[:, None] - member_xyz[top_k], axis=2)
            for probe_xyz, member_xyz in vectors
        ]
        distances = sum(
            2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1))
            for chord in chords
        )
        within_radius = distances < probes.field("reach").to_numpy()[:, None]
        durations = members.field("trip_duration").take(top_k[within_radius])
        neighbours = pa.StructArray.from_arrays(
            [distances[within_radius], durations], ["gap_km", "trip_duration"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, within_radius.sum(axis=1).cumsum()), neighbours
        )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, leaves = batch.columns
            neighbours = [
                search_leaf(group.values, leaf.values)
                for group, leaf in zip(groups, leaves)
            ]
            yield pa.record_batch(
                {"probe": groups.flatten(), "nearest": pa.concat_arrays(neighbours)}
            )

    return search_batches
