"""Streaming totals that count each trip once and apply later messages as corrections.

For each trip id, Spark's state store holds the current values and the values after the first batch
that contained it. That determines the previous contribution of nearly every id in a batch. Only
repeatedly revised ids are looked up in a ledger of earlier revisions. Totals are then updated by
the delta between old and new values, so a batch never reads the history of other ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    to_date,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.aggregates import all_not_null, total
from cabstand.ml.exported_forest import ExportedForest
from cabstand.ml.features import LONG_TRIP_SECONDS, scorable_rows
from cabstand.operators.decode import (
    decode_completed_trips,
    decode_requests,
    filter_messages_with_id,
)
from cabstand.operators.rows import filter_without_pushdown
from cabstand.schemas import MESSAGE_ORDER
from cabstand.sources.topics import Topic, topic_from_table
from cabstand.sources.workspace import job_folder, materialize
from cabstand.streaming.batch_table import TOMBSTONE_COLUMN, BatchTable, TableLayout
from cabstand.streaming.lookups import build_key_filter
from cabstand.streaming.runner import (
    EVERY_TEN_SECONDS,
    run_until_caught_up,
    start_foreach_batch,
)

# Sum errors as decimals so that retracting an outlier leaves no floating-point rounding error.
_DECIMAL_TYPE = "decimal(38, 10)"

VENDOR_TOTALS = TableLayout(
    "pickup_date date, vendor_id int, trips bigint, passengers bigint, total_duration bigint",
    key=["pickup_date", "vendor_id"],
)
ERROR_TOTALS = TableLayout(
    f"pickup_date date, trips bigint, squared {_DECIMAL_TYPE}, absolute {_DECIMAL_TYPE}, misrouted bigint",
    key=["pickup_date"],
)


def start_revised_totals(
    facts: DataFrame,
    agg_funcs: Mapping[str, Callable[[Column], Column]],
    contribution: Sequence[Column],
    layout: TableLayout,
    folder: str,
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Start a query that maintains the ``ledger`` and ``totals`` tables under ``folder``.

    ``facts`` is a stream with an ``id`` and the columns named in ``agg_funcs``, which maps each to
    ``F.min`` or ``F.max`` to select its current value. ``contribution`` derives the columns of
    ``layout``, except ``trips``, from an id's current facts. An id is excluded from the totals if
    any of these is null, and at least one must be null while any fact is missing.
    """
    spark = facts.sparkSession
    state_schema = facts.select(*agg_funcs).schema.simpleString()
    ledger_layout = TableLayout(
        f"id string, revised {state_schema}", key=["id"], cluster_by=["id"]
    )
    ledger = BatchTable(spark, f"{folder}/ledger", ledger_layout)
    totals = totals_table(spark, folder, layout)

    def update_totals(batch_id: int, batch: DataFrame) -> None:
        batch = materialize(batch)
        lookup_ids = batch.filter("is_revised AND repeats > 1").select("id")
        changes = batch.join(
            ledger.read(batch_id, build_key_filter(lookup_ids), lookup_ids),
            "id",
            "left",
        )
        deltas = _compute_deltas(
            _with_previous_values(changes, agg_funcs), contribution, layout.key
        )
        totals.write(
            batch_id, _apply_deltas(totals.read(before=batch_id), deltas, layout.key)
        )
        ledger.write(
            batch_id, batch.filter("is_revised").selectExpr("id", "now AS revised")
        )

    return start_foreach_batch(
        _standing(facts, agg_funcs), update_totals, checkpoint, trigger
    )


def totals_table(spark: SparkSession, folder: str, layout: TableLayout) -> BatchTable:
    """Return the totals table of the job that writes to ``folder``."""
    return BatchTable(spark, f"{folder}/totals", layout)


def start_corrected_rollup(
    source: Topic, folder: str, checkpoint: str, trigger: str = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Maintain totals per pickup date and vendor, using only each trip's latest message."""
    pickup_date = to_date("pickup_datetime").alias("pickup_date")
    trip = struct(
        *MESSAGE_ORDER, pickup_date, "vendor_id", "passenger_count", "trip_duration"
    )
    contribution = [
        col("trip.pickup_date"),
        col("trip.vendor_id"),
        zeroifnull("trip.passenger_count").cast("bigint").alias("passengers"),
        zeroifnull("trip.trip_duration").cast("bigint").alias("total_duration"),
    ]
    facts = decode_completed_trips(source.stream()).select("id", trip.alias("trip"))
    return start_revised_totals(
        facts, {"trip": F.max}, contribution, VENDOR_TOTALS, folder, checkpoint, trigger
    )


def stream_corrected_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming daily totals per vendor, with corrections replacing earlier messages."""
    folder = job_folder(spark, "corrected_rollup")
    run_until_caught_up(
        spark,
        start_corrected_rollup,
        topic_from_table(spark, data_dir, "trip_messages"),
        folder,
    )
    return totals_table(spark, folder, VENDOR_TOTALS).read()


def start_error_monitor(
    requests: Topic,
    trips: Topic,
    model: ExportedForest,
    folder: str,
    checkpoint: str,
    trigger: str = EVERY_TEN_SECONDS,
    threshold: int = LONG_TRIP_SECONDS,
) -> StreamingQuery:
    """Maintain daily error totals between each trip's first prediction and last reported duration.

    A trip is misrouted if one of the two is above ``threshold`` and the other below.
    """
    pickup_date = to_date("pickup_datetime").alias("pickup_date")
    scored = model.score(
        scorable_rows(decode_requests(filter_messages_with_id(requests.stream())))
    )
    completed = filter_without_pushdown(
        decode_completed_trips(trips.stream()), col("trip_duration").isNotNull()
    )
    facts = scored.select(
        "id", struct(*MESSAGE_ORDER, pickup_date, "prediction").alias("request")
    )
    facts = facts.unionByName(
        completed.select("id", struct(*MESSAGE_ORDER, "trip_duration").alias("finish")),
        allowMissingColumns=True,
    )
    predicted = col("request.prediction")
    actual = col("finish.trip_duration").cast("double")
    contribution = [
        col("request.pickup_date"),
        F.pow(predicted - actual, 2).cast(_DECIMAL_TYPE).alias("squared"),
        F.abs(predicted - actual).cast(_DECIMAL_TYPE).alias("absolute"),
        ((predicted - threshold) * (actual - threshold) < 0)
        .cast("bigint")
        .alias("misrouted"),
    ]
    agg_funcs = {"request": F.min, "finish": F.max}
    return start_revised_totals(
        facts, agg_funcs, contribution, ERROR_TOTALS, folder, checkpoint, trigger
    )


def daily_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monitor's trip count, RMSE, MAE and misrouted count per pickup date."""
    totals = totals_table(spark, folder, ERROR_TOTALS).read()
    return totals.select(
        "pickup_date",
        "trips",
        sqrt(col("squared").cast("double") / col("trips")).alias("rmse"),
        (col("absolute").cast("double") / col("trips")).alias("mae"),
        "misrouted",
    )


def stream_eta_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the serving model's daily error against actual durations as they arrive."""
    model = ExportedForest.load(spark, data_dir)
    folder = job_folder(spark, "eta_errors")
    topics = [
        topic_from_table(spark, data_dir, name)
        for name in ("request_messages", "trip_messages")
    ]
    run_until_caught_up(spark, start_error_monitor, *topics, model, folder)
    return daily_errors(spark, folder)


def _standing(
    facts: DataFrame, agg_funcs: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Aggregate each id's facts into current (``now``) and first-batch (``first``) values.

    A fact first seen in this batch has a null first value. ``is_revised`` flags ids with a fact that
    differs from its first value, and ``repeats`` counts messages beyond the first for each fact.
    Batches are identified by their timestamp, which is stable across replays.
    """
    batch_time = unix_micros(current_timestamp())

    def aggregate_first_batch(name: str) -> Column:
        sort_key = col("batch") * (1 if agg_funcs[name] is F.min else -1)
        candidate = struct(sort_key.alias("order"), "batch", col(name).alias("value"))
        return agg_funcs[name](when(col(name).isNotNull(), candidate))

    def get_first_value(name: str) -> Column:
        return when(
            col("first")[name]["batch"] != batch_time, col("first")[name]["value"]
        )

    is_revised_sql = " OR ".join(f"first.{name} != now.{name}" for name in agg_funcs)
    return (
        facts.withColumn("batch", batch_time)
        .groupBy("id")
        .agg(
            struct(
                *(agg_funcs[name](col(name)).alias(name) for name in agg_funcs)
            ).alias("now"),
            struct(
                *(aggregate_first_batch(name).alias(name) for name in agg_funcs)
            ).alias("first"),
            sum(greatest(count(name) - 1, lit(0)) for name in agg_funcs).alias(
                "repeats"
            ),
        )
        .withColumn(
            "first", struct(*(get_first_value(name).alias(name) for name in agg_funcs))
        )
        .withColumn("is_revised", expr(is_revised_sql))
    )


def _with_previous_values(changes: DataFrame, fact_names: Iterable[str]) -> DataFrame:
    """Add each fact's value before this batch: its latest revision, or else its first value."""
    previous_values = [
        coalesce(f"revised.{name}", f"first.{name}").alias(name) for name in fact_names
    ]
    return changes.withColumn("earlier", struct(*previous_values))


def _compute_deltas(
    changes: DataFrame, contribution: Sequence[Column], key_cols: Sequence[str]
) -> DataFrame:
    """Return signed deltas that add each current contribution and retract the previous one."""
    states = expr("stack(2, 1L, now, -1L, earlier)").alias("sign", "facts")
    signed = (
        changes.select(states).select("sign", "facts.*").select("sign", *contribution)
    )
    measures = [name for name in signed.columns if name not in ("sign", *key_cols)]
    return signed.filter(all_not_null(signed.columns)).select(
        *key_cols,
        col("sign").alias("trips"),
        *(expr(f"if(sign > 0, {name}, -{name})").alias(name) for name in measures),
    )


def _apply_deltas(
    totals: DataFrame, deltas: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return updated totals for the groups in ``deltas``, with tombstones for empty groups."""
    sums = [total(name).alias(name) for name in totals.columns if name not in key_cols]
    return (
        deltas.withColumn("touched", lit(True))
        .unionByName(totals, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*sums, bool_or("touched").alias("touched"))
        .filter("touched")
        .withColumn(TOMBSTONE_COLUMN, col("trips") == 0)
    )
