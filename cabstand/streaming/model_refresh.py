"""Streaming scorer that retrains on completed trips and hot-swaps models.

Event time is divided into periods. Each period's model is trained on trips reported before the
period began, and each request is scored by the latest model whose period had begun when its trip
started. This prevents data leakage and never delays a request. A backlog is processed with one
model per period, just as live traffic would have been.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    floor,
    greatest,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.aggregates import row_count
from cabstand.functions.calendar import to_micros
from cabstand.ml.exported_forest import ExportedForest
from cabstand.ml.features import (
    FEATURE_SCHEMA,
    FEATURES,
    is_inlier,
    scorable_rows,
    training_rows,
)
from cabstand.ml.forest import (
    ForestSettings,
    NoTrainingRows,
    fit_each,
    fit_forest,
    training_set,
)
from cabstand.ml.promotion import ModelRegistry
from cabstand.operators.decode import decode_completed_trips, decode_requests
from cabstand.operators.joins import join_lookup
from cabstand.operators.rows import latest_per_key
from cabstand.schemas import MESSAGE_ORDER, POSITION_COLUMNS
from cabstand.sources.topics import Topic, topic_from_table
from cabstand.sources.versions import Version
from cabstand.sources.workspace import (
    job_folder,
    scratch_scope,
    materialize,
    materialize_with_metrics,
)
from cabstand.streaming.batch_table import BatchTable, TableLayout
from cabstand.streaming.runner import (
    EVERY_TEN_SECONDS,
    run_until_caught_up,
    start_foreach_batch,
)

_REQUEST_DDL = f"msg_partition int, msg_offset bigint, id string, {FEATURE_SCHEMA}"
_SCORED = TableLayout(f"{_REQUEST_DDL}, model_version int, prediction double")
_FINISHED = TableLayout(
    f"{_REQUEST_DDL}, msg_timestamp timestamp, label int, period bigint",
    cluster_by=["period"],
)
_PERIODS = TableLayout("period bigint, trips bigint", key=["period"])


@dataclass(frozen=True)
class RefreshPolicy:
    """Retraining schedule and training window.

    Periods have length ``interval`` and are aligned to the Unix epoch. A period's model is trained
    once ``quorum`` trips have been reported both before and since its start, so a few bad
    timestamps cannot trigger retraining. Training uses the latest message of each earlier trip,
    excluding outliers. If set, ``memory`` limits the lookback window.
    """

    interval: timedelta = timedelta(days=30)
    quorum: int = 20
    memory: timedelta | None = None
    settings: ForestSettings = ForestSettings()


class RefreshingScorer:
    """Maintains the ``models`` registry and the ``scored`` requests table under one folder.

    Requests that predate the first model are scored by ``initial`` as version 0. Without
    ``initial``, they get a null version and prediction. The interval must not change for a folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: RefreshPolicy = RefreshPolicy(),
        initial: ExportedForest | None = None,
    ):
        self.models = ModelRegistry(spark, f"{folder}/models")
        self.scored = BatchTable(spark, f"{folder}/scored", _SCORED)
        self._finished = BatchTable(spark, f"{folder}/finished", _FINISHED)
        self._periods = BatchTable(spark, f"{folder}/periods", _PERIODS)
        self._spark = spark
        self._policy = policy
        self._initial = initial
        self._loaded: dict[int, ExportedForest] = {}

    def start(
        self,
        trips: Topic,
        requests: Topic,
        checkpoint: str,
        trigger: str = EVERY_TEN_SECONDS,
    ) -> StreamingQuery:
        """Start the query that trains on ``trips`` and scores ``requests``."""
        time_cols = "msg_timestamp", "pickup_datetime"
        report_period = self._period_of(greatest(*time_cols))
        start_period = self._period_of(least(*time_cols))
        completed = training_rows(
            decode_completed_trips(trips.stream()), "id", *MESSAGE_ORDER, report_period
        )
        scorable = scorable_rows(decode_requests(requests.stream()))
        started = scorable.select(*POSITION_COLUMNS, "id", *FEATURES, start_period)
        events = completed.unionByName(started, allowMissingColumns=True)
        return start_foreach_batch(events, self._advance, checkpoint, trigger)

    def training_trips(self, period: int) -> DataFrame:
        """Return the stored trips used to train the model for ``period``."""
        return _standing(self._finished.read(where=self._known_to(period)))

    def _training_rows(self, periods: list[int]) -> dict[int, DataFrame]:
        """Return the features and labels of each period's ``training_trips``, sharing one shuffle.

        A trip whose messages all fall in one period has the same latest message for every model
        trained on it. Only trips that span several periods need deduplicating per model.
        """
        if len(periods) < 2:
            return {period: self.training_trips(period) for period in periods}
        stored = self._finished.read(where=self._known_to(*periods))
        columns = [*FEATURES, "label", "period"]
        latest = max_by(struct(*columns), struct(*MESSAGE_ORDER)).alias("latest")
        trips = materialize(
            stored.groupBy("id")
            .agg(latest, (F.min("period") < F.max("period")).alias("recurs"))
            .select(when(col("recurs"), col("id")).alias("id"), "recurs", "latest.*")
        )
        single_period = trips.filter(~col("recurs") & is_inlier()).select(columns)
        multi_period = materialize(
            join_lookup(
                stored, trips.filter("recurs").select("id"), ["id"], "left_semi"
            )
        )

        def select_rows(in_window: Column) -> DataFrame:
            return single_period.filter(in_window).union(
                _standing(multi_period.filter(in_window)).select(columns)
            )

        return {period: select_rows(self._known_to(period)) for period in periods}

    def _known_to(self, *periods: int) -> Column:
        """Build a filter for stored messages in the overall training window of ``periods``."""
        in_window = col("period") < max(periods)
        if self._policy.memory:
            in_window &= (
                col("period")
                >= min(periods) + self._policy.memory // -self._policy.interval
            )
        return in_window

    def _advance(self, batch_id: int, batch: DataFrame) -> None:
        is_request = col("label").isNull()
        batch, metrics = materialize_with_metrics(
            batch, asked=collect_set(when(is_request, col("period")))
        )
        trips = batch.filter(~is_request)
        self._finished.write(batch_id, trips)
        counts = trips.groupBy("period").agg(row_count().alias("trips"))
        counts = counts.unionByName(self._periods.read(before=batch_id))
        self._periods.write(
            batch_id, counts.groupBy("period").agg(F.sum("trips").alias("trips"))
        )
        self._retrain(self._due_periods())
        self.scored.write(
            batch_id, self._score(batch.filter(is_request), metrics["asked"])
        )

    def _due_periods(self) -> list[int]:
        """Return periods after the latest model's with enough trips before and since they began."""
        trips = col("trips")
        min_trips = self._policy.quorum
        trips_before = F.sum(trips).over(Window.orderBy("period")) - trips
        trips_since = F.sum(trips).over(Window.orderBy(desc("period")))
        due = self._periods.read().withColumn(
            "is_due", least(trips_before, trips_since) >= min_trips
        )
        if latest_version := self.models.latest():
            due = due.filter(col("period") > latest_version.notes["period"])
        return sorted(row.period for row in due.filter("is_due").collect())

    def _retrain(self, periods: list[int]) -> None:
        settings = self._policy.settings
        rows_by_period = self._training_rows(periods)

        def train(period: int) -> tuple[int, ExportedForest, int] | None:
            with scratch_scope():
                try:
                    training_data = training_set(rows_by_period[period])
                except NoTrainingRows:
                    return None
                model = ExportedForest.of_pipeline(
                    self._spark, fit_forest(training_data, settings)
                )
            return period, model, training_data.trips

        for period, model, trip_count in filter(
            None, fit_each(self._spark, train, periods)
        ):
            metadata = {
                "period": period,
                "settings": asdict(settings),
                "rows_used": trip_count,
            }
            self._loaded[
                self.models.register(model, serving=True, **metadata).number
            ] = model

    def _score(self, requests: DataFrame, periods: list[int]) -> DataFrame:
        """Score each request with its period's model. ``periods`` lists the requests' periods."""
        scored_dfs, used_models = [], {}
        for version in self.models.history():
            start_period = version.notes["period"]
            if periods and max(periods) >= start_period:
                used_models[version.number] = self._forest(version)
                scored = used_models[version.number].score(
                    requests.filter(col("period") >= start_period)
                )
                scored_dfs.append(
                    scored.withColumn("model_version", lit(version.number))
                )
                requests = requests.filter(col("period") < start_period)
            if not (periods := [period for period in periods if period < start_period]):
                break
        self._loaded = used_models or self._loaded
        if self._initial:
            fallback_df = self._initial.score(requests).withColumn(
                "model_version", lit(0)
            )
        else:
            fallback_df = requests.selectExpr(
                "*", "double(NULL) prediction", "int(NULL) model_version"
            )
        return reduce(DataFrame.unionByName, scored_dfs, fallback_df)

    def _forest(self, version: Version) -> ExportedForest:
        return self._loaded.get(version.number) or ExportedForest.load(
            self._spark, version.path
        )

    def _period_of(self, timestamp: Column) -> Column:
        return floor(unix_micros(timestamp) / to_micros(self._policy.interval)).alias(
            "period"
        )


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain every 30 days of event time and return scored requests with their model version."""
    scorer = RefreshingScorer(spark, job_folder(spark, "refreshing_scorer"))
    topics = [
        topic_from_table(spark, data_dir, name)
        for name in ("trip_messages", "request_messages")
    ]
    run_until_caught_up(spark, scorer.start, *topics)
    return scorer.scored.read()


def _standing(messages: DataFrame) -> DataFrame:
    """Deduplicate to the latest message per trip, then drop outliers."""
    return latest_per_key(messages, ["id"], MESSAGE_ORDER).filter(is_inlier())
