"""Trip archive maintenance: monthly partitions and incremental upserts from new deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index, trim, when

from cabstand.functions.aggregates import row_count, total
from cabstand.functions.calendar import year_month
from cabstand.functions.parsing import csv_width
from cabstand.operators.decode import decode_lines, filter_data_lines, cast_trip_types
from cabstand.operators.enrich import is_pickup_in_month
from cabstand.operators.joins import Lookup, estimate_row_bytes
from cabstand.operators.rows import latest_per_key
from cabstand.schemas import LABELED, to_ddl
from cabstand.sources.filesystem import StoragePath
from cabstand.sources.tables import read_table
from cabstand.sources.versions import VersionedFolder
from cabstand.sources.workspace import job_folder, materialize_with_metrics

UNKNOWN_MONTH = "unknown"

# Limits write amplification: updating one trip rewrites at most this many rows.
ROWS_PER_FILE = 2_000_000

_BLANK_FIRST_FIELD = r'\A(?: *|" *"),'


class MonthlyArchive:
    """Typed trips partitioned by pickup month, with missing pickup times under ``unknown``.

    Each commit maps every month to its partition folder. Reloading a month writes a new folder
    for it and leaves all other files unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def load(self, trips: DataFrame) -> None:
        """Overwrite the entire archive with ``trips``."""
        self._store(self._by_month(trips), kept={})

    def reload_month(self, trips: DataFrame, month: str) -> None:
        """Overwrite one month (``yyyy-MM``) with matching ``trips``, or drop it if none match."""
        retained_partitions = dict(self._folder.current().notes["months"])
        retained_partitions.pop(month, None)
        if month != UNKNOWN_MONTH:
            trips = trips.filter(is_pickup_in_month(month))
        self._store(
            self._by_month(trips).filter(col("pickup_month") == month),
            retained_partitions,
        )

    def month_paths(self) -> dict[str, str]:
        """Return the partition path of each month."""
        months = self._folder.current().notes["months"]
        return {
            month: f"{self._folder.path}/{folder}" for month, folder in months.items()
        }

    def read(self, *months: str) -> DataFrame:
        """Read trips for the given months, or for all months if none are given."""
        partition_paths = self.month_paths()
        paths = [
            partition_paths[month]
            for month in months or partition_paths
            if month in partition_paths
        ]
        return self._spark.read.schema(LABELED).parquet(*paths)

    def manifest(self) -> DataFrame:
        """Return the trip count, total duration, and first and last pickup time per month."""
        return (
            self.read()
            .groupBy(_pickup_month())
            .agg(
                row_count().alias("trips"),
                F.sum("trip_duration").alias("total_duration"),
                F.min("pickup_datetime").alias("first_pickup"),
                F.max("pickup_datetime").alias("last_pickup"),
            )
        )

    @staticmethod
    def _by_month(trips: DataFrame) -> DataFrame:
        return cast_trip_types(trips).select(*LABELED.names, _pickup_month())

    def _store(self, trips: DataFrame, kept: dict[str, str]) -> None:
        with self._folder.new_version() as version:
            # Each task writes its own files for each month partition, avoiding a shuffle.
            trips.write.partitionBy("pickup_month").parquet(version.path)
            new_partitions = {
                name.removeprefix("pickup_month="): f"{version.name}/{name}"
                for name in StoragePath(self._spark, version.path).children()
                if name.startswith("pickup_month=")
            }
            version.notes["months"] = kept | new_partitions
            version.uses = [_version_from_path(folder) for folder in kept.values()]


def archive_trips_by_month(
    spark: SparkSession, data_dir: str, reloaded_month: str = "2024-02"
) -> DataFrame:
    """Write the archive partitioned by pickup month, reload one month, and return the manifest."""
    trips = read_table(spark, data_dir, "labeled_trips")
    archive = MonthlyArchive(spark, job_folder(spark, "monthly_archive"))
    archive.load(trips)
    archive.reload_month(trips, reloaded_month)
    return archive.manifest()


class TripUpsertTable:
    """A copy-on-write trip table that upserts delivered records by id.

    A merge scans the table's ids, rewrites only the files that contain an incoming id, and reuses
    the rest. The new file list and the rejected records are committed together. Readers see the
    previous version until the commit, so an interrupted merge is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str, file_rows: int = ROWS_PER_FILE):
        self._spark, self._file_rows = spark, file_rows
        self._folder = VersionedFolder(spark, path)

    def merge(self, lines: DataFrame, into: DataFrame | None = None) -> None:
        """Upsert numbered CSV lines, reinitializing the table from ``into`` if it is given."""
        validated = filter_data_lines(lines).withColumn("reason", _rejection_reason())
        updates, update_ids = _deduplicate_records(
            decode_lines(validated.filter(col("reason").isNull()).drop("reason"))
        )
        retained_files: list[str] = []
        if into is None:
            files = self._folder.current().notes["files"]
            matched_rows = update_ids.join_to(
                self._scan(files).select("id", _file()), ["id"], "left_semi"
            )
            touched_files = {
                row.file for row in matched_rows.select("file").distinct().collect()
            }
            into, retained_files = self._scan(sorted(touched_files)), sorted(
                set(files) - touched_files
            )
        with self._folder.new_version() as version:
            merged = _upsert_records(into, updates, update_ids).sortWithinPartitions(
                "id"
            )
            merged.write.option("maxRecordsPerFile", self._file_rows).parquet(
                f"{version.path}/trips"
            )
            validated.filter(col("reason").isNotNull()).write.parquet(
                f"{version.path}/refused"
            )
            file_names = StoragePath(self._spark, f"{version.path}/trips").children()
            new_files = [
                f"{version.name}/trips/{name}"
                for name in file_names
                if name.endswith(".parquet")
            ]
            version.notes["files"] = retained_files + new_files
            version.uses = [_version_from_path(file) for file in retained_files]

    def files(self) -> list[str]:
        """Return the data file paths of the current table version."""
        return [
            f"{self._folder.path}/{file}"
            for file in self._folder.current().notes["files"]
        ]

    def read(self) -> DataFrame:
        """Read all trips, each with its ``outcome`` from the latest merge."""
        version = self._folder.current()
        outcome = when(
            _file().startswith(f"{version.name}/"), col("outcome")
        ).otherwise("kept")
        return self._scan(version.notes["files"]).withColumn("outcome", outcome)

    def refused(self) -> DataFrame:
        """Return the lines rejected by the latest merge, with file, line number and ``reason``."""
        return self._spark.read.parquet(f"{self._folder.current().path}/refused")

    def _scan(self, files: list[str]) -> DataFrame:
        paths = [f"{self._folder.path}/{file}" for file in files]
        return self._spark.read.schema(f"{to_ddl(LABELED)}, outcome string").parquet(
            *paths
        )


def merge_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly delivered CSV files into the archive by id, avoiding a full reload."""
    table = TripUpsertTable(spark, job_folder(spark, "merged_trips"))
    archive = read_table(spark, data_dir, "labeled_trips")
    table.merge(read_table(spark, data_dir, "trip_file_lines"), into=archive)
    return table.read()


def _deduplicate_records(records: DataFrame) -> tuple[DataFrame, Lookup]:
    """Return the last delivered record for each trimmed id, and a lookup of those ids."""
    latest = latest_per_key(
        records.withColumn("id", trim("id")), ["id"], ["file_name", "line_no"]
    )
    deduplicated, metrics = materialize_with_metrics(
        latest.select(*LABELED.names),
        id_bytes=total(estimate_row_bytes(latest.select("id"))),
    )
    return deduplicated, Lookup(deduplicated.select("id"), metrics["id_bytes"])


def _upsert_records(
    target: DataFrame, updates: DataFrame, update_ids: Lookup
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows with a matching trimmed id.

    ``outcome`` records whether a row was ``updated``, ``inserted`` or ``kept``.
    """
    existing = cast_trip_types(target.select(*LABELED.names)).withColumn(
        "id", trim("id")
    )
    unchanged = update_ids.join_to(existing, ["id"], "left_anti").withColumn(
        "outcome", lit("kept")
    )
    matched_ids = update_ids.join_to(
        existing.select("id"), ["id"], "left_semi"
    ).distinct()
    upserted = updates.join(
        matched_ids.withColumn("outcome", lit("updated")), "id", "left"
    )
    return unchanged.unionByName(upserted.fillna({"outcome": "inserted"}))


def _file() -> Column:
    """Return a row's data file path, relative to the table root."""
    return substring_index("_metadata.file_path", "/", -3).alias("file")


def _version_from_path(relative_path: str) -> str:
    return relative_path.partition("/")[0]


def _pickup_month() -> Column:
    return coalesce(year_month("pickup_datetime"), lit(UNKNOWN_MONTH)).alias(
        "pickup_month"
    )


def _rejection_reason() -> Column:
    """Return the reason a record cannot be merged, or null if it is valid."""
    has_wrong_field_count = csv_width("line_text") != len(LABELED)
    has_blank_id = col("line_text").rlike(_BLANK_FIRST_FIELD)
    return when(has_wrong_field_count, "field_count").when(has_blank_id, "no_id")
