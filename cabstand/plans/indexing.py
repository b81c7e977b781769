"""Batch jobs that convert trips to documents for the dashboard's search index."""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    struct,
    to_date,
    to_json,
    when,
)

from cabstand.functions.geo import geo_point, is_in_coordinate_range, point
from cabstand.operators.decode import decode_lines, cast_trip_types
from cabstand.operators.enrich import ENRICHED_FIELDS, enrich
from cabstand.schemas import COORDINATE_COLUMNS, TRIP_ENDS
from cabstand.sources.search_index import FolderIndex, SearchIndex
from cabstand.sources.tables import read_table
from cabstand.sources.versions import VersionedFolder
from cabstand.sources.workspace import job_folder

log = logging.getLogger(__name__)

FLAT_DOCUMENT_MAPPING = {
    "file_name": "keyword",
    "line_no": "long",
    "id": "text",
    "vendor_id": "integer",
    "passenger_count": "integer",
    **dict.fromkeys(COORDINATE_COLUMNS, "double"),
    "store_and_fwd_flag": "keyword",
    "trip_duration": "integer",
    **ENRICHED_FIELDS,
}


def build_flat_documents(lines: DataFrame) -> DataFrame:
    """Build one enriched document per CSV record, with scalar coordinates and no timestamps."""
    return enrich(decode_lines(lines)).drop("pickup_datetime", "dropoff_datetime")


def rebuild_index(lines: DataFrame, index: SearchIndex) -> float:
    """Rebuild ``index`` from numbered CSV lines and return the elapsed time in seconds."""
    start_time = time.monotonic()
    index.rebuild(
        FLAT_DOCUMENT_MAPPING, build_flat_documents(lines), key=("file_name", "line_no")
    )
    elapsed = time.monotonic() - start_time
    log.info("rebuilt the trip index in %.1f seconds", elapsed)
    return elapsed


def rebuild_trip_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the search index of flat trip documents from CSV files, and read it back."""
    index = FolderIndex(spark, job_folder(spark, "flat_trip_index"))
    rebuild_index(read_table(spark, data_dir, "trip_file_lines"), index)
    return index.read()


def render_json(trips: DataFrame) -> DataFrame:
    """Serialize each trip as single-line JSON in ``doc``, or set ``refused_field`` if rejected.

    The index rejects geo points that are out of range or missing one of their two coordinates.
    Null fields and points with no coordinates are omitted from the document.
    """
    document_fields = struct(
        "id",
        "vendor_id",
        *(to_date(f"{end}_datetime").alias(f"{end}_datetime") for end in TRIP_ENDS),
        "passenger_count",
        "store_and_fwd_flag",
        "trip_duration",
        *(
            when(is_in_coordinate_range(end), geo_point(end)).alias(f"{end}_location")
            for end in TRIP_ENDS
        ),
    )
    document = to_json(document_fields, {"ignoreNullFields": "true"})
    invalid_fields = [
        when(_is_invalid_geo_point(end), f"{end}_location") for end in TRIP_ENDS
    ]
    return (
        cast_trip_types(trips)
        .withColumn("refused_field", coalesce(*invalid_fields))
        .withColumn("doc", when(col("refused_field").isNull(), document))
    )


def write_json_documents(trips: DataFrame, output_dir: str) -> str:
    """Write JSON lines to ``documents`` and rejected trips, with their reason, to ``refused``.

    Replaces any previous output in ``output_dir``. Returns the path that contains both.
    """
    rendered = render_json(trips)
    is_valid = col("refused_field").isNull()
    with VersionedFolder(trips.sparkSession, output_dir).new_version() as version:
        rendered.filter(is_valid).select("doc").write.text(f"{version.path}/documents")
        rendered.filter(~is_valid).drop("doc").write.parquet(f"{version.path}/refused")
    return version.path


def index_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render trips as JSON documents and quarantine those with invalid geo points."""
    trips = read_table(spark, data_dir, "labeled_trips")
    output_path = write_json_documents(trips, job_folder(spark, "json_documents"))
    documents = spark.read.text(f"{output_path}/documents").select(
        from_json("value", "id string")["id"].alias("id"), col("value").alias("doc")
    )
    rejected = spark.read.schema("id string, refused_field string").parquet(
        f"{output_path}/refused"
    )
    return rejected.unionByName(documents, allowMissingColumns=True)


def _is_invalid_geo_point(end: str) -> Column:
    return coalesce(*point(end)).isNotNull() & ~is_in_coordinate_range(end).eqNullSafe(
        True
    )
