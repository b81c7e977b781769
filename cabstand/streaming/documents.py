"""Stream trip documents into the dashboard's search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabstand.operators.decode import decode_messages, filter_data_messages
from cabstand.operators.enrich import ENRICHED_FIELDS, to_geo_documents, enrich
from cabstand.schemas import LABELED, POSITION_COLUMNS
from cabstand.sources.search_index import FolderIndex, SearchIndex
from cabstand.sources.topics import Topic, topic_from_table
from cabstand.sources.workspace import job_folder
from cabstand.streaming.runner import EVERY_TEN_SECONDS, run_until_caught_up, start

GEO_DOCUMENT_MAPPING = {
    "msg_partition": "integer",
    "msg_offset": "long",
    "id": "text",
    "vendor_id": "integer",
    "pickup_datetime": "date",
    "dropoff_datetime": "date",
    "passenger_count": "integer",
    "store_and_fwd_flag": "keyword",
    "trip_duration": "integer",
    **ENRICHED_FIELDS,
    "pickup_location": "geo_point",
    "dropoff_location": "geo_point",
}


def build_geo_documents(messages: DataFrame) -> DataFrame:
    """Build an enriched document, with partition and offset, per non-blank, non-header message."""
    trips = decode_messages(filter_data_messages(messages)).select(
        *POSITION_COLUMNS, *LABELED.names
    )
    return to_geo_documents(enrich(trips))


def start_document_indexer(
    source: Topic, index: SearchIndex, checkpoint: str, trigger: str = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Index each message's document once. Fails at startup on an index mapping mismatch."""
    documents = build_geo_documents(source.stream())
    writer = index.stream_writer(
        GEO_DOCUMENT_MAPPING, documents, POSITION_COLUMNS, checkpoint
    )
    return start(source.spark, writer, trigger)


def stream_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the trip topic as enriched geo documents and return the index contents."""
    index = FolderIndex(spark, job_folder(spark, "trip_index"))
    run_until_caught_up(
        spark,
        start_document_indexer,
        topic_from_table(spark, data_dir, "trip_messages"),
        index,
    )
    return index.read()
