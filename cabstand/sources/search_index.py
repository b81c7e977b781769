"""Search indexes backed by Elasticsearch or emulated with a Parquet directory."""

from __future__ import annotations

import base64
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.streaming import DataStreamWriter

from cabstand.functions.text import LONGEST_GRAM, SHORTEST_GRAM
from cabstand.schemas import SchemaMismatchError
from cabstand.session import configure
from cabstand.sources.file_sink import create_append_writer
from cabstand.sources.filesystem import StoragePath
from cabstand.sources.versions import VersionedFolder

IndexMapping = Mapping[str, str]

# Spark types that convert losslessly to each index field type. The first is the storage type.
FIELD_TYPES = {
    "keyword": ("string",),
    "text": ("string",),
    "integer": ("int",),
    "long": ("bigint", "int"),
    "float": ("float",),
    "double": ("double", "float"),
    "date": ("date",),
    "geo_point": ("array<double>",),
}

# Text is indexed as lowercased, ASCII-folded edge n-grams for search-as-you-type. Malformed geo
# points are ignored, since rejecting the document would fail the whole streaming query.
_ANALYSIS = {
    "filter": {
        "prefixes": {
            "type": "edge_ngram",
            "min_gram": SHORTEST_GRAM,
            "max_gram": LONGEST_GRAM,
        }
    },
    "analyzer": {
        "words": {"tokenizer": "standard", "filter": ["lowercase", "asciifolding"]},
        "prefixes": {
            "tokenizer": "standard",
            "filter": ["lowercase", "asciifolding", "prefixes"],
        },
    },
}
_FIELD_OPTIONS = {
    "text": {"analyzer": "prefixes", "search_analyzer": "words"},
    "geo_point": {"ignore_malformed": True},
}

REQUEST_TIMEOUT_SECONDS = 60
_DOCUMENT_ID = "document_id"


class SearchIndex(Protocol):
    """Search index interface used by jobs. ``key`` lists the columns that identify a document."""

    def rebuild(
        self, mapping: IndexMapping, documents: DataFrame, key: Sequence[str]
    ) -> None:
        """Drop the index if it exists, create it with ``mapping`` and load ``documents``."""

    def stream_writer(
        self,
        mapping: IndexMapping,
        documents: DataFrame,
        key: Sequence[str],
        checkpoint: str,
    ) -> DataStreamWriter:
        """Return an exactly-once stream writer, creating the index with ``mapping`` if missing."""

    def read(self) -> DataFrame:
        """Read all documents."""


def cast_to_mapping(documents: DataFrame, mapping: IndexMapping) -> DataFrame:
    """Cast documents to the mapped types, or raise an error listing every incompatible field."""
    mismatches = [
        f"{name} is {data_type} but mapped as {mapping.get(name, 'nothing')}"
        for name, data_type in documents.dtypes
        if data_type not in FIELD_TYPES.get(mapping.get(name), ())
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"documents do not fit the index: {'; '.join(mismatches)}"
        )
    return documents.select(
        *(col(name).cast(FIELD_TYPES[mapping[name]][0]) for name in documents.columns)
    )


class FolderIndex:
    """A Parquet-backed index. A rebuild atomically replaces the old index once complete."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)

    def rebuild(
        self, mapping: IndexMapping, documents: DataFrame, key: Sequence[str]
    ) -> None:
        with self._folder.new_version() as version:
            cast_to_mapping(documents, mapping).write.parquet(version.path)
            version.notes.update(mapping=dict(mapping), streamed=False)

    def stream_writer(
        self,
        mapping: IndexMapping,
        documents: DataFrame,
        key: Sequence[str],
        checkpoint: str,
    ) -> DataStreamWriter:
        if self._folder.latest() is None:
            with self._folder.new_version() as initial_version:
                StoragePath(self._folder.spark, initial_version.path).make_folder()
                initial_version.notes.update(mapping=dict(mapping), streamed=True)
        version = self._folder.current()
        if not version.notes["streamed"]:
            raise ValueError(
                f"{self._folder.path} was filled in batch; give the stream its own"
            )
        typed_df = cast_to_mapping(documents, version.notes["mapping"])
        return create_append_writer(typed_df, version.path, checkpoint)

    def read(self) -> DataFrame:
        version = self._folder.current()
        fields = version.notes["mapping"].items()
        schema = ", ".join(
            f"`{name}` {FIELD_TYPES[field_type][0]}" for name, field_type in fields
        )
        return self._folder.spark.read.schema(schema).parquet(version.path)


@dataclass(frozen=True)
class ElasticsearchIndex:
    """An Elasticsearch index at ``url``. Requires the ``elasticsearch-spark`` connector.

    ``options`` are passed to the connector. The key is used as the document ID, so task retries
    and batch replays are idempotent.
    """

    spark: SparkSession
    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.name or self.name.startswith("_") or set(self.name) & set("*,"):
            raise ValueError(f"{self.name!r} is not the name of a single index")

    def rebuild(
        self, mapping: IndexMapping, documents: DataFrame, key: Sequence[str]
    ) -> None:
        keyed_df = self._keyed(cast_to_mapping(documents, mapping), key)
        self.drop()
        self.create(mapping)
        keyed_df.write.format("es").options(**self.sink_options()).save(mode="append")

    def stream_writer(
        self,
        mapping: IndexMapping,
        documents: DataFrame,
        key: Sequence[str],
        checkpoint: str,
    ) -> DataStreamWriter:
        existing_mapping = self.mapping()
        if existing_mapping is None:
            self.create(mapping)
        keyed_df = self._keyed(
            cast_to_mapping(documents, {**mapping, **(existing_mapping or {})}), key
        )
        writer = keyed_df.writeStream.format("es")
        return writer.options(checkpointLocation=checkpoint, **self.sink_options())

    def read(self) -> DataFrame:
        return (
            configure(self.spark).read.format("es").options(**self._connection()).load()
        )

    def drop(self) -> None:
        self._call("DELETE")

    def create(self, mapping: IndexMapping) -> None:
        properties = {
            name: {"type": field_type, **_FIELD_OPTIONS.get(field_type, {})}
            for name, field_type in mapping.items()
        }
        body = {
            "settings": {"analysis": _ANALYSIS},
            "mappings": {"properties": properties},
        }
        self._call("PUT", body=body)

    def mapping(self) -> dict[str, str] | None:
        """Return the index's field types, or None if the index does not exist."""
        response = self._call("GET", "/_mapping")
        if response is None:
            return None
        properties = next(iter(response.values()))["mappings"].get("properties", {})
        return {name: spec.get("type", "object") for name, spec in properties.items()}

    def sink_options(self) -> dict[str, str]:
        id_options = {"es.mapping.id": _DOCUMENT_ID, "es.mapping.exclude": _DOCUMENT_ID}
        return {**self._connection(), **id_options}

    def _connection(self) -> dict[str, str]:
        return {"es.nodes": self.url, "es.resource": self.name, **self.options}

    @staticmethod
    def _keyed(documents: DataFrame, key: Sequence[str]) -> DataFrame:
        return documents.withColumn(_DOCUMENT_ID, concat_ws(":", *key))

    def _call(self, method: str, endpoint: str = "", body: Any = None) -> Any:
        headers = {"Content-Type": "application/json"}
        if user := self.options.get("es.net.http.auth.user"):
            credentials = f"{user}:{self.options.get('es.net.http.auth.pass', '')}"
            headers["Authorization"] = (
                f"Basic {base64.b64encode(credentials.encode()).decode()}"
            )
        request_url = f"{self.url.rstrip('/')}/{quote(self.name, safe='')}{endpoint}"
        payload = None if body is None else json.dumps(body).encode()
        request = Request(request_url, payload, headers, method=method)
        try:
            with urlopen(request, timeout=REQUEST_TIMEOUT_SECONDS) as response:
                return json.load(response)
        except HTTPError as error:
            if error.code == HTTPStatus.NOT_FOUND and method != "PUT":
                return None
            raise
