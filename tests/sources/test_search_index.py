import json
from io import BytesIO
from urllib.error import HTTPError

import pytest

from cabstand.schemas import SchemaMismatchError
from cabstand.sources import search_index
from cabstand.sources.search_index import (
    ElasticsearchIndex,
    FolderIndex,
    cast_to_mapping,
)


@pytest.fixture
def cluster(monkeypatch):
    """Mock an Elasticsearch cluster and return its index definitions, keyed by URL."""
    indexes = {}

    def fake_urlopen(request, timeout):
        url = request.full_url.removesuffix("/_mapping")
        if request.method == "PUT":
            indexes[url] = json.loads(request.data)
        if url not in indexes:
            raise HTTPError(url, 404, "no such index", {}, None)
        definition = indexes.pop(url) if request.method == "DELETE" else indexes[url]
        return BytesIO(json.dumps({"trips": definition}).encode())

    monkeypatch.setattr(search_index, "urlopen", fake_urlopen)
    return indexes


def test_cast_to_mapping_allows_only_widening_casts(spark):
    documents_df = spark.sql("SELECT 1 AS riders, 2.5D AS speed")
    widened_df = cast_to_mapping(documents_df, {"riders": "long", "speed": "double"})
    assert widened_df.dtypes == [("riders", "bigint"), ("speed", "double")]
    with pytest.raises(
        SchemaMismatchError, match="riders is int but mapped as nothing; speed is"
    ):
        cast_to_mapping(documents_df, {"speed": "long"})


def test_rebuild_replaces_mapping_and_documents(spark, tmp_path):
    index = FolderIndex(spark, str(tmp_path))
    index.rebuild({"old": "long"}, spark.range(9).toDF("old"), ["old"])
    index.rebuild({"id": "long"}, spark.range(1), ["id"])
    assert [row.asDict() for row in index.read().collect()] == [{"id": 0}]


def test_create_applies_mapping_and_drop_is_idempotent(spark, cluster):
    index = ElasticsearchIndex(spark, "http://search.example:9200/", "trips")
    mapping = {"id": "text", "pickup_location": "geo_point"}
    index.create(mapping)
    definition = cluster["http://search.example:9200/trips"]
    analyzers = definition["settings"]["analysis"]["analyzer"]
    assert definition["mappings"]["properties"]["id"]["analyzer"] in analyzers
    assert index.mapping() == mapping
    index.drop()
    index.drop()
    assert index.mapping() is None


def test_stream_writer_validates_schema_against_existing_mapping(
    spark, cluster, tmp_path
):
    index = ElasticsearchIndex(spark, "http://search.example:9200", "trips")
    index.create({"value": "integer"})
    documents_df = spark.readStream.format("rate").load().select("value")
    with pytest.raises(SchemaMismatchError):
        index.stream_writer({"value": "long"}, documents_df, ["value"], str(tmp_path))


@pytest.mark.parametrize("name", ["", "_all", "trips*", "a,b"])
def test_rejects_multi_index_names(spark, name):
    with pytest.raises(ValueError, match="single index"):
        ElasticsearchIndex(spark, "http://search.example:9200", name)
