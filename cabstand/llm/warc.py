"""WARC records for web pages, and a content-addressed archive that deduplicates payloads.

A *record* is the bytes of a WARC header and its block, excluding the two CRLFs that separate
records in a file. Its *head* is everything before the payload: the WARC header and, if the block is
an HTTP message, the HTTP header. The archive stores heads verbatim in one table and payloads in
another, keyed by SHA-256. Joining the two reconstructs the records byte for byte.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    lower,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    replace,
    sha2,
    struct,
    substr,
    substring_index,
    when,
)

from cabstand.functions.aggregates import row_count
from cabstand.llm.arrays import SLICE_BYTES
from cabstand.operators.joins import Lookup, join_lookup
from cabstand.sources.filesystem import StoragePath
from cabstand.sources.workspace import scratch_scope, materialize

MIN_REVISIT_BYTES = 100
PAGE_URN = "urn:page:"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END, _BLANK_LINE = "\r\n", "\r\n\r\n"
_HEADS_SCHEMA = "head binary, digest string, is_pointer boolean"
_PAYLOADS_SCHEMA = "digest string, payload binary"


@dataclass(frozen=True)
class Archive:
    """A directory holding the ``heads`` and ``payloads`` tables. Supports one writer at a time."""

    spark: SparkSession
    folder: str

    def add(self, records: DataFrame) -> None:
        """Append the ``record`` column, storing every head and any payloads not already stored.

        Null records are skipped and duplicates are kept. The job fails if a payload does not match
        its declared SHA-256. Payloads are written first, so an interrupted job leaves no orphaned
        heads. Only duplicated payloads are shuffled.
        """
        parsed = _split_and_digest_records(
            _block_filter_pushdown(records.select("record")).dropna()
        )
        with scratch_scope():
            heads = materialize(parsed.drop("payload"))
            stored = self._table("payloads", _PAYLOADS_SCHEMA).selectExpr(
                "digest", "true AS is_stored"
            )
            duplicate_lookup = Lookup.of(
                heads.filter("NOT is_pointer")
                .groupBy("digest")
                .count()
                .join(stored, "digest", "left")
                .filter("count > 1 OR is_stored")
                .selectExpr("digest", "is_stored IS NULL AS is_new")
            )
            incoming = duplicate_lookup.join_to(
                parsed.filter("NOT is_pointer"), ["digest"], "left"
            )
            unique = incoming.filter("is_new IS NULL").select("digest", "payload")
            deduplicated = (
                incoming.filter("is_new").select("digest", "payload").distinct()
            )
            self._append(unique.unionByName(deduplicated), "payloads")
            self._append(heads, "heads")

    def records(self) -> DataFrame:
        """Return each original ``record`` with its resolved ``payload``.

        A revisit whose payload was never added has a null payload. The job fails if any other
        payload is missing, or if a stored payload no longer matches its digest.
        """
        payload = col("payload")
        integrity_error = raise_error(
            concat(lit("damaged or missing payload "), "digest")
        )
        payloads = self._table("payloads", _PAYLOADS_SCHEMA).withColumn(
            "payload",
            when(sha2(payload, 256) == col("digest"), payload).otherwise(
                integrity_error
            ),
        )
        record = when(col("is_pointer"), col("head")).otherwise(
            concat("head", coalesce(payload, integrity_error))
        )
        joined = Lookup.large(payloads).join_to(
            self._table("heads", _HEADS_SCHEMA), ["digest"], "left"
        )
        return joined.select(record.alias("record"), "payload")

    def _table(self, name: str, schema: str) -> DataFrame:
        if not StoragePath(self.spark, f"{self.folder}/{name}").exists():
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _append(self, df: DataFrame, name: str) -> None:
        df.write.parquet(f"{self.folder}/{name}", mode="append", compression="zstd")


def build_page_records(pages: DataFrame, captured_at: str) -> DataFrame:
    """Build a ``record`` dated ``captured_at`` for each row of ``page_id``, ``url`` and ``html``.

    Among duplicate payloads of at least ``MIN_REVISIT_BYTES``, the smallest id becomes the response
    record and larger ids become revisit records. Rows that tie for the smallest id, or have a null
    id, are also responses. Null HTML is treated as empty and a null URL as ``about:blank``. Line
    breaks, tabs and spaces in URLs are percent-encoded. Other columns are ignored.
    """
    url = coalesce(col("url"), lit("about:blank"))
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", url.alias("url"), payload.alias("payload")
    ).withColumns({"digest": sha2("payload", 256), "size": octet_length("payload")})
    originals = (
        hashed_pages.filter(
            (col("size") >= MIN_REVISIT_BYTES) & col("page_id").isNotNull()
        )
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), row_count().alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = col("original") < col("page_id")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    block_size = octet_length(http_header) + when(is_revisit, 0).otherwise(col("size"))
    fallback_id = concat(
        lit("<urn:sha256:"), sha2(concat("url", "digest"), 256), lit(">")
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": coalesce(_record_id("page_id"), fallback_id),
            "WARC-Date": lit(captured_at),
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id("original")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": block_size,
        },
    )
    head = concat(warc_header, http_header).cast("binary")
    record = concat(head, when(is_revisit, lit(b"")).otherwise(col("payload")))
    return join_lookup(hashed_pages, originals, ["digest"], "left").select(
        record.alias("record")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ``record`` into WARC ``header``, ``head`` and ``body``, replacing existing columns."""
    text = col("record").cast("string")
    is_http = lower(header_field("Content-Type")).startswith("application/http")
    headers = when(is_http, substring_index(text, _BLANK_LINE, 2)).otherwise(
        col("header")
    )
    return (
        records.withColumn("header", substring_index(text, _BLANK_LINE, 1))
        .withColumn(
            "head", substr("record", lit(1), octet_length(headers) + len(_BLANK_LINE))
        )
        .withColumn("body", substr("record", octet_length("head") + 1))
    )


def header_field(name: str) -> Column:
    """Extract a field from the ``header`` column; null if it is missing or empty."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)"
    return nullif(regexp_extract("header", pattern, 1), lit(""))


def parse_page_id(name: str) -> Column:
    """Extract the page id from a ``header`` field, if ``build_page_records`` wrote it."""
    return regexp_extract(header_field(name), rf"^<{PAGE_URN}(.+)>$", 1).try_cast(
        "long"
    )


def write_warc_files(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write the ``record`` column to a new directory, one WARC file per partition."""
    non_null = records.filter(col("record").isNotNull()).select(
        col("record").cast("string")
    )
    non_null.write.text(output_dir, compression=compression, lineSep=_BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a ``record`` column. Tasks load one file at a time."""

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in _iter_records(content.as_py()):
                buffer.append(record)
                buffer_bytes += len(record)
                if buffer_bytes >= SLICE_BYTES:
                    yield pa.record_batch({"record": buffer})
                    buffer, buffer_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(split_files, "record binary")


def _iter_records(content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content[:2] == b"\x1f\x8b"
        else io.BytesIO(content)
    )
    while header := stream.readline():
        if header.isspace():
            continue
        while not header.endswith(_BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
        length = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length[1])) if length else b""
        if not (
            header.startswith(b"WARC/") and length and len(block) == int(length[1])
        ):
            raise ValueError(f"malformed or cut-off WARC record: {header[:200]!r}")
        yield header + block


def _split_and_digest_records(records: DataFrame) -> DataFrame:
    """Split each record into ``head`` and ``payload``, and add the verified payload ``digest``."""
    declared = regexp_extract(
        header_field("WARC-Payload-Digest"), "(?i)^sha256:([0-9a-f]{64})$", 1
    )
    parsed = parse_records(records).select(
        "head",
        col("body").alias("payload"),
        sha2("body", 256).alias("actual"),
        nullif(lower(declared), lit("")).alias("declared"),
        header_field("WARC-Type").eqNullSafe("revisit").alias("is_revisit"),
    )
    is_pointer = expr(
        "is_revisit AND declared IS NOT NULL AND octet_length(payload) = 0"
    )
    mismatch_error = raise_error(
        concat(lit("payload does not have its declared digest "), "declared")
    )
    digest = (
        when(is_pointer, col("declared"))
        .when(col("declared") != col("actual"), mismatch_error)
        .otherwise(col("actual"))
    )
    return _block_filter_pushdown(
        parsed.select(
            "head", digest.alias("digest"), is_pointer.alias("is_pointer"), "payload"
        )
    )


def _block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add a no-op predicate pushdown barrier so that later filters do not recompute columns."""
    return df.select(inline(array(struct("*"))))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _record_id(page_id_col: str) -> Column:
    return concat(lit(f"<{PAGE_URN}"), col(page_id_col).cast("string"), lit(">"))
