"""Jobs that run each corpus operator on a data directory's tables with production parameters."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, octet_length, sha2, size, when

from cabstand.llm import (
    bpe,
    decontamination,
    jaccard,
    pii,
    repeats,
    secret_scan,
    spans,
    token_counts,
    toxicity,
    vector_search,
    warc,
)
from cabstand.llm.inputs import read_corpus_table, resolve_tokenizer_path
from cabstand.sources.workspace import job_folder

BPE_FILE = "word_bpe_49k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"

FOLDS = 5
QUERY_STRIDE = 20


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, sorted by start offset, with counts by kind."""
    kinds = (*secret_scan.PATTERN_KINDS, secret_scan.RANDOM_KIND)
    return _build_span_report(
        secret_scan.scan_secrets(read_corpus_table(spark, data_dir, "documents")),
        secret_scan.PATTERN_KINDS,
        secret_scan.RANDOM_KIND,
        lambda span: [span["start"], spans.kind_position(span, kinds)],
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII and revealing-term spans, sorted and counted by kind."""
    kinds = (*pii.ENTITY_KINDS, pii.TERM_KIND)
    return _build_span_report(
        pii.sanitise(
            read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
        ),
        pii.ENTITY_KINDS,
        pii.TERM_KIND,
        lambda span: [spans.kind_position(span, kinds), span["start"]],
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return tokenise(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def tokenise(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document as BPE token ``ids``, with a token count and verification checksums."""
    encoded = bpe.encode(
        docs,
        bpe.Codec(resolve_tokenizer_path(BPE_FILE, tokenizer_dir)),
        and_decode=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = token_counts.read_vocabulary(resolve_tokenizer_path(WORD_PIECE_FILE))
    return token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, holding out one fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_corpus_table(spark, data_dir, "documents"), labels)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated (document, benchmark item) pairs and how closely they match."""
    return decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-passage statistics and a checksum of the remaining bytes."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate cluster and links."""
    return jaccard.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.find_nearest_neighbours(vectors, queries)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, then read them back and return each record's metadata."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive = warc.Archive(spark, job_folder(spark, "page_archive"))
    archive.add(
        warc.build_page_records(read_corpus_table(spark, data_dir, "pages"), now)
    )
    record_type = warc.header_field("WARC-Type")
    payload = when(record_type == "revisit", col("payload")).otherwise(col("body"))
    return warc.parse_records(archive.records()).select(
        warc.parse_page_id("WARC-Record-ID").alias("page_id"),
        octet_length(payload).cast("long").alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
        record_type.alias("record_type"),
        warc.parse_page_id("WARC-Refers-To").alias("refers_to"),
    )


def get_reference_sql(job: Callable[[SparkSession, str], DataFrame]) -> str:
    """Return the DuckDB reference query for a job. Not every job has one."""
    return (files(__package__) / "sql" / f"{job.__name__}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def _build_span_report(
    scanned_docs: DataFrame,
    pattern_kinds: Sequence[str],
    extra_kind: str,
    sort_key: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return counts by kind, a checksum of the regex-matched spans and the full span list."""
    spans_col = col("spans")

    def count_spans(kind: str) -> Column:
        return (
            size(spans.filter_by_kind(spans_col, kind)).cast("long").alias(f"n_{kind}")
        )

    return scanned_docs.select(
        "doc_id", spans.sort_by(spans_col, sort_key).alias("spans")
    ).select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        sha2(
            spans.format_spans(spans.filter_by_kind(spans_col, *pattern_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(spans_col).alias("spans"),
        count_spans(extra_kind),
    )
