"""Tests for the corpus pipeline. The toxic term, email address and benchmark item are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from cabstand.llm.inputs import read_corpus_table, resolve_tokenizer_path
from cabstand.llm.queries import BPE_FILE
from cabstand.sources.workspace import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)

BENCHMARK_ITEM = random_text(30, 7000)
CLEAN_DOCS = [(i, random_text(80, 100 + i)) for i in range(100)]
TOXIC_DOCS = [
    (200 + i, f"{random_text(30, 300 + i)} grubnik {random_text(30, 400 + i)} grubnik")
    for i in range(30)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, replace_random_words(CLEAN_DOCS[1][1], 1, 0)),
]
CONTAMINATED_DOCS = [
    (400, f"{random_text(50, 500)} {BENCHMARK_ITEM} {random_text(50, 501)}")
]
PII_DOCS = [(500, "Write to z.q@example.org today")]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark,
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + PII_DOCS
        + edge_case_rows(),
    )
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = {
        "doc_id": [i for i, _ in CLEAN_DOCS + TOXIC_DOCS],
        "toxic": [0] * len(CLEAN_DOCS) + [1] * len(TOXIC_DOCS),
    }
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_documents(spark, data_dir):
    retained_rows = CLEAN_DOCS + list(dict.fromkeys(edge_case_rows()))
    redacted_rows = retained_rows + [(500, "w* t* [EMAIL] t*")]
    expected_by_stage = [
        CLEAN_DOCS + edge_case_rows() + DUPLICATE_DOCS + CONTAMINATED_DOCS + PII_DOCS,
        retained_rows + CONTAMINATED_DOCS + PII_DOCS,
        retained_rows + PII_DOCS,
        redacted_rows,
    ]
    docs_df = input_df = read_corpus_table(spark, data_dir, "documents")
    for (_, run_stage), expected_rows in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs_df = materialize(run_stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id", "text", "n_chars").collect(),
            [
                (i, text, None if text is None else len(text))
                for i, text in expected_rows
            ],
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))
    assert_same_rows(
        corpus_pipeline.encode_tokens(spark, docs_df, data_dir)
        .select("doc_id", "ids")
        .collect(),
        [(i, tokenizer.encode(text or "").ids) for i, text in redacted_rows],
    )


def test_pipeline_returns_no_rows_for_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
