"""Run a corpus operator over a data folder, and write its full output as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabstand.llm import jaccard, pii, queries, repeats, secret_scan
from cabstand.llm.inputs import read_corpus_table
from cabstand.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def _make_documents_job(operator: Callable[[DataFrame], DataFrame]) -> Job:
    return lambda spark, data_dir: operator(
        read_corpus_table(spark, data_dir, "documents")
    )


JOBS: dict[str, Job] = {
    "scan-secrets": _make_documents_job(secret_scan.scan_secrets),
    "sanitise": _make_documents_job(pii.sanitise),
    "score-toxicity": queries.toxicity_scores,
    "find-leaks": queries.benchmark_leaks,
    "remove-repeats": _make_documents_job(repeats.remove_repeats),
    "classify-duplicates": queries.near_duplicate_classes,
    "drop-duplicates": _make_documents_job(jaccard.keep_one_per_class),
    "tokenise": _make_documents_job(queries.tokenise),
    "count-tokens": queries.word_piece_counts,
    "search-embeddings": queries.nearest_embeddings,
    "archive-pages": queries.archived_pages,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m cabstand.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the data folder")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    arguments = build_parser().parse_args()
    with build_session(f"cabstand-{arguments.job}") as session:
        run(session, arguments)
