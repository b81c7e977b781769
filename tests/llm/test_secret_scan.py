"""Every key and password here is made up for the test."""

import hashlib
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, digits

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cabstand.llm import queries
from cabstand.llm.secret_scan import ALPHABETS, randomness_statistics, scan_secrets
from tests.comparing import evaluate_column, get_physical_plan
from tests.llm.corpora import documents, edge_case_rows, read_stored_rows

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}

NON_SECRET_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameAndAttribute",
    "usr/local/share/applications/editor",
    "Donaudampfschifffahrtsgesellschaft",
    "the_quick_brown_fox_jumps_over_it",
    "MAXIMUM_NUMBER_OF_OPEN_FILES",
    "2024-01-01-annual-report-final-v2",
    ascii_lowercase + digits,
    "A1" * 40,
    "-" * 80,
]


def find_reference_spans(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def key(alphabet, length, seed):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def detect_random_tokens(spark, tokens):
    docs_df = documents(
        spark, [(i, f"é see {token}, then go") for i, token in enumerate(tokens)]
    )
    rows = scan_secrets(docs_df).collect()
    return {
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "random"
    }


def test_pattern_spans_match_reference_regex_on_edge_cases(spark):
    rows = edge_case_rows() + [
        (1, "😀😀 PassWord = 'hunter2x' and API_KEY:abc, apikey\":\"" + "0f" * 12),
        (2, "token=token: abcdefgh ſecret=abcdefgh"),
        (
            3,
            "xAKIA"
            + "A" * 15
            + " AKIAAKIA"
            + "7" * 12
            + " "
            + "a" * 23
            + "\n"
            + "b" * 24,
        ),
        (4, "ü secret=abcdef " * 3000),
        (5, "c" * 100_000),
    ]
    docs_df = documents(spark, rows)
    scanned_df = scan_secrets(docs_df)
    assert set(scanned_df.columns) == {*docs_df.columns, "redacted"}
    actual = [
        (row.doc_id, tuple(span[:3] for span in row.spans if span.kind != "random"))
        for row in scanned_df.collect()
    ]
    assert Counter(actual) == Counter(
        (i, tuple(find_reference_spans(text))) for i, text in rows
    )


def test_randomness_statistics_match_reference_formulas(spark):
    alphabet = ALPHABETS[6]
    token = key(alphabet, 50, 1)
    centred = np.array([alphabet.index(symbol) for symbol in token]) - 30.5
    lag_products = centred[1:] * centred[:-1]
    chi_squared = sum(
        (token.count(symbol) - 50 / 62) ** 2 / (50 / 62) for symbol in alphabet
    )
    class_counts = [
        (sum(map(predicate, token)), 50 * sum(map(predicate, alphabet)) / 62)
        for predicate in (str.islower, str.isupper, str.isdigit)
    ]
    (stats,) = evaluate_column(
        spark,
        randomness_statistics(col("token"), lit(alphabet)),
        "token string",
        [(token,)],
    )
    assert stats == pytest.approx(
        {
            "symbols": ((chi_squared / 61) ** (1 / 3) - 1 + 2 / 549) / (2 / 549) ** 0.5,
            "classes": sum(
                (observed - expected) ** 2 / expected
                for observed, expected in class_counts
            ),
            "runs": (2 * (lag_products < 0).sum() - 49) / 7,
            "serial": lag_products.sum() / np.arange(62).var() / 7,
        }
    )


def test_detects_random_keys_in_every_encoding_and_ignores_identifiers(spark):
    keys_by_alphabet = {
        alphabet: [key(alphabet, 32 + seed, seed) for seed in range(30)]
        for alphabet in ALPHABETS
        if not re.fullmatch(REFERENCE_PATTERNS["hex"][0], alphabet)
    }
    detected = detect_random_tokens(
        spark, NON_SECRET_TOKENS + sum(keys_by_alphabet.values(), [])
    )
    assert not detected & set(NON_SECRET_TOKENS)
    for keys in keys_by_alphabet.values():
        assert len(detected & set(keys)) >= 26


def test_detects_key_after_long_prefix(spark):
    secret = key(ascii_letters + digits, 40, 3)
    assert detect_random_tokens(spark, ["settings/" * 12 + secret]) == {secret}


def test_redaction_replaces_overlapping_spans_once(spark):
    docs_df = documents(
        spark, [(1, "😀 token=" + "ab" * 15 + " end"), (2, None), (3, "clean")]
    )
    redacted = dict(scan_secrets(docs_df).select("doc_id", "redacted").collect())
    assert redacted == {1: "😀 [SECRET] end", 2: None, 3: "clean"}


def test_empty_corpus_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_job_reports_every_document_without_python_udfs_or_shuffle(spark, usual_data):
    report_df = queries.secret_spans(spark, usual_data)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
    texts_by_id = dict(read_stored_rows(usual_data, "documents", "doc_id", "text"))
    for row in report_df.collect():
        spans = find_reference_spans(texts_by_id.pop(row.doc_id))
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert row.n_random or row.spans == formatted_spans
    assert not texts_by_id
