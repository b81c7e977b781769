"""Every name, address and number here is made up for the test."""

import hashlib
import math
import re
from collections import Counter

import pytest
import regex

from cabstand.llm import queries
from cabstand.llm.pii import RedactionPolicy, find_revealing_terms, sanitise
from tests.llm.corpora import documents, edge_case_rows, random_text, read_stored_rows

EMAIL_ADDRESS = "z.q@example.org"
WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_values = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        16 <= len(luhn_values) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_values) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_reference_revealing_terms(texts):
    def tokenize(text):
        return [word.lower() for word in WORD_PATTERN.findall(text)]

    term_counts = Counter()
    entity_counts = Counter()
    cooccurrence_counts = Counter()
    for text in filter(None, texts):
        context_by_entity = {}
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items():
            matches = [
                match for match in re.finditer(pattern, text) if is_valid(match[0])
            ]
            offsets = [
                0,
                *(offset for match in matches for offset in match.span()),
                len(text),
            ]
            context = tokenize(
                " ".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
            for value in (match[0] for match in matches):
                normalised_value = (
                    tuple(extract_digits(value))
                    if kind in ("card", "phone")
                    else value.lower()
                )
                context_by_entity.setdefault((kind, normalised_value), set()).update(
                    context
                )
        term_counts.update(set(tokenize(text)))
        entity_counts.update(context_by_entity.keys())
        cooccurrence_counts.update(
            (term, entity)
            for entity, context in context_by_entity.items()
            for term in context
        )
    return {
        term
        for (term, entity), count in cooccurrence_counts.items()
        if term_counts[term]
        and count / term_counts[term]
        >= (entity_counts[entity] / len(texts)) ** (1 - 0.9)
    }


@pytest.fixture(scope="module")
def letters(spark):
    """Build a corpus where two rare terms co-occur with an email, and one with an IP in duplicates only."""
    clean_rows = [
        (100 + i, f"please write to the zorro fan club {random_text(8, i)}")
        for i in range(300)
    ]
    return documents(
        spark,
        [
            (1, f"Please write to Zorvak Xyqu at {EMAIL_ADDRESS} today"),
            (2, f"{EMAIL_ADDRESS.upper()} is how the club reaches ZORVAK xyqu"),
            (3, f"Xyqu, Zorvak: {EMAIL_ADDRESS}"),
            (4, "Zorvak was there"),
            *[(10 + i, "Brellin answers at 10.0.0.1") for i in range(5)],
            *clean_rows,
        ],
    )


def test_entity_spans_match_reference_regexes_on_edge_cases(spark):
    rows = edge_case_rows() + [
        (1, "😀 a@b.c_d@e.f, x@y, p.q@r-s.t.u. a@@b.c"),
        (
            2,
            "1.2.3.4.5 256.1.1.1.1 000000000001.2.3.255 99999999999999999999.1.1.1 1.2.3",
        ),
        (
            3,
            "4111 1111-1111 1111, 4111111111111112, 0 4111111111111111 00000, 4111  1111",
        ),
        (4, "+1 (555) 010-0199). +1234567 +4111111111111111 +1.2.3.4 5678"),
        (5, "7 " * 50_000 + "a@" + "b." * 20_000 + "c"),
        (6, "é 10.0.0.9 " * 3000),
    ]
    docs_df = documents(spark, rows)
    result_df = sanitise(docs_df)
    assert set(result_df.columns) == {*docs_df.columns, "sanitised"}
    actual = result_df.collect()
    entity_spans = [
        (row.doc_id, frozenset(span[:3] for span in row.spans if span.kind != "term"))
        for row in actual
    ]
    assert Counter(entity_spans) == Counter(
        (i, frozenset(find_reference_spans(text))) for i, text in rows
    )
    assert all(
        row.sanitised == row.text
        for row in actual
        if not find_reference_spans(row.text)
    )


def test_disclosure_is_pmi_divided_by_entity_information_content(letters):
    rows_by_term = {row.term: row for row in find_revealing_terms(letters).collect()}
    prior = 3 / letters.count()
    assert set(rows_by_term) == set(
        "zorvak xyqu today is how reaches brellin answers at".split()
    )
    assert rows_by_term["xyqu"].disclosure == pytest.approx(1)
    assert rows_by_term["zorvak"].disclosure == pytest.approx(
        math.log(0.75 / prior) / -math.log(prior)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_revealing_terms_are_generalised_or_removed(letters):
    texts = dict(sanitise(letters).select("doc_id", "sanitised").collect())
    assert texts[1] == "Please write to zor* [REMOVED] [REMOVED] [EMAIL] to*"
    assert texts[4] == "zor* was there"
    assert texts[10] == "b* [REMOVED] [REMOVED] [IP]"


def test_name_cooccurring_once_with_entity_is_redacted_in_all_documents(spark):
    clean_rows = [(i, f"ask who was there at {random_text(8, i)}") for i in range(2000)]
    pii_rows = [(-1, f"ask Xyqu at {EMAIL_ADDRESS}"), (-2, "Xyqu was there")]
    actual = (
        sanitise(documents(spark, pii_rows + clean_rows))
        .select("doc_id", "sanitised")
        .collect()
    )
    redacted_rows = [(-1, "ask [REMOVED] at [EMAIL]"), (-2, "[REMOVED] was there")]
    assert dict(actual) == dict(redacted_rows + clean_rows)


def test_name_far_from_entity_is_redacted_unless_outside_context_window(spark):
    filler = "and so on " * 20
    clean_rows = [(i, f"{filler}in room 12 at {random_text(8, i)}") for i in range(50)]
    pii_rows = [
        (-1, f"Xyqu {filler}at {EMAIL_ADDRESS}"),
        (-2, "Jyqo in room 12 at 4111 1111 1111 1111"),
    ]
    docs_df = documents(spark, pii_rows + clean_rows)
    redacted_rows = [
        (-1, f"[REMOVED] {filler}at [EMAIL]"),
        (-2, "[REMOVED] in room 12 at [CARD]"),
    ]
    assert dict(sanitise(docs_df).select("doc_id", "sanitised").collect()) == dict(
        redacted_rows + clean_rows
    )
    assert "xyqu" not in {
        row.term
        for row in find_revealing_terms(docs_df, RedactionPolicy(window=61)).collect()
    }
    assert "xyqu" in {
        row.term
        for row in find_revealing_terms(docs_df, RedactionPolicy(window=62)).collect()
    }


@pytest.mark.parametrize("broadcasts", [True, False])
def test_revealing_terms_match_brute_force(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    texts = [
        f"name{i % 20} {random_text(40, i)} u{i % 20}@example.org" for i in range(60)
    ]
    texts += [
        f"footer {random_text(40, 100 + i)} 10.0.0.1 or 10.0.0.{i % 3}"
        for i in range(90)
    ]
    texts += [f"{'footer' * (i < 5)} {random_text(40, 200 + i)}" for i in range(150)]
    texts += [
        " ".join(f"owner{i} u{i}@example.org" for i in range(200)),
        None,
        *[texts[0]] * 4,
    ]
    actual = {
        row.term
        for row in find_revealing_terms(documents(spark, enumerate(texts))).collect()
    }
    assert actual == find_reference_revealing_terms(texts)
    assert {"name7", "footer", "owner199"} <= actual


def test_policy_can_require_two_contexts_and_skip_documents_without_entities(letters):
    policy = RedactionPolicy(min_contexts=2, everywhere=False)
    texts = dict(sanitise(letters, policy).select("doc_id", "sanitised").collect())
    assert texts[1] == "Please write to zor* [REMOVED] at [EMAIL] today"
    assert texts[4] == "Zorvak was there"
    assert texts[10] == "Brellin answers at [IP]"


def test_policy_can_add_custom_names_and_apply_to_all_documents(letters):
    policy = RedactionPolicy(names=["brellin"], everywhere=True)
    texts = dict(sanitise(letters, policy).select("doc_id", "sanitised").collect())
    assert (texts[4], texts[10]) == (
        "zor* was there",
        "[NAMED] [REMOVED] [REMOVED] [IP]",
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, f"one {EMAIL_ADDRESS} two {EMAIL_ADDRESS} one")]]
)
def test_sanitise_handles_empty_and_single_document_corpora(spark, rows):
    actual = [row.sanitised for row in sanitise(documents(spark, rows)).collect()]
    assert actual == [text.replace(EMAIL_ADDRESS, "[EMAIL]") for _, text in rows]


def test_job_reports_pii_spans_for_every_document(spark, usual_data):
    texts = dict(read_stored_rows(usual_data, "documents", "doc_id", "text"))
    revealing_terms = find_reference_revealing_terms(texts.values())
    for row in queries.personal_data_spans(spark, usual_data).collect():
        entity_spans = find_reference_spans(text := texts.pop(row.doc_id))
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in entity_spans
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(entity_spans)
        term_spans = [
            f"term:{word.start()}:{word.end()}"
            for word in WORD_PATTERN.finditer(text or "")
            if word[0].lower() in revealing_terms
            and not any(
                start <= word.start() and word.end() <= end
                for _, start, end in entity_spans
            )
        ]
        assert row.spans == ",".join(filter(None, [serialised_spans, *term_spans]))
    assert not texts
