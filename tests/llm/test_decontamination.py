import math
from collections import Counter

import numpy as np
import pytest

from cabstand.llm import queries
from cabstand.llm.decontamination import (
    ContaminationSettings,
    drop_contaminated,
    find_contamination,
)
from cabstand.llm.simhash import HammingIndex, compute_fingerprints
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    read_stored_rows,
)

TEMPLATE = "which of the following answers is the right one here"
ITEMS = [(i, random_text(14 + 3 * (i // 2), 500 + i)) for i in range(40)] + [
    *[(40 + i, f"{TEMPLATE} {random_text(6, 600 + i)}") for i in range(10)],
    (50, "la la la la la la la la"),
]
DOCS = [
    (
        i,
        f"{random_text(i % 4 * 20, i)} {replace_random_words(ITEMS[i % 51][1], i % 5, i)} {random_text(i % 3 * 20, i + 900)}",
    )
    for i in range(255)
] + [
    (300, f"{ITEMS[3][1]} {TEMPLATE} {ITEMS[30][1]}"),
    (301, ITEMS[39][1].split(" ", 6)[6]),
]


def shingles(text):
    words = text.split()
    return list(zip(*(words[i:] for i in range(5))))


def brute_force(docs, items):
    item_freq = Counter(shingle for _, text in items for shingle in set(shingles(text)))

    def sum_idf_weights(counts):
        return sum(
            n * math.ceil(16 * math.log1p(len(items) / item_freq[s]))
            for s, n in counts.items()
        )

    for doc_id, text in docs:
        doc_shingles = shingles(text)
        for item_id, item_text in items:
            item_shingles = Counter(shingles(item_text))
            starts = [
                pos
                for pos, shingle in enumerate(doc_shingles)
                if shingle in item_shingles
            ]
            max_overlap = max(
                (
                    sum_idf_weights(
                        Counter(doc_shingles[pos : pos + item_shingles.total()])
                        & item_shingles
                    )
                    for pos in starts
                ),
                default=0,
            )
            if max_overlap >= 0.75 * sum_idf_weights(item_shingles):
                yield doc_id, item_id, max_overlap / sum_idf_weights(item_shingles)


def test_simhash_bits_match_weighted_majority_vote():
    rng = np.random.default_rng(0)
    features = rng.integers(2**64, size=70_000, dtype=np.uint64)
    weights = rng.integers(1, 9, size=70_000)
    starts = np.arange(0, 69_000, 997)
    for start, fingerprint in zip(
        starts, compute_fingerprints(features, weights, starts, starts + 30).tolist()
    ):
        window = list(
            zip(features[start : start + 30].tolist(), weights[start : start + 30])
        )
        votes = [sum(w if f >> bit & 1 else -w for f, w in window) for bit in range(64)]
        assert fingerprint == sum(
            1 << bit for bit, vote in enumerate(votes) if vote > 0
        )


@pytest.mark.parametrize("radius", [0, 3, 4, 10, 19])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = np.repeat(rng.integers(2**64, size=100, dtype=np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: i % 24]) for i in range(200)
    ]
    query_hashes = indexed_hashes ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert (
        HammingIndex(indexed_hashes).search(query_hashes, radius)[:, :2].tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    "search",
    [ContaminationSettings(), ContaminationSettings(pass_shingles=700)],
    ids=["one pass", "several"],
)
def test_find_contamination_matches_brute_force(spark, search):
    matches_df = find_contamination(
        documents(spark, DOCS), documents(spark, ITEMS, "item_id"), search
    )
    expected = list(brute_force(DOCS, ITEMS))
    assert sum(similarity < 1 for *_, similarity in expected) > 40
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "similarity").collect(), expected
    )


def test_decontamination_ignores_case_and_punctuation_and_keeps_clean_rows(spark):
    item_text = "Die Straße ist heute für alle Wagen gesperrt"
    items = [
        (1, item_text),
        (1, item_text),
        (None, "一二三四五六七"),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    contaminated_rows = [
        (-7, "so: DIE | STRASSE!! ist„heute“ FÜR\nalle, Wagen—gesperrt."),
        (None, "零一二三四五六七八"),
    ]
    clean_rows = edge_case_rows() + [
        (5, "too short"),
        (6, "die straße ist heute"),
        (7, "für alle wagen gesperrt"),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = documents(spark, items, "item_id")
    matches = find_contamination(docs_df, benchmark_df).collect()
    assert_same_rows(matches, [(-7, 1, 1.0, 0, 1), (None, None, 1.0, 0, 1)])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df).collect(),
        documents(spark, clean_rows).collect(),
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], ITEMS), (DOCS, [])], ids=["no docs", "no items"]
)
def test_empty_input_returns_no_matches(spark, docs, items):
    benchmark_df = documents(spark, items, "item_id")
    assert find_contamination(documents(spark, docs), benchmark_df).collect() == []


def test_job_finds_all_exact_matches_without_shuffle(spark, usual_data):
    leaks_df = queries.benchmark_leaks(spark, usual_data)
    assert "Exchange" not in get_physical_plan(leaks_df)
    docs = read_stored_rows(usual_data, "documents", "doc_id", "text")
    items = read_stored_rows(usual_data, "benchmark", "item_id", "text")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item_text in items
        if item_text in text
    }
    assert exact_matches and exact_matches <= {row[:2] for row in leaks_df.collect()}
