import random

import pytest

from cabstand.llm import queries
from cabstand.llm.jaccard import (
    JaccardSettings,
    keep_one_per_class,
    cluster_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_job_matches_sql,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)


def brute_force(rows, settings=JaccardSettings()):
    def build_shingles(words):
        starts = range(max(len(words) - settings.shingle_words + 1, bool(words)))
        return {
            tuple(words[start : start + settings.shingle_words]) for start in starts
        }

    shingle_sets = [
        build_shingles((text or "").encode().lower().split()) for _, text in rows
    ]
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and 100 * len(a & b) >= settings.percent * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[j] for j in frontier)) - visited
        member_ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(member_ids, default=None), len(
            adjacency[i]
        )


def near_duplicate_edge_cases():
    """Build rows with a large cluster, a transitive chain, boilerplate and pairs at the threshold."""
    base_text = random_text(150, 1)
    chain_words = random_text(400, 2).split()
    boilerplate = random_text(60, 3)
    boundary_words = random_text(20, 4).split()
    texts = [replace_random_words(base_text, i % 7, i) for i in range(120)]
    texts += [" ".join(chain_words[start : start + 84]) for start in range(0, 300, 10)]
    texts += [f"{random_text(i % 25, 100 + i)} {boilerplate}" for i in range(80)]
    texts += [
        replace_random_words(random_text(120, 300 + i // 2), i % 5, i)
        for i in range(60)
    ]
    texts += [
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[:10]),
        " ".join(boundary_words[9:]),
        " ".join(boundary_words[11:]),
    ]
    texts += [
        "One Two",
        "one\ttwo ",
        "two one",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows() + [(None, base_text)]


def test_clusters_and_edge_counts_match_brute_force(spark):
    rows = near_duplicate_edge_cases()
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows)).collect(), brute_force(rows)
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "join",
    [
        JaccardSettings(group_sets=4, group_tokens=300),
        JaccardSettings(shingle_words=2, percent=50, group_sets=16),
    ],
)
def test_finds_all_near_duplicate_pairs_across_groups(spark, join):
    rows = near_duplicate_edge_cases()
    clusters_df = cluster_near_duplicates(documents(spark, rows), join)
    assert_same_rows(clusters_df.collect(), brute_force(rows, join))


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = random_text(200, 1)
    duplicates = [
        (None, text),
        (9, text.upper()),
        (5, replace_random_words(text, 1, 0)),
        (7, text),
        (7, text),
    ]
    docs_df = documents(spark, edge_case_rows() + duplicates + [(20, None)])
    expected = [
        *dict.fromkeys(edge_case_rows()),
        duplicates[1],
        duplicates[2],
        (20, None),
    ]
    assert_same_rows(
        keep_one_per_class(docs_df).collect(), documents(spark, expected).collect()
    )


def test_empty_corpus_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, usual_data):
    assert_job_matches_sql(
        spark, queries.near_duplicate_classes, usual_data, "documents"
    )
