import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm import queries
from cabstand.llm.induced_sorting import iter_sorted_suffixes
from cabstand.llm.repeats import DedupSettings, remove_repeats
from cabstand.llm.spill import MemoryBudget, SpillQueue
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_job_matches_sql,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)

TEXTS = st.builds(
    lambda unit, copies, tail: bytes(unit * copies + tail),
    st.lists(st.integers(0, 2), max_size=40)
    | st.lists(st.integers(0, 255), max_size=40),
    st.integers(1, 6),
    st.lists(st.integers(0, 3), max_size=10),
)


def deduplicate_brute_force(rows, length):
    encoded_texts = [(text or "").encode() for _, text in rows]
    windows = [
        [encoded[i : i + length] for i in range(len(encoded) - length + 1)]
        for encoded in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), encoded, doc_windows in zip(rows, encoded_texts, windows):
        removed = np.zeros(len(encoded) + 1, bool)
        for start, window in enumerate(doc_windows):
            removed[start : start + length] |= counts[window] > 1
        spans = np.flatnonzero(np.diff(removed, prepend=False)).reshape(-1, 2).tolist()
        yield doc_id, len(encoded), spans, np.frombuffer(encoded, np.uint8)[
            ~removed[:-1]
        ].tobytes()


def assert_equals_brute_force(spark, rows, dedup_settings):
    actual = [
        (row.doc_id, row.n_bytes, [list(span) for span in row.removed], bytes(row.kept))
        for row in remove_repeats(documents(spark, rows), dedup_settings).collect()
    ]
    assert_same_rows(actual, deduplicate_brute_force(rows, dedup_settings.length))


@pytest.fixture(scope="module")
def spill_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from([1, 7, 1000]), st.sampled_from([8, 64, 2**16]))
def test_suffix_and_lcp_arrays_match_naive_sort(
    spill_folder, text, max_lcp, batch_size
):
    batches = iter_sorted_suffixes(
        np.frombuffer(text, np.uint8),
        max_lcp,
        MemoryBudget(spill_folder, 64, batch_size),
    )
    positions, _, lcp = np.hstack([np.empty((3, 0), int), *batches]).tolist()
    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    assert [text[start:] for start in positions] == suffixes
    pairs = zip([b"", *suffixes], suffixes)
    assert lcp == [min(max_lcp, len(os.path.commonprefix(pair))) for pair in pairs]


def test_spill_queue_preserves_order_and_cleans_up_files(spill_folder):
    with SpillQueue(MemoryBudget(spill_folder, memory_bytes=10, batch=2)) as queue:
        for value, priority in enumerate([5, 1, 5, 1, 3]):
            queue.push(priority, np.array([[value]]))
        queue.push(5, np.array([[9]]), front=True)
        assert [queue.pop().ravel().tolist() for _ in range(4)] == [
            [1, 3],
            [4],
            [9, 0],
            [2],
        ]
        assert not queue
    assert os.listdir(spill_folder) == []


def test_sort_peak_memory_is_below_suffix_array_size(spill_folder):
    text = np.tile(
        np.random.default_rng(0).integers(4, size=400_000, dtype=np.uint8), 2
    )
    tracemalloc.start()
    batches = iter_sorted_suffixes(text, 400, MemoryBudget(spill_folder, 2**16, 2**13))
    match_count = sum(int((lcp == 400).sum()) for _, _, lcp in batches)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert match_count == 400_000 - 399
    assert peak_bytes < 8 * len(text)


def test_deduplicates_edge_cases_and_passages_at_length_threshold(spark):
    passage = random_text(200, 1).encode()[:900].decode(errors="ignore")
    long_text = random_text(30_000, 2)
    boundary_text = "".join(random.Random(3).choices("abcdef", k=799))
    rows = edge_case_rows() + [
        (1, f"<{boundary_text[:400]}> {boundary_text[400:]}!"),
        (2, f"({boundary_text[:400]}){boundary_text[400:]}?"),
        (3, f"{passage} {random_text(50, 4)} {passage}"),
        (4, "z" * 400),
        (5, "y" * 401),
        (6, "ab" * 50_000),
        (7, long_text),
        (8, long_text[55_000:70_000]),
        (9, "é" + "q1" * 150 + "-" * 99),
        (10, "©" + "q1" * 150 + "-" * 99),
    ]
    assert_equals_brute_force(spark, rows, DedupSettings())


@pytest.mark.usefixtures("without_broadcasts")
def test_frequent_passages_are_split_without_losing_matches(spark):
    rng = random.Random(0)
    passage = random_text(60, 1)
    rows = [
        (
            i,
            f"{random_text(i % 9, i % 50)} {replace_random_words(passage, i % 3, i)} {random_text(9, i)}",
        )
        for i in range(120)
    ]
    rows += [
        (200 + i, "".join(rng.choices("ab", [30, 1], k=3 * i))) for i in range(100)
    ]
    dedup_settings = DedupSettings(
        length=50, hot_segments=3, shard_bytes=2**12, memory_bytes=2**10
    )
    assert_equals_brute_force(spark, rows, dedup_settings)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, usual_data):
    assert_job_matches_sql(spark, queries.repeated_passages, usual_data, "documents")
