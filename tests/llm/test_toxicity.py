"""Tests for toxicity scoring. All insults and their misspellings are synthetic."""

import random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm import queries
from cabstand.llm.lexicon import MAX_TERM_LENGTH, NO_TERM, Lexicon, allowed_edits
from cabstand.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity, train
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text, read_stored_rows

INSULTS = ["grubnik", "snarfhead", "blorg"]
WORDS = st.text("abé", min_size=1, max_size=11)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def scores(spark, model, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(WORDS, unique=True), st.lists(WORDS | st.text("abéz", max_size=70)))
def test_lexicon_finds_nearest_term_by_edit_distance(terms, words):
    for word, term_id, edits in zip(words, *Lexicon(terms).nearest(words)):
        candidates = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        candidates = [
            (distance, i)
            for distance, i in candidates
            if distance <= allowed_edits(terms[i])
        ]
        assert (edits, term_id) == min(candidates) if candidates else term_id == NO_TERM


@pytest.mark.parametrize("term", ["ab", "abcd", "abcdéfg", "abcdéfgh", "абвгдежзи"])
def test_finds_every_misspelling_within_allowed_edits(term):
    words = {term}
    for _ in range(allowed_edits(term)):
        words = {
            word[:position] + inserted + word[position + num_deleted :]
            for word in words
            for position in range(len(word) + 1)
            for inserted, num_deleted in [("z", 0), ("z", 1), ("", 1)]
        }
    longest_term = "x" * MAX_TERM_LENGTH
    term_ids, edits = Lexicon([longest_term, term]).nearest(
        [*words, f"z{longest_term}z"]
    )
    assert term_ids.tolist() == [1] * len(words) + [0]
    assert edits.tolist() == [edit_distance(word, term) for word in words] + [2]


def test_dissimilar_words_skip_trie_traversal(monkeypatch):
    lexicon = Lexicon(INSULTS)
    monkeypatch.setattr(lexicon, "_walk", walk_spy := Mock(wraps=lexicon._walk))
    term_ids, _ = lexicon.nearest(["snrfhed", "", *random_text(2000, 0).split()])
    assert term_ids.tolist() == [1] + [NO_TERM] * 2001
    assert sum(len(call.args[0]) for call in walk_spy.call_args_list) < 20


def test_blank_texts_and_duplicate_ids_are_scored_per_row(spark):
    rows = [
        (None, "grubnick"),
        (1, None),
        (2, ""),
        (3, "blorg"),
        (3, "blorg"),
        (3, "😀 \x00 漢字"),
    ]
    scored_df = score_toxicity(documents(spark, rows), ToxicityModel.of_terms(INSULTS))
    assert_same_rows(
        scored_df.select("doc_id", "predicted").collect(),
        [(None, 1), (1, 0), (2, 0), (3, 1), (3, 1), (3, 0)],
    )


def test_flags_misspelled_insults_but_not_quotations(spark):
    model = ToxicityModel.of_terms(INSULTS)
    toxic_texts = [
        "What a GRUBNIK!",
        "what a grubn1k",
        "you snarfheed",
        "such a snrfhed",
        '5" grubnik',
    ]
    benign_texts = [
        "He shouted “what a grubnik” and left",
        "The word grubnik is rude",
        "She is not a grubnik",
        "what a grumble",
    ]
    actual_scores = scores(spark, model, toxic_texts + benign_texts)
    assert (
        min(actual_scores[: len(toxic_texts)])
        >= 0.5
        > max(actual_scores[len(toxic_texts) :])
    )


def test_context_does_not_cross_document_boundaries(spark):
    model = ToxicityModel.of_terms(INSULTS)
    docs_df = documents(spark, enumerate(['he said "', "grubnik", '" never'])).orderBy(
        "doc_id"
    )
    batched_score = score_toxicity(docs_df.coalesce(1), model).collect()[1].score
    assert [batched_score] == scores(spark, model, ["grubnik"])


@pytest.mark.usefixtures("without_broadcasts")
def test_training_learns_toxic_terms_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)

    def make_text(i):
        insults = rng.choices(INSULTS, k=2) if i % 5 == 0 else ["", ""]
        return " ".join(
            f"{random_text(30, 2 * i + n)} {insult}" for n, insult in enumerate(insults)
        )

    duplicates = [
        (1000 + 5 * i, "grubnik at the rarely mentioned lighthouse") for i in range(60)
    ]
    rows = [(i, make_text(i)) for i in range(400)] + duplicates
    label_rows = [(i, int(i % 5 == 0)) for i, _ in rows] + [
        (None, 1),
        (-1, 1),
        (-2, None),
        (0, 0),
        (-7, 0),
    ]
    model = train(documents(spark, rows + edge_case_rows()), labels(spark, label_rows))
    assert set(model.terms) == set(INSULTS)
    test_texts = [make_text(i) for i in range(2000, 2100)] + [
        random_text(40, 1) + " grubnick and snarfhaed"
    ]
    assert [score >= 0.5 for score in scores(spark, model, test_texts)] == [
        i % 5 == 0 for i in range(101)
    ]


@pytest.mark.parametrize(
    "known", [[], [(-5, 0), (-6, 0)]], ids=["no labels", "one class"]
)
def test_model_trained_without_both_classes_keeps_all_edge_case_rows(spark, known):
    docs_df = documents(spark, edge_case_rows())
    model = train(docs_df, labels(spark, known))
    assert_same_rows(drop_toxic(docs_df, model).collect(), docs_df.collect())
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_job_is_accurate_on_holdout_labels(spark, usual_data):
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, usual_data).collect()
    }
    assert set(rows_by_id) == {
        i for (i,) in read_stored_rows(usual_data, "documents", "doc_id")
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows_by_id.values()
    )
    label_rows = read_stored_rows(usual_data, "labels", "doc_id", "toxic")
    y_true, y_pred = np.array(
        [
            (toxic, rows_by_id[i].predicted)
            for i, toxic in label_rows
            if rows_by_id[i].held_out
        ]
    ).T
    assert (y_true != y_pred).sum() <= y_true.sum() / 2
