import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cabstand.llm import queries
from cabstand.llm.inputs import resolve_tokenizer_path
from cabstand.llm.token_counts import PieceCounter, count_tokens, read_vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, read_stored_rows

WORD_PIECES = st.tuples(
    st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=5)
).map("".join)


def count_tokens_greedy(word, vocabulary):
    token_count, prefix = 0, ""
    while word:
        end = max(
            (end for end in range(len(word) + 1) if prefix + word[:end] in vocabulary),
            default=0,
        )
        if not end:
            return None
        word, token_count, prefix = word[end:], token_count + 1, "##"
    return token_count


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(resolve_tokenizer_path(queries.WORD_PIECE_FILE))


def count_tokens_with_library(vocabulary, rows):
    token_ids = {
        piece: i for i, piece in enumerate(dict.fromkeys(["[UNK]", *vocabulary]))
    }
    tokenizer = Tokenizer(models.WordPiece(token_ids, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encodings = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    return [
        (doc_id, len(set(enc.word_ids)), len(enc.ids), enc.ids.count(0))
        for doc_id, enc in encodings
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(WORD_PIECES),
    st.booleans(),
    st.lists(st.text("abc", min_size=1, max_size=14)),
)
def test_automaton_counts_equal_greedy_longest_match(pieces, include_letters, words):
    pieces |= {"a", "b", "##a", "##b", "##c"} if include_letters else set()
    counter = PieceCounter(pieces)
    assert [counter.count(word) for word in words] == [
        count_tokens_greedy(word, pieces) for word in words
    ]


def test_long_word_is_counted_without_truncation():
    assert PieceCounter(["a", "##a", "##aaab"]).count("a" * 300_000) == 300_000


def test_reads_text_vocabulary_with_one_piece_per_line(tmp_path):
    (path := tmp_path / "vocab.txt").write_text("un\n##able\n##b\n")
    assert PieceCounter(read_vocabulary(str(path))).count("unbable") == 3


@pytest.mark.parametrize(
    "rows", [edge_case_rows() + [(1, "a b—c ##d $5")], []], ids=["odd", "none"]
)
def test_counts_match_wordpiece_tokenizer(spark, vocabulary, rows):
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert_same_rows(counts_df.collect(), count_tokens_with_library(vocabulary, rows))


def test_job_counts_tokens_for_every_document(spark, vocabulary, usual_data):
    rows = read_stored_rows(usual_data, "documents", "doc_id", "text")
    counts_df = queries.word_piece_counts(spark, usual_data)
    assert_same_rows(counts_df.collect(), count_tokens_with_library(vocabulary, rows))
