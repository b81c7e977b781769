"""Tests for word tokenization. All garbled texts are synthetic."""

import re
from itertools import pairwise
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cabstand.llm.words import tokenize_normalized, tokenize_on_whitespace


def unpack_words(words):
    tokens = words.vocabulary.take(words.codes).to_pylist()
    return [tokens[start:stop] for start, stop in pairwise(words.bounds)]


@pytest.mark.parametrize(
    "keep_quotes, word", [(False, "[a-z0-9]+"), (True, '[a-z0-9]+|"')]
)
def test_normalized_tokenizer_splits_on_non_alphanumeric_ascii(keep_quotes, word):
    texts = [f"A{chr(code)}b{chr(code)}" for code in range(128)]
    actual = unpack_words(tokenize_normalized(pa.array(texts), keep_quotes))
    assert actual == [re.findall(word, text.lower()) for text in texts]


def test_unicode_and_ascii_variants_normalize_to_same_token():
    words = tokenize_normalized(
        pa.array(["Straße, STRASSE", "«ｓｔｒａｓｓｅ»-漢字．ﬁn=fin"]), True
    )
    assert unpack_words(words) == [
        ["strasse"] * 2,
        ['"', "strasse", '"', "漢", "字", "fin", "fin"],
    ]
    assert words.vocabulary.to_pylist() == ["strasse", '"', "漢", "字", "fin"]


@pytest.mark.parametrize("texts", [[], [None], ["", None, " \t", "?!", "😀", "😀"]])
def test_texts_without_alphanumerics_have_no_normalized_tokens(texts):
    assert unpack_words(tokenize_normalized(pa.array(texts, pa.string()))) == [
        []
    ] * len(texts)


def test_unicode_normalization_runs_only_on_distinct_non_ascii_words(monkeypatch):
    monkeypatch.setattr(
        pc, "utf8_normalize", normalize_spy := Mock(wraps=pc.utf8_normalize)
    )
    tokenize_normalized(
        pa.array(["The cab, the (42nd) cab: Straße.", "Straße! well-known straße"])
    )
    assert [call.args[0].to_pylist() for call in normalize_spy.call_args_list] == [
        ["straße"]
    ]


def test_whitespace_tokenizer_preserves_punctuation():
    texts = pa.array(["Cab, É-Cab!", None])
    assert unpack_words(tokenize_on_whitespace(texts)) == [["cab,", "É-cab!"], []]
    assert unpack_words(tokenize_on_whitespace(texts, lower_case=False)) == [
        ["Cab,", "É-Cab!"],
        [],
    ]
