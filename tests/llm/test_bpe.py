import hashlib
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabstand.llm import bpe, queries
from cabstand.llm.arrays import WordCache
from cabstand.llm.inputs import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, read_stored_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"

EDGE_CASE_FRAGMENTS = [
    *"aaeet  \n\t'.!1Σİé́  　\x1c\x85😀漢“",
    *(
        "'s",
        "'LL",
        "the",
        "ing",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.fixture(scope="module", params=[queries.BPE_FILE, BYTE_BPE_FILE])
def both(request):
    path = resolve_tokenizer_path(request.param)
    return bpe.Codec(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(codec_and_tokenizer, texts):
    codec, tokenizer = codec_and_tokenizer
    ids = codec.encoder()(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_codec_matches_reference_on_arbitrary_text(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_codec_matches_reference_on_repeats_shared_prefixes_and_long_words(both):
    rng = random.Random(0)
    repeats = [
        unit * length
        for unit in ("a", "!", "ha", ".-", "😀")
        for length in range(1, 70)
    ]
    words = [
        "".join(rng.choices("aeinrst", k=rng.randint(1, 12))) for _ in range(20_000)
    ]
    mixed = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=40)) for _ in range(500)]
    assert_matches_reference_tokenizer(
        both, [*repeats, *mixed, " ".join(words), "".join(words)]
    )


def test_word_cache_returns_correct_values_when_capacity_is_exceeded():
    length_cache = WordCache(
        lambda words: pa.array(map(len, words), pa.int64()), capacity=4
    )
    for min_size in range(1, 20, 3):
        words = pa.array(
            ["x" * size for size in range(min_size, min_size + 5)], pa.large_string()
        )
        assert length_cache(words).to_pylist() == list(range(min_size, min_size + 5))


def test_byte_level_round_trip_is_lossless(spark):
    codec = bpe.Codec(resolve_tokenizer_path(BYTE_BPE_FILE))
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, edge_case_rows()), codec), codec
    )
    assert_same_rows(
        decoded_df.drop("ids").collect(),
        [(i, text or "") for i, text in edge_case_rows()],
    )
    assert bpe.encode(documents(spark, []), codec).collect() == []


def test_null_and_unknown_ids_are_skipped(both):
    codec, tokenizer = both
    ids = pa.array([None, [300, None, -1, 10**6, 301]], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == ["", tokenizer.decode([300, 301])]


def test_unsupported_tokenizer_raises(tmp_path):
    config = json.loads(
        Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE)).to_str()
    )
    (path := tmp_path / "other.json").write_text(
        json.dumps(config | {"pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(str(path))


def test_job_digests_match_reference_tokenizer(spark, usual_data):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_FILE))

    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = read_stored_rows(usual_data, "documents", "doc_id", "text")
    assert_same_rows(
        queries.bpe_round_trip(spark, usual_data).collect(),
        [build_expected_row(*row) for row in rows],
    )
