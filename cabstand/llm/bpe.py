"""Byte-pair encoding (BPE) and decoding, with encoding work shared across common word prefixes.

Dropping the last token of an encoding gives the encoding of the remaining prefix. The only state a
prefix needs is therefore its last token: the unique token that ends there and would not merge with
the last token of the preceding prefix. Each task inserts its distinct uncached words into a trie
and traverses it depth-first, computing that token once per prefix.

Normalization and pre-tokenization follow the tokenizer file, using the ``tokenizers`` package.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from cabstand.llm.arrays import (
    WordCache,
    flatten_to_bytes,
    to_list_array,
    to_python_objects,
    sizes_to_offsets,
    split_batches,
)
from cabstand.llm.inputs import select_id_and_text
from cabstand.llm.words import TokenizedTexts, is_space

_IDS = pa.list_(pa.int32())
_NO_TOKEN = -1
_END_OF_LATIN = 0x250

# Per-task cache sizes. Token pairs share the slots of a prime-sized hash table.
_REMEMBERED_WORDS, _PAIR_SLOTS = 2**18, 2**19 - 1

# Token ids and decoded text need several times the memory of the input, so use smaller slices.
_SLICE_BYTES = 2**20

# Offset added to a word's last symbol to mark the word end. All 256 byte symbols are below it.
_WORD_END_SHIFT = 0x200

# Prefix that distinguishes special tokens from words, since no byte symbol is a space.
_SPECIAL_MARKER = " "

# UTF-8 lead bytes of the two-byte and three-byte whitespace characters.
_SHORT_SPACE_LEAD = 0xC2
_LONG_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


class MergeRules:
    """Merge rules of a byte-level vocabulary, indexed for finding the last token of a prefix."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], word_suffix: str
    ):
        self._shift = _WORD_END_SHIFT if word_suffix else 0
        id_to_text = {vocabulary[symbol]: symbol for symbol in _byte_symbols()}
        for symbol in _byte_symbols():
            id_to_text[vocabulary[symbol + word_suffix]] = chr(
                ord(symbol) + self._shift
            )
        vocab_size = max(vocabulary.values()) + 1
        self._ranks: dict[int, int] = {}
        # Per token: merge rank, left and right parts, length, and the longest token that is a
        # proper suffix of it. Stored as compact arrays because every task holds a copy.
        self._rank, self._left, self._right, self._length, self._shorter = (
            array("i", [_NO_TOKEN]) * vocab_size for _ in range(5)
        )
        for rank, (left_text, right_text) in enumerate(merges):
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            if (
                left in id_to_text
                and right in id_to_text
                and self._stay_apart(left, right)
            ):
                merged = vocabulary[left_text + right_text]
                self._ranks[left << 24 | right] = self._rank[merged] = rank
                self._left[merged], self._right[merged] = left, right
                id_to_text[merged] = id_to_text[left] + id_to_text[right]
        text_to_id = {text: token for token, text in id_to_text.items()}

        def find_longest_suffix_token(text: str) -> int:
            suffixes = (text[start:] for start in range(len(text)))
            return next(
                (text_to_id[suffix] for suffix in suffixes if suffix in text_to_id),
                _NO_TOKEN,
            )

        for text, token in text_to_id.items():
            self._length[token], self._shorter[token] = len(
                text
            ), find_longest_suffix_token(text[1:])
        prefixes = {
            text[:end] for text in text_to_id for end in range(1, len(text) + 1)
        }
        self._longest_ending = {
            text: find_longest_suffix_token(text) for text in prefixes
        }

    def encode(self, words: list[str], pair_cache: array) -> dict[str, list[int]]:
        """Return the token ids of each word, given as a string of byte symbols.

        ``pair_cache`` stores a pair's key if its tokens do not merge, and ``~key`` otherwise.
        """
        longest_suffix = self._longest_ending
        lengths = self._length
        suffix_links = self._shorter
        last_tokens = [0] * (max(map(len, words), default=0) + 1)
        vocab_size, encoded = len(lengths), {}
        # ``suffix`` is the longest suffix of the current trie path that is a prefix of some token.
        stack = [(0, "", "", self._trie(words))]
        while stack:
            depth, suffix, label, node = stack.pop()
            for symbol in label:
                depth, suffix = depth + 1, suffix + symbol
                while suffix not in longest_suffix:
                    suffix = suffix[1:]
                token = longest_suffix[suffix]
                while start := depth - lengths[token]:
                    key = (last_tokens[start] + 1) * vocab_size + token
                    slot = key % _PAIR_SLOTS
                    if pair_cache[slot] != key and pair_cache[slot] != ~key:
                        pair_cache[slot] = (
                            key if self._stay_apart(last_tokens[start], token) else ~key
                        )
                    if pair_cache[slot] == key:
                        break
                    token = suffix_links[token]
                last_tokens[depth] = token
            if word := node.pop("", None):
                encoded[word] = self._read_back(last_tokens, depth)
            stack += [(depth, suffix, *edge) for edge in node.values()]
        return encoded

    def _trie(self, words: list[str]) -> dict:
        """Build a radix trie whose nodes map each edge's first symbol to ``(label, child)``.

        Edges split where words diverge. A terminal node stores its word under the empty key.
        """
        root: dict = {}
        for word in words:
            node = root
            rest = word[:-1] + chr(ord(word[-1]) + self._shift)
            while rest:
                label, child = node.get(rest[0]) or node.setdefault(rest[0], (rest, {}))
                if not rest.startswith(label):
                    split_at = 1
                    while label[split_at] == rest[split_at : split_at + 1]:
                        split_at += 1
                    label, child = label[:split_at], {
                        label[split_at]: (label[split_at:], child)
                    }
                    node[rest[0]] = label, child
                node, rest = child, rest[len(label) :]
            node[""] = word
        return root

    def _read_back(self, last_tokens: list[int], depth: int) -> list[int]:
        ids = []
        while depth:
            ids.append(last_tokens[depth])
            depth -= self._length[last_tokens[depth]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens while they are built.

        Undoes their merges in reverse order. For equal ranks, the leftmost merge applies first.
        """
        rank_limit = math.inf
        while self._ranks.get(left << 24 | right, math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._right[left]
            elif self._rank[right] >= 0:
                rank_limit = self._rank[right] + 1
                right = self._left[right]
            else:
                return True
        return False


class Codec:
    """Codec for a byte-level BPE ``tokenizer.json``, with or without an end-of-word suffix.

    The pre-tokenizer must split wherever whitespace starts, as the usual split patterns do. No
    tokens are added, truncated or padded; special tokens in the input map to their own ids.
    """

    def __init__(self, path: str):
        raw_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(raw_json)
        tokenizer = Tokenizer.from_str(raw_json)
        model = config["model"]
        is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"])
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            "merges" not in model
            or not is_byte_level
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._merges = MergeRules(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._plain_word, self._plain_spelling = self._probe_plain_words()
        self._restores_bytes = config["decoder"] is not None
        self._spellings = self._spell({**model["vocab"], **self._special})

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts to token ids, caching words across calls."""
        pair_cache = array("q", [0]) * _PAIR_SLOTS
        word_cache = WordCache(
            lambda words: self._encode_words(words, pair_cache), _REMEMBERED_WORDS
        )

        def encode_chunks(chunks: list[str]) -> pa.ListArray:
            words = self._split(chunks)
            return words.concatenate(word_cache(words.vocabulary))

        chunk_cache = WordCache(encode_chunks, _REMEMBERED_WORDS)

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            chunks = _split_at_whitespace(texts)
            return chunks.concatenate(chunk_cache(chunks.vocabulary))

        return encode_texts

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list to text. If the file defines no decoder, join tokens with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_out_of_range = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=is_out_of_range))
        valid_offsets = sizes_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        if not self._restores_bytes:
            return pc.binary_join(
                to_list_array(tokens.drop_null(), offsets), b" "
            ).cast(pa.string())
        joined = to_python_objects(
            pc.binary_join(to_list_array(tokens.drop_null(), offsets), b"")
        )
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _split(self, chunks: list[str]) -> TokenizedTexts:
        words, offsets = [], [0]
        is_plain = self._plain_word.fullmatch
        translation = self._plain_spelling
        for chunk in chunks:
            words += (
                [chunk.translate(translation)]
                if is_plain(chunk)
                else self._words_of(chunk)
            )
            offsets.append(len(words))
        encoded = pa.array(words, pa.large_string()).dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary, encoded.indices.to_numpy(), np.array(offsets)
        )

    def _words_of(self, chunk: str) -> list[str]:
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                words.append(_SPECIAL_MARKER + part)
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _probe_plain_words(self) -> tuple[re.Pattern, dict[int, str]]:
        """Build the regex and translation table for the pre-tokenization fast path.

        Most chunks are a space plus lowercase letters, which map directly to a single word.
        """
        symbols, translation = _byte_symbols(), {}
        space = "".join(self._words_of(" a"))[:-1]
        for letter in filter(str.islower, map(chr, range(_END_OF_LATIN))):
            encoded = "".join(symbols[byte] for byte in letter.encode())
            if self._words_of(f" {letter}a{letter}") == [f"{space}{encoded}a{encoded}"]:
                translation[letter] = encoded
        pattern = f" [{''.join(translation)}]+" if translation else "(?!)"
        return re.compile(pattern), str.maketrans(translation | {" ": space})

    def _encode_words(self, words: list[str], pair_cache: array) -> pa.ListArray:
        encoded = {
            _SPECIAL_MARKER + text: [token] for text, token in self._special.items()
        }
        encoded |= self._merges.encode(
            [word for word in words if word not in encoded], pair_cache
        )
        return pa.array([encoded[word] for word in words], _IDS)

    def _spell(self, vocabulary: dict[str, int]) -> pa.BinaryArray:
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        token_bytes: list[bytes | None] = [None] * (max(vocabulary.values()) + 1)
        for text, token in vocabulary.items():
            as_bytes = self._restores_bytes and all(
                symbol in symbol_to_byte for symbol in text
            )
            token_bytes[token] = (
                bytes(map(symbol_to_byte.get, text)) if as_bytes else text.encode()
            )
        return pa.array(token_bytes, pa.binary())


def encode(docs_df: DataFrame, codec: Codec, and_decode: bool = False) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, without a shuffle.

    With ``and_decode``, the same task also decodes the ids into a ``decoded`` column. Null or empty
    text produces an empty list. Document ids are preserved, including nulls and duplicates, and
    other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = codec.encoder()
        for batch in split_batches(batches, size=_SLICE_BYTES):
            columns = {"doc_id": batch["doc_id"], "ids": encode_texts(batch["text"])}
            if and_decode:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded string" if and_decode else "")
    return select_id_and_text(docs_df).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, replacing it if it already exists.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    decode_udf = arrow_udf(lambda ids: codec.decode(ids), "string")
    return encoded_df.withColumn("decoded", decode_udf("ids"))


def _split_at_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts where a whitespace run is guaranteed to start, so no word spans two chunks."""
    data, offsets = flatten_to_bytes(texts)
    space_mask = is_space(data)
    splits = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    may_follow_space = (
        data.take(splits - 2, mode="clip") == _SHORT_SPACE_LEAD
    ) | np.isin(data.take(splits - 3, mode="clip"), _LONG_SPACE_LEADS)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits[~may_follow_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts.cut(data, offsets, boundaries[:-1], boundaries[1:])


def _byte_symbols() -> list[str]:
    """Map each byte to its own character if visible, else to the next free code point from 256."""
    free_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(free_code_points)) for byte in range(256)
    ]
