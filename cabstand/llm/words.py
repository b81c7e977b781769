"""Batch text tokenization and shingle hashing.

Tokens are dictionary-encoded per batch, so expensive operations run once per distinct token.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cabstand.llm.arrays import flatten_to_bytes, to_list_array, to_python_objects

QUOTE = '"'

_QUOTATION_MARKS = '"“”„«»「」'
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# ASCII characters that always delimit tokens. "<", "=" and ">" can compose with a combining stroke.
_SEPARATORS = bytes(
    code for code in range(128) if not (chr(code).isalnum() or chr(code) in '"<=>')
)


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the ``vocabulary`` entries ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.LargeStringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> TokenizedTexts:
        """Extract the tokens at the given byte ranges of a ``flatten_to_bytes`` buffer."""
        boundaries = np.append(np.column_stack([starts, ends]), len(data))
        tokens_and_gaps = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = tokens_and_gaps.take(
            np.arange(0, len(tokens_and_gaps), 2)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    def concatenate(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Map each token to its vocabulary entry's list and concatenate the lists per text."""
        token_lists = vocab_lists.take(self.codes)
        return to_list_array(
            token_lists.values, token_lists.offsets.to_numpy()[self.bounds]
        )

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the token at each position."""
        vocab_bytes = to_python_objects(self.vocabulary.cast(pa.large_binary()))
        hashed = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return hashed[self.codes]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def tokenize_on_whitespace(
    texts: pa.Array, lower_case: bool = True, separators: bytes = b""
) -> TokenizedTexts:
    """Split texts on ASCII whitespace and ``separators``, lowercasing A-Z by default."""
    data, offsets = flatten_to_bytes(texts)
    if lower_case or separators:
        table = bytes.maketrans(separators, b" " * len(separators))
        table = table.lower() if lower_case else table
        data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    in_token = ~is_space(data)
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
    return TokenizedTexts.cut(data, offsets, starts, ends)


def tokenize_normalized(texts: pa.Array, keep_quotes: bool = False) -> TokenizedTexts:
    """Split texts into alphanumeric tokens, applying NFKC normalization and case folding.

    In scripts written without spaces, each character is a token. With ``keep_quotes``, every kind
    of double quotation mark becomes the ``QUOTE`` token.
    """
    raw_tokens = tokenize_on_whitespace(texts, separators=_SEPARATORS)
    # ASCII alphanumeric tokens are already normalized.
    needs_normalizing = pc.invert(pc.ascii_is_alnum(raw_tokens.vocabulary))
    normalized = _normalize_runs(
        raw_tokens.vocabulary.filter(needs_normalizing), keep_quotes
    )
    parts = pc.split_pattern(
        pc.replace_with_mask(raw_tokens.vocabulary, needs_normalizing, normalized), " "
    )
    non_empty = np.flatnonzero(pc.binary_length(parts.values).to_numpy())
    encoded = parts.values.take(non_empty).dictionary_encode()
    text_codes = raw_tokens.concatenate(
        to_list_array(encoded.indices, np.searchsorted(non_empty, parts.offsets))
    )
    offsets = text_codes.offsets.to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.dictionary, text_codes.values.to_numpy(), offsets)


def _normalize_runs(raw_tokens: pa.Array, keep_quotes: bool) -> pa.Array:
    """Convert each raw token to a space-separated string of normalized tokens."""
    quote_chars = _QUOTATION_MARKS if keep_quotes else ""
    normalized = pc.utf8_lower(pc.utf8_normalize(raw_tokens, "NFKC"))
    normalized = pc.replace_substring(
        pc.replace_substring(normalized, "ß", "ss"), "ς", "σ"
    )
    normalized = pc.replace_substring_regex(
        normalized, rf"[^\pL\pM\pN{quote_chars}]+", " "
    )
    normalized = pc.replace_substring_regex(
        normalized, f"[{_UNSPACED_SCRIPTS}]", r" \0 "
    )
    if keep_quotes:
        normalized = pc.replace_substring_regex(
            normalized, f"[{quote_chars}]", f" {QUOTE} "
        )
    return normalized


def shingle_hashes(token_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``width`` tokens, indexed by start position."""
    count = max(len(token_hashes) - width + 1, 0)
    hashed = np.zeros(count, np.uint64)
    for offset in range(width):
        hashed += token_hashes[offset : offset + count]
        hashed *= _ODD_MULTIPLIER
    return hashed ^ (hashed >> np.uint64(32))
