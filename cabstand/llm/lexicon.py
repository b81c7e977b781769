"""Exact and fuzzy matching of words against a lexicon.

Each word is a bit-parallel Levenshtein automaton: bit ``i`` of row ``d`` is set if the first ``i``
characters of the word can be matched within ``d`` edits. The automata for a batch of words traverse
the term trie together, breadth first, and prune a branch as soon as no state is active. The first
levels prune nothing, so a prefilter drops words that cannot match any term before the traversal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from cabstand.llm.arrays import expand_ranges

NO_TERM = -1
MAX_EDITS = 2

# The states of the longest word that can match must fit into 64 bits.
MAX_TERM_LENGTH = 60

_BLOCK_STATES = 2**18
_BLOCK_COUNTS = 2**21

# The prefilter compares code points modulo this value. Collisions can only cause false positives.
_LETTER_CLASSES = 128


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 for terms under 4 characters, 1 under 8, otherwise 2."""
    return min(len(term) // 4, MAX_EDITS)


class Lexicon:
    """A trie of distinct terms in flat arrays, with each node's children stored contiguously."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} characters")
        terms_by_prefix: dict[str, list[str]] = defaultdict(list, {"": [""]})
        for term in terms:
            for end in range(len(term) + 1):
                terms_by_prefix[term[:end]].append(term)
        prefixes = sorted(terms_by_prefix, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]]
        self._first_child = 1 + np.searchsorted(parents, np.arange(len(prefixes) + 1))
        self._alphabet, self._letter = np.unique(
            [ord(prefix[-1:] or "\0") for prefix in prefixes], return_inverse=True
        )
        self._term = np.full(len(prefixes), NO_TERM)
        self._term[[node_by_prefix[term] for term in terms]] = np.arange(len(terms))
        self._own_edits = np.array([allowed_edits(prefix) for prefix in prefixes])
        self._shortest = np.array(
            [min(map(len, terms_by_prefix[prefix])) for prefix in prefixes]
        )
        self._longest = np.array(
            [max(map(len, terms_by_prefix[prefix])) for prefix in prefixes]
        )
        self._edits = np.array(
            [max(map(allowed_edits, terms_by_prefix[prefix])) for prefix in prefixes]
        )
        n_always_visited = sum(len(prefix) <= MAX_EDITS + 1 for prefix in prefixes)
        self._block = max(
            1, _BLOCK_STATES // max(n_always_visited, len(self._alphabet))
        )
        self._term_lengths = np.array([len(term) for term in terms], np.int8)
        self._term_edits = np.array([allowed_edits(term) for term in terms], np.int8)
        # Pad the rows so every position in the longest word can be shifted in either direction.
        self._term_letters = np.zeros(
            (len(terms), MAX_TERM_LENGTH + 3 * MAX_EDITS), np.uint8
        )
        for row, term in zip(self._term_letters[:, MAX_EDITS:], terms):
            row[: len(term)] = [ord(letter) % _LETTER_CLASSES for letter in term]
        self._counting_block = max(1, _BLOCK_COUNTS // max(len(terms), _LETTER_CLASSES))

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term (or ``NO_TERM``) and the edit distance.

        Ties are broken by the lowest term index.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        is_candidate = np.zeros(len(words), bool)
        for length in range(1, self._longest[0] + self._edits[0] + 1):
            for block in _iter_blocks(
                np.flatnonzero(lengths == length), self._counting_block
            ):
                is_candidate[block] = self._resembles_a_term(
                    [words[i] for i in block.tolist()], length
                )
        stride = len(self._term)
        best_matches = np.full(len(words), (MAX_EDITS + 1) * stride)
        for block in _iter_blocks(np.flatnonzero(is_candidate), self._block):
            for word_idx, term_idx, edits in self._walk(
                [words[i] for i in block], lengths[block]
            ):
                np.minimum.at(best_matches, block[word_idx], edits * stride + term_idx)
        edits, best_term_idx = np.divmod(best_matches, stride)
        return np.where(edits <= MAX_EDITS, best_term_idx, NO_TERM), edits

    def _resembles_a_term(self, words: list[str], length: int) -> np.ndarray:
        """Prefilter words of equal length, returning a mask of those that may match a term.

        A character missing from the term near the same position costs one edit, as does each extra
        character in a longer term. This is a lower bound, so there are no false negatives.
        """
        length_ok = abs(self._term_lengths - length) <= self._term_edits
        letters = self._term_letters[length_ok]
        max_edits = self._term_edits[length_ok]
        length_diff = self._term_lengths[length_ok] - length
        # A shift costs edits before the character; later edits must cover the remaining length gap.
        shifts = np.arange(-MAX_EDITS, MAX_EDITS + 1)
        term_idx, shift_idx = np.nonzero(
            abs(shifts) + abs(length_diff[:, None] - shifts) <= max_edits[:, None]
        )
        remaining_edits = np.tile(
            max_edits - np.maximum(length_diff, 0), (len(words), 1)
        )
        for position, column in enumerate(_to_code_points(words).T % _LETTER_CLASSES):
            mismatches = np.ones((_LETTER_CLASSES, len(letters)), np.int8)
            mismatches[letters[term_idx, position + shift_idx], term_idx] = 0
            remaining_edits -= mismatches.take(column, axis=0)
        return (remaining_edits >= 0).any(axis=1)

    def _walk(
        self, words: list[str], lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the word indices, term indices and edit distances of matches at each trie level."""
        one = np.uint64(1)
        letter_masks = self._letter_positions(words)
        accept_masks = one << lengths.astype(np.uint64)
        state_masks = (accept_masks << one) - one
        word_idx, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        rows = [
            state_masks & np.uint64(2 ** (edits + 1) - 1)
            for edits in range(MAX_EDITS + 1)
        ]
        while len(word_idx):
            parent, node = expand_ranges(
                self._first_child[node], self._first_child[node + 1]
            )
            length = lengths[word_idx[parent]]
            length_diff = np.maximum(
                self._shortest[node] - length, length - self._longest[node]
            )
            length_ok = length_diff <= self._edits[node]
            parent, node = parent[length_ok], node[length_ok]
            word_idx, parent_rows = word_idx[parent], [row[parent] for row in rows]
            match_mask = letter_masks[word_idx, self._letter[node]]
            state_mask = state_masks[word_idx]
            rows = [(parent_rows[0] << one) & match_mask]
            for prev_row, row in zip(parent_rows, parent_rows[1:]):
                rows.append(
                    (
                        ((row << one) & match_mask)
                        | prev_row
                        | ((prev_row | rows[-1]) << one)
                    )
                    & state_mask
                )
            active = np.flatnonzero(np.choose(self._edits[node], rows))
            word_idx, node, rows = (
                word_idx[active],
                node[active],
                [row[active] for row in rows],
            )
            terminals = np.flatnonzero(self._term[node] != NO_TERM)
            edits = sum(
                (row[terminals] & accept_masks[word_idx[terminals]]) == 0
                for row in rows
            )
            is_match = edits <= self._own_edits[node[terminals]]
            yield word_idx[terminals[is_match]], self._term[
                node[terminals[is_match]]
            ], edits[is_match]

    def _letter_positions(self, words: list[str]) -> np.ndarray:
        """Return a bitmask of the states each alphabet character transitions into, for each word."""
        code_points = _to_code_points(words)
        letter_idx = np.searchsorted(self._alphabet, code_points) % len(self._alphabet)
        letter_idx[self._alphabet[letter_idx] != code_points] = 0
        letter_masks = np.zeros((len(words), len(self._alphabet)), np.uint64)
        for position, column in enumerate(letter_idx.T, start=1):
            letter_masks[np.arange(len(words)), column] |= np.uint64(1 << position)
        return letter_masks


def _to_code_points(words: list[str]) -> np.ndarray:
    """Return a zero-padded matrix of code points with one row per word."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _iter_blocks(indices: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + block_size]
        for start in range(0, len(indices), block_size)
    )
