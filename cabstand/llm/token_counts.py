"""Count WordPiece tokens in linear time without materializing them.

WordPiece tokenizers use greedy longest-match-first lookup. Here the vocabulary is a trie in which
each node stores what that rule does on a mismatch: how many pieces to emit (failure pops) and which
node to resume from (failure link). This avoids backtracking, so each character is read only once
(LinMaxMatch; Song et al., "Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cabstand.llm.arrays import WordCache, sizes_to_offsets, split_batches
from cabstand.llm.inputs import select_id_and_text
from cabstand.llm.words import tokenize_on_whitespace

CONTINUATION = "##"
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD_START = "▁"
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[{_PUNCTUATION}]|[^\p{{White_Space}}{_PUNCTUATION}]+")
_START, _INSIDE, _NOWHERE = 0, 1, -1


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file (one per line) or a SentencePiece ``.model`` file.

    For SentencePiece models, every single-character piece may also start a word.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    word_pieces = [
        p[1:] if p.startswith(_WORD_START) else CONTINUATION + p for p in pieces
    ]
    return word_pieces + [piece for piece in pieces if len(piece) == 1]


class PieceCounter:
    """A LinMaxMatch automaton for a vocabulary whose continuation pieces start with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_NOWHERE] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._pops[node] = _INSIDE, 1
                else:
                    self._link(node, parent, character)
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in ``word``, or None if it cannot be tokenized."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        node, n_pieces = _START, 0
        for character in word:
            while character not in edges[node]:
                n_pieces = n_pieces + pops[node]
                node = failure[node]
                if node == _NOWHERE:
                    return None
            node = edges[node][character]
        while node > _INSIDE:
            n_pieces = n_pieces + pops[node]
            node = failure[node]
        return None if node == _NOWHERE else n_pieces

    def tally(self, texts: list[str]) -> pa.StructArray:
        """Return a struct of ``COUNT_COLUMNS`` for each text. Intended for short texts."""
        flat_counts = []
        for text in texts:
            piece_counts = [
                self.count(word)
                for word in ([text] if text.isalnum() else _WORD.findall(text))
            ]
            n_unknown = piece_counts.count(None)
            flat_counts += (
                len(piece_counts),
                sum(filter(None, piece_counts)) + n_unknown,
                n_unknown,
            )
        table = np.array(flat_counts, np.int32).reshape(-1, len(COUNT_COLUMNS))
        return pa.StructArray.from_arrays(list(table.T), COUNT_COLUMNS)

    def _insert(self, piece: str) -> int:
        is_continuation = piece.startswith(CONTINUATION) and piece != CONTINUATION
        node = _INSIDE if is_continuation else _START
        for character in piece.removeprefix(CONTINUATION) if is_continuation else piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, node: int, parent: int, character: str) -> None:
        fallback = self._failure[parent]
        n_pops = self._pops[parent]
        while fallback != _NOWHERE and character not in self._edges[fallback]:
            fallback, n_pops = self._failure[fallback], n_pops + self._pops[fallback]
        if fallback != _NOWHERE:
            self._failure[node], self._pops[node] = (
                self._edges[fallback][character],
                n_pops,
            )


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Words are split on whitespace, each punctuation mark counts as a word, and case is preserved.
    There is no word length limit; a word that cannot be tokenized counts as one unknown token. Null
    or empty text gives zero counts. IDs pass through unchanged, including nulls and duplicates, and
    other columns are ignored.
    """
    counter = PieceCounter(vocabulary)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_cached = WordCache(counter.tally)
        for batch in split_batches(batches):
            words = tokenize_on_whitespace(batch["text"], lower_case=False)
            totals = [
                np.diff(
                    sizes_to_offsets(per_word_counts.to_numpy()[words.codes])[
                        words.bounds
                    ]
                )
                for per_word_counts in count_cached(words.vocabulary).flatten()
            ]
            yield pa.record_batch(
                [batch["doc_id"], *totals], ["doc_id", *COUNT_COLUMNS]
            )

    schema = ", ".join(f"{name} long" for name in ("doc_id", *COUNT_COLUMNS))
    return select_id_and_text(docs).mapInArrow(count_batches, schema)
