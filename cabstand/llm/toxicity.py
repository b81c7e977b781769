"""Toxicity scoring with a learned lexicon and fuzzy matching for misspelled terms.

A *hit* is a word within a small edit distance of a term (see ``lexicon``). Its weight is learned
from the labelled documents, increased if nearby words address someone, and sharply reduced if they
quote, report or negate it. The score is a logistic function of the total hit weight, normalized by
the square root of the text length.

Training derives the terms and their initial weights from word counts over all labelled documents,
then fine-tunes the weights on a bounded sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count_distinct,
    count_if,
    length,
    log,
    struct,
    xxhash64,
    zeroifnull,
)

from cabstand.functions.aggregates import total
from cabstand.llm.arrays import (
    WordCache,
    to_list_array,
    map_slices,
    sizes_to_offsets,
    split_batches,
)
from cabstand.llm.inputs import select_id_and_text, limit_arrow_batch_size
from cabstand.llm.lexicon import MAX_TERM_LENGTH, NO_TERM, Lexicon
from cabstand.llm.words import (
    QUOTE,
    TokenizedTexts,
    tokenize_normalized,
    shingle_hashes,
)
from cabstand.operators.joins import join_lookup
from cabstand.sources.workspace import scratch_scope, materialize_with_metrics

THRESHOLD = 0.5

# Maximum distance from a hit, in words, for cue words and quotation marks respectively.
CUE_WINDOW, QUOTATION_WINDOW = 4, 40

# Cue words in English, German, Spanish and French.
CUE_WORDS = {
    "reported": "said says wrote called calling word term slur quote quoted "
    "sagte nannte wort zitat dijo llamó palabra insulto dit traité mot insulte",
    "denied": "not never isn aren nicht kein keine nunca jamais pas",
    "addressed": "you your yourself dich dir bist seid tú eres usted toi tu vous",
}

# Prior log multiplier that each context applies to the weight of a hit.
CONTEXT_PRIORS = {"quoted": -1.5, "reported": -1.0, "denied": -0.7, "addressed": 0.5}

_CONTEXTS = 2 ** len(CONTEXT_PRIORS)
_CONTEXT_BITS = (np.arange(_CONTEXTS)[:, None] >> np.arange(len(CONTEXT_PRIORS))) & 1

# With these priors, an untrained model flags a sentence with one insult or a page with two.
_PRIOR_BIAS = -3.0
_WEIGHT_PER_EVIDENCE = 6.0
_LISTED_EVIDENCE = (6.0, 5.0)

_MIN_LIFT = 4.0
_MIN_CONTEXTS = 3
_FALSE_TERM_RATE = 0.05
_MISSPELLED_SHARE = 0.05
_SHORT_TEXT_WORDS = 50
_FIT_STEPS = 300


class TermHits(NamedTuple):
    """Sparse hit features in CSR layout: text ``i`` has entries ``bounds[i]:bounds[i + 1]``.

    Each ID in ``features`` encodes a term, a misspelling flag and a context bitmask. ``amounts``
    holds the feature counts, normalized by the square root of the smoothed text length.
    """

    bounds: np.ndarray
    features: np.ndarray
    amounts: np.ndarray

    def texts(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based classifier. ``weights`` has one (exact, misspelled) row per term."""

    terms: tuple[str, ...]
    weights: np.ndarray
    context_effects: tuple[float, ...] = tuple(CONTEXT_PRIORS.values())
    bias: float = _PRIOR_BIAS

    @classmethod
    def of_terms(cls, terms: Sequence[str]) -> ToxicityModel:
        """Create an untrained model from a list of abusive words."""
        normalized_terms = tokenize_normalized(
            pa.array(terms, pa.string())
        ).vocabulary.to_pylist()
        evidence = np.tile(_LISTED_EVIDENCE, (len(normalized_terms), 1))
        return cls(tuple(normalized_terms), _WEIGHT_PER_EVIDENCE * evidence)

    def score(self, text: Column) -> Column:
        """Return a score in [0, 1]. Null or empty text scores the same as text with no hits."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            find_hits = _make_hit_finder(self.terms)
            return map_slices(
                lambda texts: pa.array(self.probabilities(find_hits(texts))), batches
            )

        return toxicity(text.cast("string"))

    def contributions(self, hits: TermHits) -> np.ndarray:
        context_factors = np.exp(_CONTEXT_BITS @ self.context_effects)
        return (
            np.outer(self.weights, context_factors).ravel()[hits.features]
            * hits.amounts
        )

    def probabilities(self, hits: TermHits) -> np.ndarray:
        weighted_sums = np.bincount(
            hits.texts(), self.contributions(hits), len(hits.bounds) - 1
        )
        return 1 / (1 + np.exp(-self.bias - weighted_sums))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns using only ``text``, with no shuffle.

    Each input row produces one output row, regardless of its ID. A score of exactly 0.5 predicts 1.
    """
    scored = limit_arrow_batch_size(docs).withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``model`` classifies as toxic, preserving all columns."""
    return limit_arrow_batch_size(docs).filter(model.score(col("text")) < THRESHOLD)


def train(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_terms: int = 5_000,
    max_fit_rows: int = 50_000,
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The lexicon contains ``seed_terms`` plus up to ``max_terms`` of the most significant toxic words
    across all labelled documents. The classifier is then fitted on at most ``max_fit_rows`` labels,
    sampled by ID hash. Null IDs and labels are ignored, and an ID with conflicting labels counts as
    toxic. Unless both classes are present, the result is the untrained model for ``seed_terms``.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(
        bool_or(col("toxic").cast("boolean")).alias("toxic")
    )
    docs = select_id_and_text(docs)
    seed_model = ToxicityModel.of_terms(seed_terms)
    with scratch_scope():
        weights = _learn_lexicon(join_lookup(docs, valid_labels, ["doc_id"]), max_terms)
        weights |= dict(zip(seed_model.terms, seed_model.weights))
        model = ToxicityModel(
            tuple(weights), np.reshape(list(weights.values()), (-1, 2))
        )
        sample = valid_labels.orderBy(xxhash64("doc_id")).limit(max_fit_rows)
        hits, targets = _collect_training_examples(
            join_lookup(docs, sample, ["doc_id"]), model.terms
        )
    return _fit(model, hits, targets) if 0 < targets.sum() < len(targets) else model


def _make_hit_finder(terms: Sequence[str]) -> Callable[[pa.Array], TermHits]:
    lexicon = Lexicon(terms)

    def match_terms(words: list[str]) -> pa.Array:
        term_ids, edits = lexicon.nearest(words)
        return pa.array(
            np.where(term_ids == NO_TERM, -1, 2 * term_ids + (edits > 0)), pa.int32()
        )

    match_terms_cached = WordCache(match_terms)

    def find_hits(texts: pa.Array) -> TermHits:
        words = tokenize_normalized(texts, keep_quotes=True)
        match_codes = match_terms_cached(words.vocabulary).to_numpy()[words.codes]
        positions = np.flatnonzero(match_codes >= 0)
        features = match_codes[positions] * _CONTEXTS + _compute_context_masks(
            words, positions
        )
        pairs, counts = np.unique(
            words.texts_of(positions) << 32 | features, return_counts=True
        )
        text_idx, features = np.divmod(pairs, 2**32)
        values = counts / np.sqrt(np.diff(words.bounds)[text_idx] + _SHORT_TEXT_WORDS)
        return TermHits(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), features, values
        )

    return find_hits


def _compute_context_masks(words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    """Return a bitmask of the ``CONTEXT_PRIORS`` contexts that apply at each word position."""
    text_idx = words.texts_of(positions)
    text_starts = words.bounds[text_idx]
    text_ends = words.bounds[text_idx + 1]

    def make_range_counter(
        cue_tokens: list[str],
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        is_cue = pc.is_in(words.vocabulary, pa.array(cue_tokens, pa.large_string()))
        cue_positions = np.flatnonzero(
            is_cue.to_numpy(zero_copy_only=False)[words.codes]
        )
        return lambda start, stop: (
            np.searchsorted(cue_positions, np.minimum(stop, text_ends))
            - np.searchsorted(cue_positions, np.maximum(start, text_starts))
        )

    count_quotes = make_range_counter([QUOTE])
    flags = {
        "quoted": (count_quotes(text_starts, positions) % 2 == 1)
        & (count_quotes(positions - QUOTATION_WINDOW, positions) > 0)
        & (count_quotes(positions, positions + QUOTATION_WINDOW + 1) > 0)
    }
    for name, cues in CUE_WORDS.items():
        flags[name] = (
            make_range_counter(cues.split())(
                positions - CUE_WINDOW, positions + CUE_WINDOW + 1
            )
            > 0
        )
    return sum(
        flags[name].astype(np.int64) << bit for bit, name in enumerate(CONTEXT_PRIORS)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word in toxic texts with its trigram hash, and word counts for clean texts."""
    columns = ["word", "neighbours", "clean"]
    for batch in split_batches(batches):
        toxic = tokenize_normalized(batch["text"].filter(batch["toxic"]))
        padded_hashes = np.insert(toxic.hashes(), toxic.bounds, 0)
        positions = np.arange(len(toxic.codes))
        trigrams = shingle_hashes(padded_hashes, 3)[
            positions + toxic.texts_of(positions)
        ].view(np.int64)
        yield pa.record_batch(
            [toxic.vocabulary.take(toxic.codes), trigrams, 0 * trigrams], columns
        )
        clean = tokenize_normalized(batch["text"].filter(pc.invert(batch["toxic"])))
        counts = np.bincount(clean.codes, minlength=len(clean.vocabulary))
        yield pa.record_batch(
            [clean.vocabulary, pa.nulls(len(counts), pa.int64()), counts], columns
        )


def _learn_lexicon(
    labelled_docs: DataFrame, max_terms: int
) -> dict[str, tuple[float, float]]:
    """Return weights for words strongly overrepresented in toxic texts, most significant first.

    In toxic texts a word is counted once per distinct pair of neighbours, so that duplicates of one
    toxic text do not turn its ordinary words into lexicon terms.
    """
    word_counts, metrics = materialize_with_metrics(
        labelled_docs.mapInArrow(
            _count_words, "word string, neighbours long, clean long"
        )
        .groupBy("word")
        .agg(
            count_distinct("neighbours").alias("toxic"), F.sum("clean").alias("clean")
        ),
        toxic=total("toxic"),
        clean=total("clean"),
        testable=count_if(col("toxic") + col("clean") >= _MIN_CONTEXTS),
    )
    if not (metrics["toxic"] and metrics["clean"]):
        return {}
    base_odds = metrics["toxic"] / metrics["clean"]
    significant_terms = _select_significant_terms(
        word_counts, base_odds, metrics["testable"], max_terms
    )
    fuzzy_counts = _count_fuzzy_matches(
        word_counts, [row.word for row in significant_terms]
    )

    def compute_weight(n_toxic: float, n_clean: float) -> float:
        return _WEIGHT_PER_EVIDENCE * max(
            0.0, math.log(n_toxic / (n_clean + 0.5) / base_odds)
        )

    weights = {}
    for term_id, row in enumerate(significant_terms):
        n_toxic, n_clean = fuzzy_counts.get(term_id, (0, 0))
        fuzzy_weight = compute_weight(n_toxic + _MISSPELLED_SHARE * row.toxic, n_clean)
        exact_weight = compute_weight(row.toxic, row.clean)
        weights[row.word] = exact_weight, min(exact_weight, fuzzy_weight)
    return weights


def _select_significant_terms(
    word_counts: DataFrame, base_odds: float, n_tests: int, max_terms: int
) -> list:
    """Return rows that pass a likelihood-ratio test (G-test) with Benjamini-Hochberg correction."""
    n_toxic, n_clean = col("toxic"), col("clean")
    expected_clean = (n_toxic + n_clean) / (1 + base_odds)
    half_g = n_toxic * log(n_toxic / expected_clean / base_odds)
    half_g += zeroifnull(n_clean * log(n_clean / expected_clean))
    ranked = (
        word_counts.filter(
            (n_toxic >= _MIN_CONTEXTS) & (n_toxic >= _MIN_LIFT * base_odds * n_clean)
        )
        .filter(length("word") <= MAX_TERM_LENGTH)
        .withColumn("log_p", -half_g - log(4 * math.pi * half_g) / 2)
        .orderBy("log_p", "word")
        .take(max_terms)
    )
    passing_ranks = [
        rank
        for rank, row in enumerate(ranked, start=1)
        if row.log_p <= math.log(_FALSE_TERM_RATE * rank / n_tests)
    ]
    return ranked[: max(passing_ranks, default=0)]


def _count_fuzzy_matches(
    word_counts: DataFrame, terms: list[str]
) -> dict[int, tuple[int, int]]:
    """Count each term's fuzzy (non-exact) matches in toxic and in clean texts.

    A term with many benign fuzzy matches gets little or no weight when it is misspelled.
    """

    def find_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            term_ids, edits = lexicon.nearest(batch["word"].to_pylist())
            term_counts = batch.drop_columns("word").append_column(
                "term", pa.array(term_ids)
            )
            yield term_counts.filter((term_ids != NO_TERM) & (edits > 0))

    matches = word_counts.mapInArrow(
        find_fuzzy_matches, "toxic long, clean long, term long"
    )
    return {
        term_id: counts
        for term_id, *counts in matches.groupBy("term").sum("toxic", "clean").collect()
    }


def _collect_training_examples(
    labelled_docs: DataFrame, terms: Sequence[str]
) -> tuple[TermHits, np.ndarray]:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_hits = _make_hit_finder(terms)
        for batch in split_batches(batches):
            offsets, features, values = find_hits(batch["text"])
            yield (
                batch.select(["doc_id", "toxic"])
                .append_column("features", to_list_array(features, offsets))
                .append_column("amounts", to_list_array(values, offsets))
            )

    schema = "doc_id long, toxic boolean, features array<long>, amounts array<double>"
    grouped_examples = labelled_docs.mapInArrow(extract_features, schema).groupBy(
        "doc_id", "toxic"
    )
    deduplicated = grouped_examples.agg(
        F.max(struct("features", "amounts")).alias("hits")
    )
    table = deduplicated.select("doc_id", "toxic", "hits.*").toArrow().sort_by("doc_id")
    offsets = sizes_to_offsets(pc.list_value_length(table["features"]).to_numpy())
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "amounts")
    )
    return TermHits(offsets, features, values), table["toxic"].to_numpy().astype(float)


def _fit(prior: ToxicityModel, hits: TermHits, targets: np.ndarray) -> ToxicityModel:
    """Fit the maximum a posteriori model, with standard normal priors on the parameters.

    The parameters are offsets from ``prior``: one for the bias and, in log space, one for the
    global weight scale, one per context and one per weight. Each has its own step size, which grows
    while its gradient keeps the same sign (resilient backpropagation, Rprop).
    """
    text_idx = hits.texts()
    split_points = np.cumsum([1, 1, len(CONTEXT_PRIORS)])

    def build_model(parameters: np.ndarray) -> ToxicityModel:
        bias_delta, log_scale, context_deltas, weight_deltas = np.split(
            parameters, split_points
        )
        return replace(
            prior,
            weights=prior.weights * np.exp(log_scale + weight_deltas.reshape(-1, 2)),
            context_effects=tuple(prior.context_effects + context_deltas),
            bias=prior.bias + bias_delta[0],
        )

    parameters = np.zeros(split_points[-1] + prior.weights.size)
    step_sizes = np.full(len(parameters), 0.05)
    signs = np.zeros(len(parameters))
    for _ in range(_FIT_STEPS):
        model = build_model(parameters)
        errors = model.probabilities(hits) - targets
        grads = errors[text_idx] * model.contributions(hits)
        grads = np.bincount(hits.features, grads, prior.weights.size * _CONTEXTS)
        grads = grads.reshape(-1, _CONTEXTS)
        param_grads = (
            [errors.sum()],
            [grads.sum()],
            grads.sum(0) @ _CONTEXT_BITS,
            grads.sum(1),
        )
        new_signs = np.sign(np.concatenate(param_grads) + parameters)
        sign_changed = new_signs * signs < 0
        step_sizes = np.minimum(step_sizes * np.where(sign_changed, 0.5, 1.2), 0.2)
        signs = np.where(sign_changed, 0.0, new_signs)
        parameters -= signs * step_sizes
    return build_model(parameters)
