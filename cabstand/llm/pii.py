"""Removing personal data, and the words that give it away, with native expressions only.

Patterns find the protected entities: e-mail addresses, IP addresses, card and phone numbers.
Masking one is not enough if another word, such as a surname, occurs in the corpus only together
with it. An entity ``c`` carries ``-log p(c)`` of information, and a term ``t`` discloses
``log p(c | t) / p(c)`` of that. Both are estimated from document counts over the whole corpus. A
term that discloses too much is generalised to its longest beginning that does not, or else removed
(after Sanchez and Batet, "C-sanitized", 2016).
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_or,
    bit_xor,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    flatten,
    forall,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    str_to_map,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cabstand.functions.aggregates import row_count
from cabstand.llm import spans
from cabstand.llm.spans import bind
from cabstand.operators.joins import Lookup, join_lookup
from cabstand.operators.skew import get_salt_bucket_count
from cabstand.sources.workspace import materialize

ENTITY_KINDS = ("email", "ip", "card", "phone")
NAMED_KIND = "named"
TERM_KIND = "term"
REMOVED = "[REMOVED]"

# A term is generalised to a beginning of one of these lengths, followed by a star.
STEM_LENGTHS = (1, 2, 3)

_LETTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_LETTER}+"

# These two size the filters that spare most words a shuffle. No result depends on them.
_COMMON_SHARE = 1e-4
_FILTER_SLOTS = 2**19


@dataclass(frozen=True)
class RedactionPolicy:
    """What is protected, and how strictly.

    ``disclosure`` is the share of an entity's information from which a term counts as revealing.
    A term occurs with an entity if it stands anywhere in the same document, outside the entities
    of that kind. ``names`` are further entities, matched as whole words in any case.

    By default every such term is judged, and a revealing one is sanitised in all documents. A
    ``window`` asks that it stand within so many words of the entity. A greater ``min_contexts``
    asks that it meet the entity in so many different surroundings, which leaves the terms around
    an entity with a single mention as they are. Without ``everywhere``, only the documents that
    hold an entity are changed.
    """

    disclosure: float = 0.9
    window: int | None = None
    min_contexts: int = 1
    names: Sequence[str] = ()
    everywhere: bool = True


class _Detector(NamedTuple):
    kind: str
    pattern: str
    clue: Callable[[Column], Column]
    accepts: Callable[[Column], Column] = lambda value: lit(True)


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add ``spans``, the entities and revealing terms in ``text``, and the ``sanitised`` text.

    Every input row gives one output row, whatever its id, and repeated rows count as so many
    documents. A null or empty text has no spans and stays as it is. Spans of different kinds may
    overlap, and are then replaced together. Input columns with the two new names are replaced,
    and all others are kept.
    """
    holders = materialize(_find_docs_with_entities(docs, policy))
    exposed = docs.select(
        _text_key(col("text")), _distinct_terms(col("text")).alias("terms")
    )
    uses = (exposed if policy.everywhere else holders).select(
        "key", explode("terms").alias("term")
    )
    revealing = Lookup.of(
        _compute_revealing_terms(docs, holders, policy).drop("disclosure")
    )
    edits = (
        revealing.join_to(
            uses if revealing.is_small else _prefilter_by_terms(uses, revealing.table),
            ["term"],
        )
        .groupBy("key")
        .agg(
            array_join(collect_set(concat_ws(":", "term", "substitute")), ",").alias(
                "edits"
            )
        )
    )
    text = col("row.text")
    substitutes = col("substitutes")
    found = concat(entity_spans(text, policy), _term_spans(text, substitutes))

    def substitute(one: Column) -> Column:
        generalised = substitutes[lower(one["value"])]
        return when(one["kind"] == TERM_KIND, generalised).otherwise(
            spans.placeholder(one)
        )

    rows = docs.drop("spans", "sanitised").select(
        struct("*").alias("row"), _text_key(col("text"))
    )
    return (
        join_lookup(rows, edits, ["key"], "left")
        .withColumn("substitutes", str_to_map("edits"))
        .withColumn("spans", spans.drop_covered_spans(found, TERM_KIND))
        .withColumn("sanitised", spans.replace(text, col("spans"), substitute))
        .select("row.*", "spans", "sanitised")
    )


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Each ``term`` that reveals an entity, its greatest ``disclosure`` and its ``substitute``."""
    return _compute_revealing_terms(
        docs, materialize(_find_docs_with_entities(docs, policy)), policy
    )


def entity_spans(text: Column, policy: RedactionPolicy = RedactionPolicy()) -> Column:
    """The protected entities of a text, kind by kind. A match that fails its check is dropped."""

    def of(detector: _Detector) -> Column:
        found = spans.find_spans(text, detector.kind, detector.pattern)
        valid = F.filter(found, lambda one: detector.accepts(one["value"]))
        return when(detector.clue(text), valid).otherwise(array())

    return concat(*map(of, _build_detectors(policy)))


def _build_detectors(policy: RedactionPolicy) -> list[_Detector]:
    """Each pattern, a cheap test that every text with a match passes, and the check of a match.

    The look-behinds and possessive quantifiers change no match. They keep the matching linear, and
    off the stack, on very long runs of letters or digits.
    """
    detectors = [
        _Detector(
            "email",
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            lambda text: text.contains("@"),
        ),
        _Detector(
            "ip",
            r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
            lambda text: text.rlike(r"[0-9]\.[0-9]"),
            lambda value: forall(
                split(value, r"\."), lambda part: part.cast("double") <= 255
            ),
        ),
        _Detector(
            "card",
            r"[0-9](?:[\x20-]?[0-9])++",
            lambda text: text.isNotNull(),
            lambda value: F.length(_extract_digits(value)).between(16, 19)
            & _passes_luhn(_extract_digits(value)),
        ),
        _Detector(
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda text: text.contains("+"),
            lambda value: F.length(_extract_digits(value)).between(8, 15),
        ),
    ]
    if names := sorted(filter(None, policy.names), key=len, reverse=True):
        whole = f"(?iu)(?<!{_LETTER})(?:{'|'.join(map(re.escape, names))})(?!{_LETTER})"
        detectors.append(_Detector(NAMED_KIND, whole, lambda text: text.isNotNull()))
    return detectors


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    from_right = split(reverse(digits), "").cast("array<int>")
    doubled = transform(from_right, lambda digit, i: digit * (1 + i % 2))
    folded = transform(
        doubled, lambda value: when(value > 9, value - 9).otherwise(value)
    )
    return aggregate(folded, lit(0), operator.add) % 10 == 0


def _find_docs_with_entities(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """The documents that hold an entity, with their ``mentions`` and all their ``terms``."""
    text = col("text")
    mentions = concat(
        *[
            _extract_mentions(text, one, policy.window)
            for one in _build_detectors(policy)
        ]
    )
    if_any = F.filter(array(mentions), lambda found: size(found) > 0)
    holders = docs.select(text, explode(if_any).alias("mentions"))
    return holders.select(
        _text_key(text), "mentions", _distinct_terms(text).alias("terms")
    )


def _extract_mentions(text: Column, detector: _Detector, window: int | None) -> Column:
    """The ``entities`` of one kind and the words ``around`` them: singly if there is a window."""

    def entity(value: Column) -> Column:
        name = (
            _extract_digits(value)
            if detector.kind in ("card", "phone")
            else lower(value)
        )
        return concat(lit(f"{detector.kind}:"), name)

    def mention(values: Column, around: Column) -> Column:
        entities = array_distinct(transform(values, entity))
        return struct(entities.alias("entities"), around.alias("around"))

    def in_window(value: Column, before: Column, after: Column) -> Column:
        last = F.slice(before, greatest(size(before) - window, lit(0)) + 1, window)
        around = concat(last, F.slice(after, 1, window))
        return when(detector.accepts(value), mention(array(value), around))

    def blanked(gap: Column, value: Column) -> Column:
        return concat(gap, when(~detector.accepts(value), value).otherwise(" "))

    def described(values: Column) -> Column:
        gaps = split(text, detector.pattern)
        if window is None:
            rest = array_join(zip_with(gaps, values, blanked), "")
            found = array(
                mention(F.filter(values, detector.accepts), _distinct_terms(rest))
            )
        else:
            found = bind(
                transform(gaps, _words),
                lambda gap: transform(
                    values, lambda one, i: in_window(one, gap[i], gap[i + 1])
                ),
            )
        return when(exists(values, detector.accepts), array_compact(found))

    present = when(
        detector.clue(text), bind(spans.matches(text, detector.pattern), described)
    )
    return coalesce(present, array())


def _compute_revealing_terms(
    docs: DataFrame, holders: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    corpus_size = docs.count()
    vocabulary = materialize(
        _count_documents(docs, _distinct_terms(col("text")), "term")
    )
    entities = _count_documents(
        holders, array_distinct(flatten("mentions.entities")), "entity"
    )
    if policy.window is None:
        pairs = _count_document_cooccurrences(
            holders, vocabulary, corpus_size, policy.disclosure
        )
    else:
        pairs = _count_window_cooccurrences(holders)
    pairs = materialize(pairs.filter(col("contexts") >= policy.min_contexts))
    frequencies = vocabulary.join(pairs.select("term").distinct(), "term")

    def disclosure(together: str, alone: str) -> Column:
        prior = col("entity_docs") / corpus_size
        posterior = least(col(together) / col(alone), lit(1.0))
        return zeroifnull(try_divide(log(posterior / prior), -log(prior)))

    revealing = materialize(
        join_lookup(join_lookup(pairs, frequencies, ["term"]), entities, ["entity"])
        .withColumn("disclosure", disclosure("pair_docs", "term_docs"))
        .filter(col("disclosure") >= policy.disclosure)
        .withColumn("stem", explode(_stems()))
    )
    # A stem is in at least as many documents as its commonest term, and occurs with an entity
    # at most wherever that entity is. So its disclosure is never underestimated.
    stems = Lookup.of(
        vocabulary.select(explode(_stems()).alias("stem"), "term_docs")
        .groupBy("stem")
        .agg(F.max("term_docs").alias("stem_docs"))
    )
    is_safe = (disclosure("entity_docs", "stem_docs") < policy.disclosure) & (
        col("stem") != col("term")
    )
    generalised = concat(F.max(when(col("is_safe"), col("stem"))), lit("*"))
    return (
        stems.join_to(revealing, ["stem"])
        .groupBy("term", "stem")
        .agg(
            F.max("disclosure").alias("disclosure"), bool_and(is_safe).alias("is_safe")
        )
        .groupBy("term")
        .agg(
            F.max("disclosure").alias("disclosure"),
            coalesce(generalised, lit(REMOVED)).alias("substitute"),
        )
    )


def _count_document_cooccurrences(
    holders: DataFrame, vocabulary: DataFrame, corpus_size: int, disclosure: float
) -> DataFrame:
    """Per entity and term that may reveal it: in how many documents and different contexts.

    A term meets an entity at most wherever that entity is. So one in more documents than the
    entity's ``ceiling`` cannot reach ``disclosure``, and such a pair need not be counted.
    """
    context = substring(_text_key(array_join("around", " ")), 1, 16)
    mentions = holders.select(inline("mentions")).withColumn("context", context)
    places = materialize(
        mentions.select("context", explode("entities").alias("entity"))
        .groupBy("entity", "context")
        .agg(row_count().alias("docs"))
    )
    ceiling = col("entity_docs") * F.pow(
        col("entity_docs") / corpus_size, disclosure - 1
    )
    entities = _select_representative_entities(places).select(
        "entity", ceil(ceiling).alias("ceiling")
    )
    judged = Lookup.of(join_lookup(places, entities, ["entity"]))
    ceilings = judged.table.groupBy("context").agg(F.max("ceiling").alias("ceiling"))
    words = join_lookup(mentions.drop("entities"), ceilings, ["context"]).select(
        "context", "ceiling", explode("around").alias("term")
    )
    common = vocabulary.filter(col("term_docs") >= corpus_size * _COMMON_SHARE)
    may_reveal = zeroifnull("term_docs") <= col("ceiling")
    # Dealing out the words first shares the pairs of a long document among all tasks.
    candidates = (
        join_lookup(words, common, ["term"], "left")
        .filter(may_reveal)
        .drop("ceiling")
        .repartition(get_salt_bucket_count(holders.sparkSession), "context", "term")
        .distinct()
    )
    return (
        judged.join_to(candidates, ["context"])
        .filter(may_reveal)
        .groupBy("term", "entity")
        .agg(F.sum("docs").alias("pair_docs"), row_count().alias("contexts"))
    )


def _select_representative_entities(places: DataFrame) -> DataFrame:
    """One of each set of entities with the same places, which every term discloses equally."""
    return (
        places.groupBy("entity")
        .agg(
            F.sum("docs").alias("entity_docs"),
            F.min("context").alias("first_context"),
            bit_xor(xxhash64("context", "docs")).alias("signature"),
        )
        .groupBy("entity_docs", "first_context", "signature")
        .agg(F.min("entity").alias("entity"))
    )


def _count_window_cooccurrences(holders: DataFrame) -> DataFrame:
    """Per entity and term near it: in how many documents, and in how many different contexts."""

    def pairs_of(mention: Column) -> Column:
        return transform(
            mention["around"], lambda term: concat_ws(" ", term, mention["entities"])
        )

    in_document = array_distinct(flatten(transform("mentions", pairs_of)))
    contexts = (
        holders.select(explode("mentions").alias("mention"))
        .distinct()
        .select(explode(array_distinct(pairs_of(col("mention")))).alias("pair"))
        .groupBy("pair")
        .agg(row_count().alias("contexts"))
    )
    parts = split("pair", " ", 2)
    return (
        _count_documents(holders, in_document, "pair")
        .join(contexts, "pair")
        .select(
            parts[0].alias("term"), parts[1].alias("entity"), "pair_docs", "contexts"
        )
    )


def _count_documents(rows: DataFrame, distinct_items: Column, name: str) -> DataFrame:
    items = rows.select(explode(distinct_items).alias(name))
    return items.groupBy(name).agg(row_count().alias(f"{name}_docs"))


def _prefilter_by_terms(uses: DataFrame, terms: DataFrame) -> DataFrame:
    """All ``uses`` of ``terms`` and few others, by a set of bits whose size is fixed."""
    slot = pmod(xxhash64("term"), lit(_FILTER_SLOTS)).alias("slot")
    bit = expr("shiftleft(1L, pmod(hash(term), 64))")
    sieve = terms.groupBy(slot).agg(bit_or(bit).alias("bits"))
    marked = uses.select("*", slot).join(broadcast(sieve), "slot")
    return marked.filter(col("bits").bitwiseAND(bit) != 0).select(*uses.columns)


def _term_spans(text: Column, substitutes: Column) -> Column:
    listed = F.filter(
        spans.find_spans(text, TERM_KIND, _TERM),
        lambda one: substitutes[lower(one["value"])].isNotNull(),
    )
    return when(substitutes.isNotNull(), listed).otherwise(array())


def _stems() -> Column:
    return array(*[substring("term", 1, length) for length in STEM_LENGTHS])


def _words(text: Column) -> Column:
    return transform(spans.matches(text, _TERM), lambda word: lower(word))


def _distinct_terms(text: Column) -> Column:
    return array_distinct(_words(text))


def _text_key(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("key")
