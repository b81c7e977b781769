"""Native column expressions for finding, sorting and replacing text spans.

A span is a struct of ``kind``, ``start``, ``end`` and ``value``. Offsets are zero-based code point
positions, and ``end`` is exclusive. All operations are per-row, need no shuffle, and run in time
nearly linear in the text length, regardless of the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    element_at,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

# Spark resolves a string offset by scanning from the start, so split long texts into blocks first.
_BLOCK_SIZE = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2.0, n).cast("int")), items, scan_step
        )

    return bind(values, scan)


def span(kind: Column, start: Column, end: Column, value: Column) -> Column:
    return struct(
        kind.alias("kind"), start.alias("start"), end.alias("end"), value.alias("value")
    )


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` (empty for null text)."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """Return a span for each match of ``pattern``, which must not match the empty string."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        end_deltas = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(
            values,
            prefix_scan(end_deltas, operator.add),
            lambda value, end: span(lit(kind), end - length(value), end, value),
        )
        return when(size(values) > 0, spans).otherwise(array())

    return bind(matches(text, pattern), to_spans)


def sort_by(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    keyed = transform(spans, lambda one: struct(array(*key(one)), one.alias("span")))
    return sort_array(keyed)["span"]


def kind_position(one: Column, kinds: Sequence[str]) -> Column:
    """Return the 1-based position of the span's kind in ``kinds``, or 0 if it is absent."""
    return array_position(lit(list(kinds)), one["kind"])


def drop_covered_spans(spans: Column, kind: str) -> Column:
    """Sort ``spans`` by start and drop those of ``kind`` fully contained in another span."""

    def drop_covered(sorted_spans: Column) -> Column:
        return bind(
            _prefix_max_ends(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda one, i: (one["kind"] != kind) | (one["end"] > max_ends[i]),
            ),
        )

    def outermost_first_key(one: Column) -> list[Column]:
        return [one["start"], -one["end"], (one["kind"] == kind).cast("int")]

    return bind(sort_by(spans, outermost_first_key), drop_covered)


def replace(
    text: Column, spans: Column, replacer: Callable[[Column], Column]
) -> Column:
    """Replace every span in ``text``. Overlapping spans share the first span's replacement."""

    def rewrite(sorted_spans: Column, max_ends: Column, blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                (offset / _BLOCK_SIZE).cast("int") for offset in (start, end)
            )
            joined = array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return substring(joined, start % _BLOCK_SIZE + 1, end - start)

        def build_segment(one: Column, i: Column) -> Column:
            prefix = slice_text(max_ends[i], one["start"])
            return when(one["start"] >= max_ends[i], concat(prefix, replacer(one)))

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    text_blocks = matches(text, f"(?s).{{1,{_BLOCK_SIZE}}}+")
    rewritten = bind(
        sort_by(spans, lambda one: [one["start"], -one["end"]]),
        lambda sorted_spans: bind(
            _prefix_max_ends(sorted_spans),
            lambda max_ends: bind(
                text_blocks, lambda blocks: rewrite(sorted_spans, max_ends, blocks)
            ),
        ),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)


def placeholder(one: Column) -> Column:
    """Return the span's kind, upper-cased and in brackets, such as ``[EMAIL]``."""
    return concat(lit("["), upper(one["kind"]), lit("]"))


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda one: one["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    parts = transform(
        spans, lambda one: concat_ws(":", one["kind"], one["start"], one["end"])
    )
    return array_join(parts, ",")


def _prefix_max_ends(sorted_spans: Column) -> Column:
    """Return an array whose element ``i`` is the maximum end offset of the first ``i`` spans."""
    return prefix_scan(array_prepend(sorted_spans["end"], 0), greatest)
