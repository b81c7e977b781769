"""Finding credentials in text, with native expressions only.

Three patterns catch the well-known forms. Any other key is recognised by being random:

1. Every long run of key characters is a candidate. Its encoding is taken to be the smallest
   alphabet that holds it.
2. A battery measures how far it departs from uniform, independent symbols of that alphabet:
   chi-squared tests of the symbols and of the character classes, a runs test and a test of serial
   correlation. For a random key the sum of the four statistics is about chi-squared.
3. For a word, name or path that sum grows with the length. This is the null hypothesis, so a
   short candidate must look much more even than a long one to count as a discovery.
4. The Benjamini-Hochberg procedure bounds the share of false discoveries among the distinct
   candidates of the corpus, separately for each encoding and band of lengths.
"""

from __future__ import annotations

import math
import operator
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    btrim,
    cbrt,
    ceil,
    col,
    concat,
    create_map,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    instr,
    least,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from cabstand.llm import spans
from cabstand.llm.spans import bind

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# The alphabets in which keys are written, smallest first.
ALPHABETS = (
    digits,
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    ascii_uppercase + ascii_lowercase + digits,
    ascii_uppercase + ascii_lowercase + digits + "+/",
    ascii_uppercase + ascii_lowercase + digits + "-_",
)

MIN_SECRET_BITS = 80

# What each character of a non-random string is assumed to add to the battery's sum, at least.
DEVIATION_PER_CHARACTER = 0.75

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_KEY = "[0-9a-f]{24,}"
_CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
_CANDIDATE_PART = "[A-Za-z0-9]{16,}"
_PLAIN_WORD = "^(?:[A-Z]?[a-z]+|[A-Z]+)$"

# P-values are rounded up to these levels, so the procedure needs counts instead of a global sort.
_LEAST_Z, _Z_STEP, _LEVELS = -8.0, 0.05, 160
_P_VALUES = [
    NormalDist().cdf(_LEAST_Z + level * _Z_STEP) for level in range(_LEVELS)
] + [1.0]

# For uniform symbols, the correlation between the runs statistic and the serial one.
_RUNS_SERIAL_CORRELATION = -0.75


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add ``spans``, the secrets in ``text`` by start, and ``redacted``, the text without them.

    Every input row gives one output row, whatever its id and however often it is repeated; a
    repeated candidate is tested once. A null or empty text has no spans and stays as it is.
    Input columns with the two new names are replaced, and all others are kept. The corpus is read
    twice and never shuffled.
    """
    text = col("text")
    limits = compute_fdr_thresholds(docs, false_discovery_rate)
    by_stratum = create_map(*[lit(part) for pair in limits.items() for part in pair])

    def is_discovery(candidate: Column) -> Column:
        return bind(
            score_randomness(candidate["value"]),
            lambda test: test["level"]
            <= by_stratum.cast("map<int,int>")[test["stratum"]],
        )

    found = concat(
        pattern_spans(text), F.filter(_extract_candidates(text), is_discovery)
    )
    scanned = docs.withColumn("spans", spans.drop_covered_spans(found, RANDOM_KIND))
    redacted = spans.replace(text, col("spans"), lambda _: lit("[SECRET]"))
    return scanned.withColumn("redacted", redacted)


def pattern_spans(text: Column) -> Column:
    """Assignments to a credential's name, access key ids and long hexadecimal strings."""
    assignments = F.filter(
        spans.find_spans(text, "assign", _ASSIGNMENT),
        lambda one: F.length(regexp_extract(one["value"], _ASSIGNMENT, 2))
        >= _MIN_ASSIGNED_LENGTH,
    )
    return concat(
        assignments,
        spans.find_spans(text, "access", _ACCESS_KEY),
        spans.find_spans(text, "hex", _HEX_KEY),
    )


def compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Per stratum, the highest level that is a discovery. There are under 300 strata."""
    tokens = docs.select(
        explode(_extract_candidates(col("text"))["value"]).alias("token")
    ).distinct()
    counts = tokens.select(inline(array(score_randomness(col("token"))))).groupBy(
        "stratum", "level"
    )
    stratum = Window.partitionBy("stratum")
    share = F.sum("count").over(stratum.orderBy("level")) / F.sum("count").over(stratum)
    limits = (
        counts.count()
        .filter(col("stratum").isNotNull())
        .withColumn("allowed", false_discovery_rate * share)
        .filter(lit(_P_VALUES)[col("level")] <= col("allowed"))
        .groupBy("stratum")
        .agg(F.max("level"))
    )
    return dict(limits.collect())


def score_randomness(token: Column) -> Column:
    """The ``stratum`` of a token and the ``level`` of its p-value; null if it cannot be a key."""
    length = F.length(token)

    def in_alphabet(alphabet: Column) -> Column:
        encoding = array_position(lit(list(ALPHABETS)), alphabet) - 1
        stratum = floor(log2(length)) * len(ALPHABETS) + encoding
        z = bind(
            randomness_statistics(token, alphabet),
            lambda tests: _chi_squared_z(
                tests["symbols"] ** 2 + tests["classes"] + _order_statistic(tests),
                F.size(_char_class_chi_squared(token, alphabet)) + 2,
                DEVIATION_PER_CHARACTER * length,
            ),
        )
        level = greatest(lit(0), least(ceil((z - _LEAST_Z) / _Z_STEP), lit(_LEVELS)))
        return when(
            (length * log2(F.length(alphabet)) >= MIN_SECRET_BITS)
            & ~token.rlike(_PLAIN_WORD),
            struct(
                stratum.cast("int").alias("stratum"), level.cast("int").alias("level")
            ),
        )

    holding = F.filter(
        lit(list(ALPHABETS)), lambda alphabet: btrim(token, alphabet) == ""
    )
    return bind(get(holding, 0), in_alphabet)


def randomness_statistics(token: Column, alphabet: Column) -> Column:
    """The test statistics of a token over an alphabet of even size.

    For a random token ``symbols``, ``runs`` and ``serial`` are about standard normal, and
    ``classes`` is chi-squared with one degree of freedom less than the alphabet has classes.
    """

    def tests(centred: Column) -> Column:
        length, size = F.size(centred), F.length(alphabet)
        counts = transform(
            split(alphabet, ""),
            lambda symbol: length - F.length(replace(token, symbol)),
        )
        uniformity = (
            _array_sum(transform(counts, lambda count: count**2)) * size / length
            - length
        )
        products = zip_with(
            F.slice(centred, 1, length - 1),
            F.slice(centred, 2, length - 1),
            lambda a, b: a * b,
        )
        crossings = F.size(F.filter(products, lambda product: product < 0))
        return struct(
            _chi_squared_z(greatest(uniformity, lit(0.0)), size - 1).alias("symbols"),
            _array_sum(_char_class_chi_squared(token, alphabet)).alias("classes"),
            ((2.0 * crossings - (length - 1)) / sqrt(length - 1)).alias("runs"),
            (_array_sum(products) * 12 / (size**2 - 1) / sqrt(length - 1)).alias(
                "serial"
            ),
        )

    middle = (F.length(alphabet) + 1) / 2
    return bind(
        transform(split(token, ""), lambda c: instr(alphabet, c) - middle), tests
    )


def _extract_candidates(text: Column) -> Column:
    """Long runs of key characters, and the long alphanumeric parts of those that hold signs."""

    def with_parts(runs: Column) -> Column:
        parts = spans.find_spans(text, RANDOM_KIND, _CANDIDATE_PART)
        has_signs = exists(runs, lambda run: run["value"].rlike("[+/_-]"))
        return when(has_signs, concat(runs, parts)).otherwise(runs)

    return bind(spans.find_spans(text, RANDOM_KIND, _CANDIDATE), with_parts)


def _char_class_chi_squared(token: Column, alphabet: Column) -> Column:
    """The chi-squared terms of small letters, capitals and the rest, where the alphabet has any."""
    terms = []
    for members in map(lit, ("[a-z]", "[A-Z]", "[^A-Za-z]")):
        expected = (
            regexp_count(alphabet, members) / F.length(alphabet) * F.length(token)
        )
        terms.append(
            try_divide((regexp_count(token, members) - expected) ** 2, expected)
        )
    return array_compact(array(*terms))


def _order_statistic(tests: Column) -> Column:
    """The runs and serial tests as one chi-squared value with two degrees of freedom."""
    beyond_runs = tests["serial"] - _RUNS_SERIAL_CORRELATION * tests["runs"]
    return (
        tests["runs"] ** 2
        + (beyond_runs / math.sqrt(1 - _RUNS_SERIAL_CORRELATION**2)) ** 2
    )


def _chi_squared_z(
    value: Column, degrees: Column, noncentrality: Column | float = 0.0
) -> Column:
    """The normal deviate of a chi-squared value, by the Wilson-Hilferty cube root."""
    mean = degrees + noncentrality
    variance = 2 * (mean + noncentrality) / (9 * mean**2)
    return (cbrt(value / mean) - 1 + variance) / sqrt(variance)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), operator.add)
