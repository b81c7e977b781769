"""Search tokenization that is insensitive to case and Turkish accents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, translate

# Minimum and maximum length of the indexed word prefixes (edge n-grams).
SHORTEST_GRAM, LONGEST_GRAM = 2, 20

_TOKEN = r"[\p{L}\p{Nd}]+"

# Turkish letters and their ASCII equivalents for search.
ACCENTED, PLAIN = "çğıöşü", "cgiosu"


def normalize_text(text: Column) -> Column:
    """Lowercase ``text`` character by character and fold Turkish letters to ASCII.

    ``İ`` and ``Σ`` are mapped first because ``lower`` expands the former to two characters and
    maps the latter based on its position in the word; either would break prefix matching.
    """
    return translate(lower(translate(text, "İΣ", "iσ")), ACCENTED, PLAIN)


def tokens(text: Column) -> Column:
    """Extract the normalized alphanumeric tokens from ``text``, in order."""
    return regexp_extract_all(normalize_text(text), lit(_TOKEN), 0)
