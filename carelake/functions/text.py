"""Text rules applied to raw export fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that count as missing in the exports, compared exactly (case and
# blanks count): the default missing-value markers of common CSV tooling.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def null_missing(col: Column | str) -> Column:
    """NULL when the field is exactly a missing token, else the text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_blanks(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def full_match(col: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern``.

    Java's ``$`` also matches before a final line break, so a plain ``rlike``
    would accept ``'C003\\n'``; comparing the matched span with the text does not.
    NULL text gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(pattern) & (F.regexp_extract(c, pattern, 0) == c)
