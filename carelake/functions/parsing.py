"""Strict typing of export text: dates, numbers, care levels and hourly rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import full_match, strip_blanks

DATE_FORMAT = "yyyy-MM-dd"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, optional surrounding blanks. Excludes NaN,
# Infinity, thousands separators and currency signs.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# Care-level spellings and the canonical level each one means (compared after
# stripping blanks and lower-casing).
CARE_LEVEL_ALIASES = {
    "il": "Independent Living",
    "independent": "Independent Living",
    "independent living": "Independent Living",
    "al": "Assisted Living",
    "assisted": "Assisted Living",
    "assisted living": "Assisted Living",
    "mc": "Memory Care",
    "memory": "Memory Care",
    "memory care": "Memory Care",
}

CARE_LEVELS = ["Independent Living", "Assisted Living", "Memory Care"]

# One key/value pair of a dictionary literal such as {'RN': 46, 'LPN': '30'}:
# group 1 is the key, group 2 the raw value (quoted text or a bare token).
_DICT_PAIR = r"""['"]([^'"]*)['"]\s*:\s*('[^']*'|"[^"]*"|[^,}]*)"""
_DICT_LITERAL = r"^\s*\{.*\}\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(col: Column | str, formats: Sequence[str] = (DATE_FORMAT,)) -> Column:
    """Date for text in one of ``formats`` naming a real day, else NULL (never an error).

    The first format that fits decides, so list the more likely of two that can be confused first.
    """
    return F.coalesce(*[F.try_to_date(_col(col), fmt) for fmt in formats])


def parse_number(col: Column | str) -> Column:
    """Double for text reading as a decimal number, else NULL."""
    c = _col(col)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def canonical_care_level(col: Column | str) -> Column:
    """Canonical level name for a known alias; other text stripped and lower-cased."""
    key = F.lower(strip_blanks(_col(col)))
    mapping = F.create_map(*[F.lit(x) for kv in CARE_LEVEL_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, key), key)


def dictionary_value(text: Column | str, key: Column | str) -> Column:
    """Number stored under ``key`` in a dictionary literal; the last one if the key repeats.

    Keys compare exactly (case counts). Quoted numbers are read as numbers; ``None``
    and other non-numbers give NULL, as does text that is not a dictionary literal.
    """
    t, k = _col(text), _col(key)
    keys = F.regexp_extract_all(t, F.lit(_DICT_PAIR), F.lit(1))
    values = F.regexp_extract_all(t, F.lit(_DICT_PAIR), F.lit(2))
    matches = F.filter(F.arrays_zip(keys.alias("k"), values.alias("v")), lambda p: p["k"] == k)
    raw = F.element_at(matches, -1)["v"]
    unquoted = F.regexp_replace(strip_blanks(raw), r"""^'(.*)'$|^"(.*)"$""", "$1$2")
    return F.when(t.rlike(_DICT_LITERAL) & (F.size(matches) > 0), parse_number(unquoted))


def resolve_hourly_rate(rate: Column | str, role: Column | str) -> Column:
    """A positive plain number, else the role's entry of a dictionary literal, else NULL.

    Dictionary entries get no sign check; zero, negative plain numbers, a missing
    role and text such as ``TBD`` give NULL.
    """
    n = parse_number(rate)
    return F.when(n > 0, n).otherwise(dictionary_value(rate, role))


def is_valid_community(col: Column | str, pattern: str) -> Column:
    """Whole-text match of the community-id pattern (no trimming; case counts)."""
    return full_match(_col(col), pattern)
