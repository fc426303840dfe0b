"""Cleaning expressions for raw source strings and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters stripped from both ends of raw strings: U+0020,
# U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F and U+3000.  Tabs stay.
TRIM_CODE_POINTS = [0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000]
TRIM_CHARACTERS = "".join(chr(cp) for cp in TRIM_CODE_POINTS)

# Code tables of the customer source: marital status, gender, home owner.
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
GENDER_CODES = {"M": "Male", "F": "Female"}
HOME_OWNER_CODES = {"Y": True, "N": False}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Strip the space characters listed above from both ends."""
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def clean(c: Column | str) -> Column:
    """Strip spaces; an empty result becomes NULL."""
    return F.nullif(strip_spaces(c), F.lit(""))


def clean_lower(c: Column | str) -> Column:
    """``clean`` followed by lower-casing (used for e-mail addresses)."""
    return F.lower(clean(c))


def decode(c: Column | str, mapping: dict) -> Column:
    """Clean and upper-case a code, then map it; unmapped codes give NULL."""
    code = F.upper(clean(c))
    expr = None
    for key, value in mapping.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr
