"""Strict line parsing as native column expressions.

Spark's string-to-integer cast trims whitespace and Java's ``$`` matches before
a trailing line terminator, so every pattern here is anchored with ``\\A`` and
``\\z`` and checked before the cast.  ``try_cast`` then rejects values that do
not fit 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed ASCII decimal integer and nothing else.
INT64_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int64(c: Column | str) -> Column:
    """The 64-bit integer a string spells exactly, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INT64_PATTERN), c.try_cast("bigint"))


def first_token(c: Column | str) -> Column:
    """Text before the first space, or the whole string when it has none."""
    return F.substring_index(_col(c), " ", 1)


def last_token(c: Column | str) -> Column:
    """Text after the last space, or the whole string when it has none."""
    return F.substring_index(_col(c), " ", -1)


def after_first_space(c: Column | str) -> Column:
    """Text after the first space; NULL when there is no space."""
    c = _col(c)
    pos = F.instr(c, " ")
    return F.when(pos > 0, c.substr(pos + 1, F.lit(1 << 30)))


def space_tokens(c: Column | str) -> Column:
    """Tokens of a string split on single spaces; empty tokens are kept."""
    return F.split(_col(c), " ", -1)


def token_count(c: Column | str) -> Column:
    """Number of non-empty space-separated tokens."""
    return F.size(F.filter(F.split(_col(c), " ", -1), lambda t: t != F.lit("")))
