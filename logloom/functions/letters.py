"""Letter sets and ranks.

Only ASCII letters are items: ``a``-``z`` rank 1 to 26 and ``A``-``Z`` rank 27
to 52.  Case matters, and other characters are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letter_set(c: Column | str) -> Column:
    """Distinct ASCII letters of a string, in order of first appearance."""
    return F.array_distinct(F.regexp_extract_all(_col(c), F.lit("([A-Za-z])"), 1))


def letter_rank(c: Column) -> Column:
    """Rank of a one-letter string: a-z is 1-26, A-Z is 27-52, else NULL."""
    code = F.ascii(c)
    return (
        F.when((code >= 97) & (code <= 122), code - 96)
        .when((code >= 65) & (code <= 90), code - 38)
    )


def rank_sum(letters: Column) -> Column:
    """Sum of the ranks of an array of letters, as bigint (0 for an empty array)."""
    return F.aggregate(
        letters, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(letter_rank(x), F.lit(0)).cast("bigint")
    )


def sort_by_rank(letters: Column) -> Column:
    """Letters ordered by rank: lower case a-z first, then upper case A-Z."""
    return F.array_sort(
        letters,
        lambda a, b: (letter_rank(a) - letter_rank(b)).cast("int"),
    )
