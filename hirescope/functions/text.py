"""Column helpers for text: Unicode-aware strip, missing-value tokens, blank cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.config import NA_TOKENS

# White space as Python's str.strip sees it: Unicode White_Space plus the four separators 1C-1F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)\A{_WS}+|{_WS}+\z"
WS_RUN = rf"(?U){_WS}+"


def strip(c: Column) -> Column:
    """Removes leading and trailing white space, Unicode-aware (Spark's trim only removes spaces)."""
    return F.regexp_replace(c, _STRIP, "")


def collapse_ws(c: Column) -> Column:
    """Turns every run of white space into one space."""
    return F.regexp_replace(c, WS_RUN, " ")


def na_to_null(c: Column) -> Column:
    """NULL for a cell that is exactly one of pandas' missing-value tokens (the empty string too)."""
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def contains_any(c: Column, phrases) -> Column:
    """True when `c` contains one of the phrases (plain substring test)."""
    return reduce(lambda a, b: a | b, [c.contains(p) for p in phrases])


def has_letter_or_digit(c: Column) -> Column:
    return c.rlike(r"[\p{L}\p{N}]")


def word_count(c: Column) -> Column:
    """Number of white-space separated words."""
    return F.size(F.filter(F.split(c, WS_RUN), lambda w: w != ""))
