"""Aggregate building blocks shared by the reports.

Means and shares are computed exactly in decimal arithmetic and converted to double at the end, and
rounding is half-to-even on that exact value, so results do not depend on summation order or on
the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_mean(x: Column) -> Column:
    """Mean of the non-NULL values of a salary column (lakhs, two decimals), as double; NULL if none.

    The decimal quotient keeps 18 places, far more than a tie between two roundings needs.
    """
    return F.try_divide(F.sum(x.cast("decimal(12,2)")), F.count(x)).cast("double")


def rounded_mean(x: Column, digits: int) -> Column:
    """Mean rounded half-to-even on the exact decimal value, as double."""
    return F.bround(F.try_divide(F.sum(x.cast("decimal(12,2)")), F.count(x)), digits).cast("double")


def percentage(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 x part / whole rounded half-to-even on the exact value, as double; NULL if whole is 0."""
    num = part.cast("decimal(20,0)") * F.lit(100)
    return F.bround(F.try_divide(num, whole.cast("decimal(20,0)")), digits).cast("double")


def flag_count(flag: str) -> Column:
    """Number of rows whose 0/1 flag is 1 (0 on empty input)."""
    return F.coalesce(F.sum(F.col(flag)).cast("long"), F.lit(0).cast("long"))


def when_flag(flag: str, value: Column) -> Column:
    return F.when(F.col(flag) == 1, value)


def rows_of(pairs, names: tuple[str, ...]) -> Column:
    """An array of structs, one per output row, for `inline` (unpivot of a one-row aggregate)."""
    return F.array(*[F.struct(*[v.alias(n) for v, n in zip(values, names)]) for values in pairs])


def unpivot_rows(df: DataFrame, pairs, names: tuple[str, ...], keep=()) -> DataFrame:
    """Turns each input row into len(pairs) rows with columns `keep` + `names`."""
    return df.select(*keep, F.inline(rows_of(pairs, names)))
