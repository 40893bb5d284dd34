"""Comparing rows whatever their order, with a tolerance for floating-point numbers."""

from __future__ import annotations

import math
from decimal import Decimal


def normalise(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_equal(a, b, rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(actual, expected, ordered: bool = False):
    a = [tuple(normalise(v) for v in r) for r in actual]
    e = [tuple(normalise(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=sort_key), sorted(e, key=sort_key)
    for x, y in zip(a, e):
        assert rows_equal(x, y), f"{x} != {y}"
