"""Arithmetic on nullable counts."""

from collections.abc import Sequence

from claimlens.functions.sql import double
from claimlens.parameters import RECONCILE_TOLERANCE


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two values, returning null when the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def guarded_rate(numerator: str, denominator: str, min_denominator: float) -> str:
    """Return the rate, or null if the denominator is too small to be reliable or the rate exceeds 1 (a filing error)."""
    return f"IF({denominator} >= {double(min_denominator)} AND {numerator} <= {denominator}, {safe_divide(numerator, denominator)}, NULL)"


def sum_or_zero(value: str) -> str:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def sum_non_null(values: Sequence[str]) -> str:
    """Return the row-wise sum of non-null values, or null if all are null."""
    if len(values) == 2:
        return f"coalesce({' + '.join(values)}, {', '.join(values)})"
    total = " + ".join(f"coalesce({value}, 0D)" for value in values)
    return f"IF(coalesce({', '.join(values)}) IS NULL, NULL, {total})"


def is_within_tolerance(
    observed: str, reported: str, tolerance: float = RECONCILE_TOLERANCE
) -> str:
    """Check whether ``observed`` is within a relative tolerance of ``reported``; return null if either is null."""
    return f"(abs({observed} - {reported}) <= {double(tolerance)} * greatest({reported}, 1D))"
