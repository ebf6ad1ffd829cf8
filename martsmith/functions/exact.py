"""Exact money arithmetic and half-away-from-zero rounding of ratios.

Money arrives as doubles with two decimals.  Summing doubles depends on the
order of additions, which changes with partitioning, so every money column is
first turned into whole cents (a ``bigint``) and summed as an integer: exact,
independent of row order, and kept in primitive longs by generated code.
``rint(x * 100)`` recovers the cents of any two-decimal double exactly; a
value with more decimals is rounded to the nearest cent.

Means and percentages are ratios of two exact numbers.  Spark's ``avg`` on a
decimal keeps only four extra places and ``round`` then rounds a second time,
which can move a value that lies just below a half.  ``rounded_ratio`` instead
works on integers: with ``n`` and ``d`` integral,

    round(n / d, p) = sign(n) * ((2 * |n| * 10^p + d) div (2 * d)) / 10^p

which rounds halves away from zero and is exact for any size of input.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INT = "decimal(38,0)"
# Fixed-point scale of per-row ratios whose mean is reported (tip / fare).
RATIO_SCALE = 9


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents(col: Column | str) -> Column:
    """Money or distance as whole cents (bigint); NaN and unparsable become NULL."""
    value = _c(col).try_cast("double")
    return F.when(~F.isnan(value), F.rint(value * F.lit(100.0)).cast("bigint"))


def from_cents(col: Column | str) -> Column:
    """Whole cents back to a double holding the two-decimal amount."""
    return _c(col).cast("double") / F.lit(100.0)


def money(col: Column | str) -> Column:
    """A money or distance column rounded to cents, as a double."""
    return from_cents(cents(col))


def mean_cents(total_cents: Column, count: Column, places: int = 2) -> Column:
    """Mean of a cents total over a count, in currency units, rounded."""
    return rounded_ratio(total_cents, count * F.lit(100), places)


def ratio_fixed(num_cents: Column, den_cents: Column) -> Column:
    """``num / den`` as a fixed-point bigint with ``RATIO_SCALE`` decimals,
    rounded half away from zero; NULL unless ``den > 0``."""
    scale = F.lit(2 * 10 ** RATIO_SCALE)
    q = F.call_function("div", F.abs(num_cents) * scale + den_cents, den_cents * F.lit(2))
    return F.when(den_cents > 0, F.signum(num_cents).cast("bigint") * q)


def _wide(col: Column) -> Column:
    return col.try_cast(WIDE_INT)


def rounded_ratio(num: Column, den: Column, places: int = 2, num_scale: int = 0,
                  den_scale: int = 0, factor: int = 1) -> Column:
    """``factor * num / den`` rounded to ``places`` decimals, halves away from zero.

    ``num`` and ``den`` are exact numbers with at most ``num_scale`` and
    ``den_scale`` decimals (a sum of cents has scale 2, a count scale 0);
    ``factor`` is an integer multiplier such as 100 for percentages, applied
    exactly.  Returns a double (the value nearest to the exact decimal
    result), or NULL when ``den`` is zero or NULL or ``num`` is NULL.
    """
    # Scale both sides to integers of the same unit: n / d is unchanged.
    shift = F.lit(10 ** (num_scale + den_scale)).cast(WIDE_INT)
    n_int = _wide(num.cast(f"decimal(38,{num_scale})") * shift) * F.lit(factor).cast(WIDE_INT)
    d_int = _wide(den.cast(f"decimal(38,{den_scale})") * shift)
    n_abs, d_abs = F.abs(n_int), F.abs(d_int)
    # Floor division of exact integers as (x - x mod y) / y: the difference is
    # a multiple of y, so the decimal division is exact and cannot overflow.
    x = n_abs * F.lit(2 * 10 ** places).cast(WIDE_INT) + d_abs
    y = d_abs * F.lit(2).cast(WIDE_INT)
    quotient = ((x - x % y) / y).cast(WIDE_INT)
    signed = F.when(F.signum(n_int) * F.signum(d_int) < 0, -quotient).otherwise(quotient)
    # Shift the decimal point exactly, then convert once (correctly rounded).
    value = (signed * F.lit(Decimal(1).scaleb(-places))).cast("double") if places else \
        signed.cast("double")
    return F.when(d_int.isNull() | (d_int == 0) | n_int.isNull(),
                  F.lit(None).cast("double")).otherwise(value)


def mean_of(total: Column, count: Column, places: int = 2, num_scale: int = 0) -> Column:
    """Rounded mean from an exact total and a row count."""
    return rounded_ratio(total, count, places, num_scale, 0)


def percent_of(part: Column, whole: Column, places: int = 2, scale: int = 0) -> Column:
    """``100 * part / whole`` rounded, halves away from zero; NULL when whole is 0.

    ``part`` and ``whole`` share the same number of decimals, ``scale``.
    """
    return rounded_ratio(part, whole, places, scale, scale, factor=100)


def as_double(col: Column) -> Column:
    """Exact decimal to double at the output boundary."""
    return col.cast("double")
