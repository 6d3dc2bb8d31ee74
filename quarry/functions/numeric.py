"""Numeric column expressions with exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

from quarry.functions._util import as_col

# Doubles are widened to this exact decimal before rounding, so 25.05
# rounds as the decimal 25.05 rather than its binary neighbour.
WIDE_DECIMAL = DecimalType(38, 10)


def round_half_up(c, scale: int = 0, precision: int = 10) -> Column:
    """Round to ``scale`` places, halves away from zero, as DECIMAL(precision, scale)."""
    return F.round(as_col(c).cast(WIDE_DECIMAL), scale).cast(DecimalType(precision, scale))


def round_half_even(c, scale: int = 0) -> Column:
    """Round a double to ``scale`` places, halves to even (banker's rounding)."""
    return F.bround(as_col(c), scale)


def nan_to_null(c) -> Column:
    """NaN becomes NULL (pandas writes NaN as NULL; Spark keeps it as a value)."""
    col = as_col(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def zero_to_null(c) -> Column:
    """0 means unknown."""
    return F.nullif(as_col(c), F.lit(0))


def repair_sign(c) -> Column:
    """Negative measures are sign errors: take the absolute value."""
    return F.abs(as_col(c))


def exact_mean_half_up(total, count) -> Column:
    """Round ``total / count`` to a whole number, halves away from zero, exactly.

    ``total`` must be an integral column (a sum of integers or of values
    scaled to integers), so the division never loses precision.
    """
    t = as_col(total).cast("decimal(38,0)")
    n = as_col(count).cast("decimal(38,0)")
    a, b = F.abs(t) * 2 + n, n * 2
    # floor(a / b) by exact remainder, so no quotient digits are lost
    q = ((a - a % b) / b).cast("decimal(38,0)")
    return F.when(n > 0, F.when(t < 0, -q).otherwise(q))


def profit(revenue, cost) -> Column:
    """revenue - cost; NULL when either is NULL."""
    return as_col(revenue) - as_col(cost)


def roi_percentage(revenue, cost) -> Column:
    """(revenue - cost) / cost * 100 at 2 places, halves away from zero.

    Exact decimal arithmetic on DECIMAL(19,0) operands; NULL unless cost > 0.
    Rounded as (diff * 10000 / cost) to a whole number, then shifted by two
    places, so the division never truncates before rounding.
    """
    rev = as_col(revenue).cast("decimal(19,0)")
    cst = as_col(cost).cast("decimal(19,0)")
    scaled = exact_mean_half_up((rev - cst) * 10000, cst)
    return F.when((cst > 0) & rev.isNotNull(),
                  (scaled / 100).cast(DecimalType(38, 2)))
