"""Decimal money arithmetic. Values stay decimal end to end, never double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_fare(base="base_fare", surge="surge_multiplier", tip="tip_amount", discount="discount_amount", half_even=False) -> Column:
    """base * surge + tip - discount, to 2 decimals, as decimal(10,2).

    Halves go away from zero by default (the trip view); ``half_even``
    gives banker's rounding, as the warehouse fact uses.
    """
    raw = _col(base) * _col(surge) + _col(tip) - _col(discount)
    rounded = F.bround(raw, 2) if half_even else F.round(raw, 2)
    # try_cast: a value too large for the column becomes NULL instead of
    # failing the whole job under ANSI mode.
    return rounded.try_cast("decimal(10,2)")


def rounded_ratio(numerator, denominator, scale: int = 2, to_type: str | None = None) -> Column:
    """numerator / denominator from the exact decimal quotient, rounded half
    away from zero; NULL when the denominator is 0 or NULL."""
    den = _col(denominator)
    q = F.round(_col(numerator) / F.nullif(den.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)")), scale)
    return q.try_cast(to_type) if to_type else q


def exact_mean(c, scale: int = 2, to_type: str | None = None) -> Column:
    """Aggregate: the exact mean of the non-NULL values, rounded half away
    from zero. Sum and count are both partial-aggregated map side."""
    return rounded_ratio(F.sum(_col(c)), F.count(_col(c)), scale, to_type)
