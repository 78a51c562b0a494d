"""Exact decimal money, mean ratings and the courier reward bands."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

FEE_RATE = Decimal("0.25")

# Courier reward bands, lowest first: (band, lower edge of the mean rating, share of the
# monthly order total, monthly floor). A band applies from its edge (inclusive) up to the
# next band's edge (exclusive).
REWARD_BANDS = (
    (1, None, Decimal("0.05"), Decimal("100")),
    (2, Decimal("4"), Decimal("0.07"), Decimal("150")),
    (3, Decimal("4.5"), Decimal("0.08"), Decimal("175")),
    (4, Decimal("4.9"), Decimal("0.10"), Decimal("200")),
)


def dec(value: Decimal | str) -> Column:
    """A decimal literal (never a float, which would turn arithmetic into doubles)."""
    return F.lit(Decimal(str(value)))


def to_money(value: Column, precision: int = 14, scale: int = 2) -> Column:
    """Round once, half away from zero, to ``decimal(precision, scale)``; overflow is an error."""
    return value.cast(f"decimal({precision},{scale})")


def fee(total: Column, rate: Decimal = FEE_RATE) -> Column:
    """Processing fee as an exact product, not yet rounded."""
    return total * dec(rate)


def _mean_at_least(rate_sum: Column, rate_count: Column, edge: Decimal) -> Column:
    """rate_sum / rate_count >= edge, tested exactly on integers."""
    num, den = edge.as_integer_ratio()
    return rate_sum * F.lit(den) >= rate_count * F.lit(num)


def band(rate_sum: Column, rate_count: Column, bands=REWARD_BANDS) -> Column:
    """Reward band (1-4) of the exact, unrounded mean rating; null when nothing is rated."""
    expr = None
    for number, edge, _share, _floor in reversed(bands):
        cond = F.lit(True) if edge is None else _mean_at_least(rate_sum, rate_count, edge)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return F.when(rate_count > 0, expr)


def band_of_value(mean: Column, bands=REWARD_BANDS) -> Column:
    """Band of an already rounded decimal mean (what a reader of the stored value would infer)."""
    expr = None
    for number, edge, _share, _floor in reversed(bands):
        cond = F.lit(True) if edge is None else mean >= dec(edge)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return F.when(mean.isNotNull(), expr)


def reward(total: Column, band_col: Column, bands=REWARD_BANDS) -> Column:
    """max(share * total, floor) for the band, exact and unrounded; the floor applies once per group."""
    expr = None
    for number, _edge, share, floor in bands:
        value = F.greatest(total * dec(share), dec(floor))
        expr = F.when(band_col == number, value) if expr is None else expr.when(band_col == number, value)
    return expr


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of longs (b > 0): the remainder is removed before dividing."""
    a, b = a.cast("long"), b.cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def mean_rating(rate_sum: Column, rate_count: Column) -> Column:
    """sum/count rounded half up to two places straight from the exact fraction, as decimal(3,2).

    round(s/n, 2) = floor((200 s + n) / (2 n)) / 100 with integer arithmetic only, so the
    mean is never rounded twice through an intermediate decimal or double
    (152/101 gives 1.50, not 1.51). Null when nothing is rated.
    """
    hundredths = floor_div(rate_sum.cast("long") * 200 + rate_count, rate_count.cast("long") * 2)
    return F.when(rate_count > 0, (hundredths.cast("decimal(20,0)") * dec("0.01")).cast("decimal(3,2)"))
