"""Numeric helpers: day counts, money sums, NaN handling and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type for summing money: line amounts are cast to this decimal before
# summing, so totals do not depend on the order in which partitions merge.
MONEY = "decimal(38,10)"


def money(amount: Column) -> Column:
    """A double amount as an exact decimal for order-independent sums."""
    return amount.try_cast(MONEY)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down.

    23:00 to 01:00 the next day is 0 days; calendar ``datediff`` would say 1.
    """
    return F.timestamp_diff("DAY", start, end)


def is_finite(x: Column) -> Column:
    """True for a number that is neither NULL, NaN nor +/- infinity."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def nan_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round as ``rint(x * 10^d) / 10^d``: halves go to the even neighbour of
    the exact binary product, the convention of the value reports."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def exact_sum(x: Column) -> Column:
    """Aggregate: sum of a double column through an exact decimal, as double.

    Values too large (or infinite) for the decimal make the sum fall back to
    plain double addition, so no value is ever dropped from a total.
    """
    unfit = F.count_if(x.isNotNull() & money(x).isNull())
    return F.when(unfit > 0, F.sum(x)).otherwise(F.sum(money(x)).cast("double"))


def exact_mean(x: Column) -> Column:
    """Aggregate: exact sum over the count of non-NULL values, as double."""
    return F.try_divide(exact_sum(x), F.count(x).cast("double"))
