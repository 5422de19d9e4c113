"""Exact money arithmetic.

Amounts carry at most two decimals.  Summing doubles would make totals depend
on the order Spark adds them in, which can flip a threshold test.  Amounts are
therefore summed as whole cents and turned back into a double once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(38,0)"
FAST = 1e7  # amounts below this are added as 64-bit integers, which nine billion of them cannot overflow
EXACT = 1e33  # amounts from here on are no longer exact to the cent as doubles, nor do their sums fit a decimal


def cents(amount: Column) -> Column:
    """Amount in whole cents, rounded half up; NULL stays NULL, as does an amount beyond 38 digits."""
    return F.round(amount * 100).try_cast(CENTS)


def from_cents(c: Column) -> Column:
    return (c / F.lit(100.0)).cast("double")


def exact_sum(amount: Column) -> Column:
    """Aggregate: sum of two-decimal amounts as a double, exact to the cent; NULL without any amount.

    Ordinary amounts take the fast 64-bit way, large ones are added as decimals
    and amounts too large for cents as doubles, so none is left out.
    """
    size = F.abs(amount)
    fast = F.sum(F.when(size < FAST, F.round(amount * 100).cast("long")))
    large = F.sum(F.when((size >= FAST) & (size < EXACT), cents(amount)))
    beyond = F.sum(F.when(size >= EXACT, amount))
    exact = from_cents(F.coalesce(large + F.coalesce(fast, F.lit(0)), fast.cast(CENTS)))
    return F.when(beyond.isNull(), exact).otherwise(beyond + F.coalesce(exact, F.lit(0.0)))
