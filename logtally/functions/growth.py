"""The yearly population growth rule as a Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The growth rule: above PIVOT inhabitants a city grows by UP_PCT percent a year, otherwise DOWN_PCT.
PIVOT = 1000
UP_PCT = 101
DOWN_PCT = 99


def int_div(numerator: Column, denominator: int) -> Column:
    """Integral division of a long column, truncated toward zero (SQL ``div``)."""
    return F.call_function("div", numerator.cast("long"), F.lit(denominator).cast("long"))


def growth_step(population: Column | str, pivot: int = PIVOT, up_pct: int = UP_PCT, down_pct: int = DOWN_PCT) -> Column:
    """One year of growth: above ``pivot`` multiply by 1.01, otherwise by 0.99.

    The product is truncated toward zero every year (a city of exactly 1000
    shrinks to 990, 50 becomes 49 and -1 becomes 0). Integer arithmetic keeps
    the result exact, so ``pow`` cannot stand in for repeated steps.
    """
    p = (F.col(population) if isinstance(population, str) else population).cast("long")
    pct = F.when(p > F.lit(pivot), F.lit(up_pct)).otherwise(F.lit(down_pct)).cast("long")
    return int_div(p * pct, 100)
