"""Strict text-to-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number with an optional sign and exponent, nothing else.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(text: Column) -> Column:
    """Text to double when, after trimming spaces, it is a finite decimal number; otherwise null.

    Words such as 'NaN', 'n/a' or 'Infinity', empty text and numbers too large
    for a double all give null.
    """
    t = F.trim(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)
