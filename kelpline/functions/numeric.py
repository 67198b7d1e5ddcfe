"""Numeric expressions: significant-digit rounding, decimal printing and safe parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signif(x: Column, digits: int = 3) -> Column:
    """Round to ``digits`` significant digits, ties to even; 0 stays 0, null stays null.

    Examples for 3 digits: 12345 gives 12300, 1.125 gives 1.12.
    """
    scale = F.lit(digits - 1) - F.floor(F.log10(F.abs(x)))
    up, down = F.pow(F.lit(10.0), scale), F.pow(F.lit(10.0), -scale)  # whole when 1 or more
    return F.when(x == 0, F.lit(0.0)).when(scale < 0, F.bround(x / down, 0) * down).otherwise(F.bround(x * up, 0) / up)


def to_number(text: Column) -> Column:
    """Parse text as a double; null for text that is not a plain decimal number.

    Only optional sign, digits, one decimal point and an exponent are accepted, so
    'NaN', 'Infinity' and suffixes such as '1d' are not numbers here.
    """
    plain = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(plain, text.try_cast("double"))


def fixed3(x: Column) -> Column:
    """Print a number with exactly three decimals, halves rounded away from zero."""
    return x.try_cast("decimal(38,3)").cast("string")
