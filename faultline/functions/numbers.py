"""Rates, rounding and percentage formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-9
"""Margin by which a rate must exceed a computed threshold, to guard against floating-point error."""


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round ``value`` to ``decimals`` places by scaling, rounding half to even, and scaling back."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def format_percent(ratio: Column, decimals: int) -> Column:
    """Format a ratio as a percentage such as ``12.50%``, rounding the exact binary value half to even."""
    formatted = F.call_function(
        "format_number", ratio * 100, F.lit("0." + "0" * decimals)
    )
    return F.concat(formatted, F.lit("%"))
