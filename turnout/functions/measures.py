"""Percentages, monetary amounts, sums and bitmasks using exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return one count as a percentage of another, rounded half up, or null if ``denominator`` is 0.

    Rounding uses integer arithmetic because a ratio such as 1.005 is not exact as a double.
    """
    scale = 10**places
    scaled_pct = F.call_function(
        "div",
        numerator * (200 * scale) + denominator,
        F.nullif(denominator * 2, F.lit(0)),
    )
    return scaled_pct / scale


def cents(price: Column) -> Column:
    """Convert a price to integer cents, rounding half away from zero; null if null or not finite."""
    return F.round(price * 100).try_cast("long")


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def zero_flag(count: Column) -> Column:
    """Return 1 if ``count`` is zero and 0 if it is nonzero."""
    return (count == 0).cast("int")
