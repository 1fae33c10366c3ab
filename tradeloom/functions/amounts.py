"""Arithmetic on amounts. Monetary values stay exact decimals; only ratios and statistics use doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    stddev_samp,
    try_divide,
    try_mod,
    try_sum,
    when,
)

from tradeloom.schemas import AMOUNT, TOTAL

# Divisors within this tolerance of zero are treated as floating-point noise and produce no score.
EPSILON = 1e-9

_SCALE_FACTOR = 10**AMOUNT.scale


def exact_sum(amount: Column | str) -> Column:
    """Return the exact sum of a group, or null if it has no values or the sum overflows."""
    return try_sum(amount).try_cast(TOTAL)


def mean_amount(amount: Column | str) -> Column:
    """Return the mean of a group as a double.

    Using the exact sum makes the result independent of row order and avoids the nine-decimal-place limit of ``avg``
    on a decimal. The quotient and remainder are computed on unscaled integers so equal means give identical doubles.
    """
    unscaled_sum = (F.sum(amount) * _SCALE_FACTOR).cast("decimal(35,0)")
    count = F.count(amount)
    remainder = try_mod(unscaled_sum, count)
    return (
        try_divide(unscaled_sum - remainder, count).cast("double")
        + safe_divide(remainder, count)
    ) / _SCALE_FACTOR


def deviation(amount: Column | str) -> Column:
    """Return a group's sample standard deviation: null for a single value, exactly 0 for multiple equal values."""
    is_constant = (F.count(amount) > 1) & (F.min(amount) == F.max(amount))
    return when(is_constant, 0.0).otherwise(stddev_samp(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def relative_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base`` using exact subtraction, or null if ``base`` is 0."""
    return safe_divide(value - base, base)


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two amounts, keeping all ten decimal places. Return null if both are 10^12 or more.

    Spark reduces the scale when a product's precision exceeds 38, so whichever operand fits is downcast first.
    """
    narrow_type = "decimal(17,5)"
    return coalesce(
        left.try_cast(narrow_type) * right, left * right.try_cast(narrow_type)
    )
