"""Row-level signal expressions: ratios, flags, bins and rounding."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, isnotnull, lit, pmod, rint, try_subtract, when

from signalwatch.functions import ColumnOrName, as_column


def ieee_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide with IEEE 754 semantics: x/0 is signed infinity and 0/0 is NaN.

    Errors reported with zero requests then show up as a breach, whereas plain division would
    fail the job. Returns null if either operand is null.
    """
    dividend = as_column(numerator)
    divisor = as_column(denominator)
    return when(divisor == 0, dividend * math.inf).otherwise(dividend / divisor)


def divide_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide if the denominator is positive, otherwise return null."""
    divisor = as_column(denominator)
    return when(divisor > 0, as_column(numerator) / divisor)


def category_flag(value: ColumnOrName, category: str) -> Column:
    """Return 1 if the value equals ``category``, null if it is null, otherwise 0."""
    return (as_column(value) == category).cast("int")


def threshold_flag(value: ColumnOrName, threshold: float) -> Column:
    """Return 1 if the value exceeds ``threshold``, null if it is null, otherwise 0."""
    return (as_column(value) > threshold).cast("int")


def floor_bin(value: ColumnOrName, width: int) -> Column:
    """Round down to a multiple of ``width``. With a width of 10, -5 falls in bin -10."""
    floored = floor(value)
    return try_subtract(floored, pmod(floored, lit(width)))


def round_half_even(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round a double to ``decimals`` places by scaling, rounding half to even and scaling back."""
    scale = 10**decimals
    return rint(as_column(value) * scale) / scale


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def all_not_null(*values: ColumnOrName) -> Column:
    """Return true if no value is null. Unlike ``dropna``, this does not treat NaN as missing."""
    return reduce(operator.and_, (isnotnull(value) for value in values))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)
