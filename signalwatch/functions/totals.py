"""Sum and mean aggregates that stay accurate when partial results are merged or subtracted."""

import operator
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    shiftright,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType, LongType, StructField

from signalwatch.functions import ColumnOrName, as_column

_HALF_BITS = 32


def split_for_safe_sum(field: StructField) -> list[Column]:
    """Split an integer column into parts whose running sums cannot overflow.

    Rolling totals are differences of running sums. A single extreme 64-bit value would overflow an
    integer sum, or cost a floating-point sum its precision for all later rows. Summing the high and
    low 32 bits separately stays exact.
    """
    if not isinstance(field.dataType, IntegralType):
        raise TypeError(
            f"{field.name} is {field.dataType.simpleString()}, not a whole number"
        )
    value = col(field.name)
    if not isinstance(field.dataType, LongType):
        return [value]
    return [shiftright(value, _HALF_BITS), value.bitwiseAND(2**_HALF_BITS - 1)]


def combine_partial_sums(partial_sums: list[Column]) -> Column:
    """Combine the sums of the parts from ``split_for_safe_sum`` into a double."""
    if len(partial_sums) == 1:
        return partial_sums[0].cast("double")
    high, low = partial_sums
    return high * float(2**_HALF_BITS) + low


def split_digits(value: ColumnOrName, bits: int) -> list[Column]:
    """Split a 64-bit integer into base ``2**bits`` digits, least significant first.

    Only the most significant digit is signed.
    """
    *low_digits, high_digit = (
        shiftright(as_column(value).cast("long"), shift) for shift in range(0, 64, bits)
    )
    return [*(digit.bitwiseAND(2**bits - 1) for digit in low_digits), high_digit]


def squared_digits(digits: list[Column]) -> list[Column]:
    """Return the digits of a number's square by long multiplication, without carry propagation."""
    products_by_position: list[list[Column]] = [[] for _ in range(2 * len(digits) - 1)]
    for (i, digit_i), (j, digit_j) in combinations_with_replacement(
        enumerate(digits), 2
    ):
        products_by_position[i + j].append(digit_i * digit_j * (1 if i == j else 2))
    return [reduce(operator.add, products) for products in products_by_position]


def partial_mean_aggregates(name: str) -> list[Column]:
    """Return ``<name>_sum`` and ``<name>_count`` aggregates that can be merged into a mean."""
    return [
        F.sum(col(name).cast("double")).alias(f"{name}_sum"),
        count(name).alias(f"{name}_count"),
    ]


def merged_mean(name: str) -> Column:
    """Merge the output of ``partial_mean_aggregates`` into the mean of all underlying values."""
    return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))


def mean_with_min_count(value: ColumnOrName, min_count: int) -> Column:
    """Return the mean of the non-null values, or null if there are fewer than ``min_count``."""
    return when(count(value) >= min_count, avg(value))


def has_variation(value: ColumnOrName) -> Column:
    """Return whether a group's values differ.

    Compares min and max because the computed variance of constant values can be slightly above 0.
    """
    value = as_column(value)
    return F.min(value) < F.max(value)


def stddev_or_null(value: ColumnOrName) -> Column:
    """Return the sample standard deviation, or null if the values are constant."""
    return when(has_variation(value), stddev_samp(value))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of complete pairs, or null if either column is constant."""
    return try_divide(covar_samp(x, y), stddev_or_null(x) * stddev_or_null(y))
