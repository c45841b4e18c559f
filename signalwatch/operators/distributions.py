"""Exact order statistics from histograms.

A histogram has one row per key and value, so a low-cardinality measure, such as whole minutes, is
reduced to very few rows before the shuffle. High-cardinality histograms are partitioned into
blocks like any other series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from signalwatch.operators.positions import RunningTotal, SeriesTotal
from signalwatch.operators.series import Series
from signalwatch.workspace import checkpoint


def with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, *count_cols: str
) -> DataFrame:
    """Add the inclusive running total ``<count>_so_far`` and the per-key ``<count>_total``."""
    running_totals = {
        f"{count_col}_so_far": RunningTotal(count_col) for count_col in count_cols
    }
    totals = {f"{count_col}_total": SeriesTotal(count_col) for count_col in count_cols}
    series = Series.arrange(checkpoint(histogram_df), [value_col], keys)
    return series.with_functions(**running_totals, **totals).rows()


def exact_percentile(value_col: str, count_col: str, percent: int) -> Column:
    """Aggregate to the smallest value whose cumulative percentage is at least ``percent``."""
    reaches_percentile = (
        col(f"{count_col}_so_far") * 100 >= col(f"{count_col}_total") * percent
    )
    return F.min(when(reaches_percentile, col(value_col)))


def ks_distance(first_count_col: str, second_count_col: str) -> Column:
    """Aggregate to the Kolmogorov-Smirnov distance of two samples, or null if either is empty."""
    return F.max(
        F.abs(
            _cumulative_fraction(first_count_col)
            - _cumulative_fraction(second_count_col)
        )
    )


def _cumulative_fraction(count_col: str) -> Column:
    return try_divide(f"{count_col}_so_far", f"{count_col}_total")
