"""Series functions for row indexes, totals and values from neighbouring rows."""

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from signalwatch.functions import ColumnOrName, as_column
from signalwatch.operators.series import Series, SeriesFunction


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def is_on_stride(
    index: ColumnOrName, length: ColumnOrName, num_segments: int
) -> Column:
    """Return true for rows 0, s, 2s, ..., where the stride s is ``max(length // num_segments, 1)``."""
    stride = greatest(
        call_function("div", as_column(length), lit(num_segments)), lit(1)
    )
    return as_column(index) % stride == 0


class RowIndex(SeriesFunction):
    """The zero-based index of the row within its series."""

    only_counts_rows = True

    def within_block(self, series: Series) -> Column:
        return count("*").over(preceding_frame(series.window))

    def block_summary(self, series: Series, local: Column) -> Column:
        return count("*")

    def across_blocks(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.sum(summary).over(preceding_frame(block_window))

    def combine(self, local: Column, carry: Column) -> Column:
        return local + coalesce(carry, lit(0))


class SeriesLength(SeriesFunction):
    """The number of rows in the row's series."""

    only_counts_rows = True

    def within_block(self, series: Series) -> Column:
        return count("*").over(unbounded_frame(series.window))

    def block_summary(self, series: Series, local: Column) -> Column:
        return count("*")

    def across_blocks(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.sum(summary).over(unbounded_frame(block_window))

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(carry, local)


@dataclass(frozen=True)
class RunningTotal(SeriesFunction):
    """The cumulative sum of a non-null column, including the current row."""

    column: str

    def within_block(self, series: Series) -> Column:
        return F.sum(self.column).over(cumulative_frame(series.window))

    def block_summary(self, series: Series, local: Column) -> Column:
        return F.sum(self.column)

    def across_blocks(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.sum(summary).over(preceding_frame(block_window))

    def combine(self, local: Column, carry: Column) -> Column:
        return local + coalesce(carry, lit(0))


@dataclass(frozen=True)
class SeriesTotal(SeriesFunction):
    """The sum of a column over the row's entire series."""

    column: str

    def within_block(self, series: Series) -> Column:
        return F.sum(self.column).over(unbounded_frame(series.window))

    def block_summary(self, series: Series, local: Column) -> Column:
        return F.sum(self.column)

    def across_blocks(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.sum(summary).over(unbounded_frame(block_window))

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(carry, local)


@dataclass(frozen=True)
class NextValue(SeriesFunction):
    """The column's value in the next row, or null for the last row of a series."""

    column: str

    def within_block(self, series: Series) -> Column:
        return lead(self._boxed()).over(series.window)

    def block_summary(self, series: Series, local: Column) -> Column:
        return min_by(self._boxed(), struct(*series.order))

    def across_blocks(self, summary: Column, block_window: WindowSpec) -> Column:
        return lead(summary).over(block_window)

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, carry)[self.column]

    def _boxed(self) -> Column:
        """Wrap the column in a struct to distinguish a null value from a missing row."""
        return struct(self.column)


@dataclass(frozen=True)
class LastKnownValue(SeriesFunction):
    """The column's latest non-null value among all preceding rows of the series."""

    column: str

    def within_block(self, series: Series) -> Column:
        return last(self.column, ignorenulls=True).over(preceding_frame(series.window))

    def block_summary(self, series: Series, local: Column) -> Column:
        return max_by(self.column, when(isnotnull(self.column), struct(*series.order)))

    def across_blocks(self, summary: Column, block_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(preceding_frame(block_window))

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, carry)
