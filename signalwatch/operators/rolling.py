"""Rolling window statistics and selection of the latest rows per series."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    greatest,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from signalwatch.functions.totals import (
    split_digits,
    squared_digits,
    split_for_safe_sum,
    combine_partial_sums,
)
from signalwatch.operators.series import Series

# A double can still represent the sum of a few products of this bit width exactly.
_EXACT_BITS = 48
_MAX_DIGIT_BITS = 16


@dataclass(frozen=True)
class RollingWindow:
    """A trailing window of ``size`` rows. Nulls count toward its size but not its statistics.

    The mean and standard deviation are null until the window has ``min_values`` non-null values.
    If ``include_current`` is false, the window ends at the previous row, so it can serve as a
    baseline for the current row.
    """

    size: int = 50
    min_values: int = 10
    include_current: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.min_values <= self.size:
            raise ValueError(
                f"min_values must be from 1 to {self.size}, not {self.min_values}"
            )

    @property
    def lookback(self) -> int:
        """The number of preceding rows the window needs; pass this to ``Series.arrange``."""
        return self.size - 1 if self.include_current else self.size

    def count(self, series: Series, column: str) -> Column:
        """Return the rolling count of non-null values, or null if it is below ``min_values``."""
        end_frame, expired_frame = self._running_frames(series)
        count = F.count(column)
        cutoff = lit(self.min_values - 1)
        return nullif(
            greatest(count.over(end_frame) - count.over(expired_frame), cutoff), cutoff
        )

    def total(self, series: Series, column: str) -> Column:
        """Return the rolling sum as a double, regardless of ``min_values``.

        Spark recomputes a sliding frame for every row. Integer columns use the difference of two
        cumulative sums instead, which is also exact and whose cost is independent of window size.
        """
        field = series.arranged.schema[column]
        if not isinstance(field.dataType, IntegralType):
            return F.sum(col(column).cast("double")).over(self._sliding_frame(series))
        return combine_partial_sums(
            [self._running_sum(series, part) for part in split_for_safe_sum(field)]
        )

    def mean(self, series: Series, column: str) -> Column:
        """Return the rolling mean. For a 0/1 flag, this is its rate."""
        return self.total(series, column) / self.count(series, column)

    def with_std(self, series: Series, column: str, name: str) -> Series:
        """Add the rolling sample standard deviation, preserving the series' lookback.

        Integers are split into digits small enough that their products can be summed, and those
        sums subtracted, without rounding error. The cost is therefore independent of window size,
        and large values cause no loss of precision for the others.
        """
        df = series.arranged
        count = self.count(series, column)
        if not isinstance(df.schema[column].dataType, IntegralType):
            stddev = stddev_samp(column).over(self._sliding_frame(series))
            return replace(
                series, arranged=df.withColumn(name, when(count > 0, stddev))
            )

        bits = min(max(_EXACT_BITS // 2 - self.size.bit_length(), 1), _MAX_DIGIT_BITS)
        digits = split_digits(column, bits)
        sums = {
            f"_sum_{i}": self._running_sum(series, digit)
            for i, digit in enumerate(digits)
        }
        sums_of_squares = {
            f"_square_{i}": self._running_sum(series, digit)
            for i, digit in enumerate(squared_digits(digits))
        }
        n = col("_count")
        squared_sums = squared_digits([col(digit) for digit in sums])
        numerator = lit(0.0)
        for square_col, squared_sum in reversed(
            list(zip(sums_of_squares, squared_sums, strict=True))
        ):
            numerator = numerator * float(2**bits) + (n * col(square_col) - squared_sum)
        temp_cols = {"_count": count, **sums, **sums_of_squares}
        stddev = sqrt(try_divide(numerator, n * (n - 1)))
        df = df.withColumns(temp_cols).withColumn(name, stddev)
        return replace(series, arranged=df.drop(*temp_cols))

    def _running_sum(self, series: Series, value: Column) -> Column:
        end_frame, expired_frame = self._running_frames(series)
        total = F.sum(value)
        return total.over(end_frame) - zeroifnull(total.over(expired_frame))

    def _sliding_frame(self, series: Series) -> WindowSpec:
        return self._frame(series, -self.lookback, self.size - 1 - self.lookback)

    def _running_frames(self, series: Series) -> tuple[WindowSpec, WindowSpec]:
        """Return cumulative frames ending at the window's last row and just before its first."""
        return (
            self._frame(
                series, Window.unboundedPreceding, self.size - 1 - self.lookback
            ),
            self._frame(series, Window.unboundedPreceding, -1 - self.lookback),
        )

    def _frame(self, series: Series, start: int, end: int) -> WindowSpec:
        if series.lookback < self.lookback:
            raise ValueError(
                f"the series must be arranged with a lookback of {self.lookback}"
            )
        return series.window.rowsBetween(start, end)


DEFAULT_WINDOW = RollingWindow()
BASELINE_WINDOW = RollingWindow(include_current=False)


def get_latest_rows(
    df: DataFrame, order: Sequence[str], keys: Sequence[str], count: int
) -> DataFrame:
    """Return the latest ``count`` rows per series, ranked by ``recency`` (1 is the latest).

    Rows are first filtered within each input partition, so an entire series is not shuffled to a
    single task, regardless of ``count``.
    """

    def keep_latest(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(desc_nulls_last, order)
        )
        ranked = df.withColumn("recency", row_number().over(window))
        return ranked.where(col("recency") <= count)

    latest_per_partition = keep_latest(
        df.withColumn("_task", spark_partition_id()), *keys, "_task"
    )
    return keep_latest(latest_per_partition.drop("_task"), *keys)
