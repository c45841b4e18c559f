"""Change point detection for level shifts in daily series, using binary segmentation."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Relative tolerance below which differences are treated as floating-point noise.
_TIE_TOLERANCE = 1e-12

# Pickle by value so executors can run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_level_shifts(
    daily_df: DataFrame,
    key: str,
    date_col: str,
    value_col: str,
    min_days: int,
    min_shift: float,
) -> DataFrame:
    """Detect changes in the mean of each key's series. Expects one row per key and day.

    Among the splits that leave at least ``min_days`` values on each side, choose the one that
    minimizes the squared error around the two means; ties go to the earliest. If the means differ
    by more than ``min_shift``, accept the split and search both segments recursively. Returns
    ``changed_on`` (the first day of the later segment), ``split_depth`` (starting at 1),
    ``mean_before`` and ``mean_after``.
    """

    def detect_shifts(table: pa.Table) -> pa.Table:
        table = table.sort_by(date_col)
        change_points = _find_change_points(
            table[value_col].to_numpy(), min_days, min_shift
        )
        indices, depths, means_before, means_after = (
            np.array(change_points, dtype=np.float64).reshape(-1, 4).T
        )
        change_rows = table.take(indices.astype(np.int64))
        return pa.table(
            {
                key: change_rows[key],
                "changed_on": change_rows[date_col],
                "split_depth": depths.astype(np.int64),
                "mean_before": means_before,
                "mean_after": means_after,
            }
        )

    shift_fields = (
        "changed_on date, split_depth bigint, mean_before double, mean_after double"
    )
    schema = f"{key} {daily_df.schema[key].dataType.simpleString()}, {shift_fields}"
    return (
        daily_df.select(key, date_col, value_col)
        .groupBy(key)
        .applyInArrow(detect_shifts, schema)
    )


def _find_change_points(
    values: np.ndarray, min_length: int, min_shift: float
) -> list[tuple[int, int, float, float]]:
    """Return the accepted change points as (index, depth, mean before, mean after)."""
    change_points, stack = [], [(0, len(values), 1)]
    while stack:
        start, end, depth = stack.pop()
        if end - start < 2 * min_length:
            continue
        split = start + _find_best_split(values[start:end], min_length)
        mean_before = values[start:split].mean()
        mean_after = values[split:end].mean()
        if abs(mean_after - mean_before) > min_shift * (1 + _TIE_TOLERANCE):
            change_points.append((split, depth, mean_before, mean_after))
            stack += [(start, split, depth + 1), (split, end, depth + 1)]
    return change_points


def _find_best_split(values: np.ndarray, min_length: int) -> int:
    """Return the split index that minimizes the within-segment sum of squares.

    This is equivalent to maximizing the between-segment sum of squares, which can be computed
    from prefix sums.
    """
    left_sizes = np.arange(min_length, len(values) - min_length + 1)
    cusum = np.cumsum(values - values.mean())[left_sizes - 1]
    gain = cusum**2 / (left_sizes * (len(values) - left_sizes))
    return int(left_sizes[np.argmax(gain >= gain.max() * (1 - _TIE_TOLERANCE))])
