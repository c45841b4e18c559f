"""Time-based operators: trailing windows, gap detection and sessionisation.

Each operator works on input pre-aggregated to one row per key and time bucket. The size of a
window partition is therefore bounded by the time range, regardless of how many rows a key has.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    pmod,
    when,
    zeroifnull,
)

from signalwatch.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    period_index,
    seconds_between,
)
from signalwatch.functions.totals import split_for_safe_sum, combine_partial_sums
from signalwatch.operators.positions import (
    preceding_frame,
    cumulative_frame,
    unbounded_frame,
)


def trailing_period_means(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    mean_cols: Mapping[str, str],
    min_values: int,
) -> DataFrame:
    """Compute ``row_count`` and means over the trailing window ending at each second that has data.

    The window excludes its start and includes its end. ``mean_cols`` maps output names to integer
    source columns; a mean is null if the window has fewer than ``min_values`` values.

    Time is bucketed into tumbling periods of the same duration. A trailing total is the previous
    period's total, minus its expired rows, plus the current period's rows so far, which takes a
    single running sum.
    """
    period_seconds = int(duration.total_seconds())
    aggregates = {"row_count": F.count("*")}
    partial_sum_cols = {}
    for name, source_col in mean_cols.items():
        partial_sums = {
            f"_{name}_{i}": F.sum(zeroifnull(part))
            for i, part in enumerate(split_for_safe_sum(df.schema[source_col]))
        }
        partial_sum_cols[name] = list(partial_sums)
        aggregates |= {f"_{name}_count": F.count(source_col), **partial_sums}

    epoch_second = col("_second")
    periods_ago = col("_periods_ago")
    offset = pmod(epoch_second, lit(period_seconds))
    period_window = Window.partitionBy(*keys, "_period").orderBy("_offset")

    def trailing_sum(col_name: str) -> Column:
        value = col(col_name)
        previous_total = F.sum(when(periods_ago == 1, value).otherwise(0)).over(
            unbounded_frame(period_window)
        )
        return previous_total + F.sum(
            when(periods_ago == 1, -value).otherwise(value)
        ).over(period_window)

    def trailing_mean(name: str) -> Column:
        count = col(f"_{name}_count")
        total = combine_partial_sums([col(part) for part in partial_sum_cols[name]])
        return when(count >= min_values, total / count).alias(name)

    return (
        df.groupBy(*keys, epoch_seconds(time_col).alias("_second"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn("_periods_ago", explode(lit([0, 1])))
        .withColumns(
            {
                "_period": epoch_second - offset + periods_ago * period_seconds,
                "_offset": offset,
            }
        )
        .withColumns({name: trailing_sum(name) for name in aggregates})
        .where(periods_ago == 0)
        .select(
            *keys,
            from_epoch_seconds(epoch_second).alias(time_col),
            "row_count",
            *map(trailing_mean, mean_cols),
        )
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold: timedelta
) -> DataFrame:
    """Find each key's gaps longer than ``threshold``: ``gap_start``, ``gap_end``, ``gap_seconds``.

    An open gap is measured up to the latest timestamp across all keys. No such gap fits within a
    period of length ``threshold``, so only each period's first and last timestamps are kept.
    """
    max_time = df.agg(F.max(time_col)).scalar()
    window = Window.partitionBy(*keys).orderBy("gap_start")
    return (
        df.groupBy(*keys, period_index(time_col, threshold))
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("gap_start"))
        .select(*keys, "gap_start", lead("_first").over(window).alias("gap_end"))
        .withColumn(
            "gap_seconds", seconds_between("gap_start", coalesce("gap_end", max_time))
        )
        .where(col("gap_seconds") > threshold.total_seconds())
    )


def merge_sessions(
    spans_df: DataFrame, keys: Sequence[str], max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge spans (``started_at`` to ``last_seen_at``) at most ``max_gap`` apart into sessions.

    Rows with the same ``period_index(time, max_gap)`` always share a session, so callers pass one
    span per key and period. The aggregates are computed over the spans of each session.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "last_seen_at")
    idle_time = col("started_at") - F.max("last_seen_at").over(preceding_frame(window))
    return (
        spans_df.withColumn(
            "_session",
            F.count(when(idle_time > lit(max_gap), 1)).over(cumulative_frame(window)),
        )
        .groupBy(*keys, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            *aggregates,
        )
        .drop("_session")
    )
