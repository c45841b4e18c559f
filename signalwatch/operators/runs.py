"""Detection of runs of consecutive rows that meet a condition (gaps and islands)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from signalwatch.operators.blocks import BLOCK
from signalwatch.operators.positions import preceding_frame
from signalwatch.operators.series import Series


def find_runs(
    series: Series, condition: Column, time_col: str, peak_cols: Mapping[str, str]
) -> Series:
    """Return a series with one row per maximal run of consecutive rows that meet ``condition``.

    Each run has the key and order columns of its first row, a ``row_count``, the maximum of each
    column in ``peak_cols`` (output name to source column), and ``ended_at``: the ``time_col`` of
    the next row, or null if the run reaches the end of the series. A null condition counts as false.
    """
    partial_runs = _summarize_block_runs(
        series, coalesce(condition, lit(False)), time_col, peak_cols
    )
    if series.is_split:
        partial_runs = _merge_boundary_runs(series, partial_runs, list(peak_cols))
    runs = partial_runs.where(col("row_count") > 0).select(
        *series.keys, BLOCK, *series.order, "ended_at", "row_count", *peak_cols
    )
    return Series(runs, series.keys, series.order, series.block_count)


def _summarize_block_runs(
    series: Series, condition: Column, time_col: str, peak_cols: Mapping[str, str]
) -> DataFrame:
    """Aggregate each block into its runs and the inactive rows that end them, without a shuffle."""
    is_active = col("_active")
    follows_active = col("_follows_active")
    flagged = series.own_rows.withColumn("_active", condition).withColumns(
        {
            "_piece": count(when(~is_active, 1)).over(preceding_frame(series.window)),
            "_follows_active": lag(is_active).over(series.window),
        }
    )
    is_run_start = is_active & ~coalesce(follows_active, lit(False))
    may_end_run = coalesce(follows_active, lit(True))
    return (
        flagged.where(is_active | may_end_run)
        .groupBy(*series.keys, BLOCK, "_piece")
        .agg(
            *(
                F.max(when(is_run_start, col(name))).alias(name)
                for name in series.order
            ),
            *(
                F.max(when(is_active, col(source))).alias(name)
                for name, source in peak_cols.items()
            ),
            count_if(is_active).alias("row_count"),
            F.max(when(~is_active, col(time_col))).alias("ended_at"),
            bool_or(~is_active).alias("_closed"),
        )
    )


def _merge_boundary_runs(
    series: Series, partial_runs: DataFrame, peak_cols: list[str]
) -> DataFrame:
    """Merge partial runs that span block boundaries.

    Only the first and last partial run of a block can continue in another block. These share one
    window partition per series; every other run gets its own partition.
    """
    is_interior = (col("_piece") > 0) & col("_closed")
    merge_window = Window.partitionBy(*series.keys, "_inner").orderBy(BLOCK, "_piece")
    start = when(col("row_count") > 0, struct(BLOCK, *series.order))
    return (
        partial_runs.withColumn("_inner", when(is_interior, struct(BLOCK, "_piece")))
        .withColumn(
            "_run", count(when(col("_closed"), 1)).over(preceding_frame(merge_window))
        )
        .groupBy(*series.keys, "_inner", "_run")
        .agg(
            F.min(start).alias("_start"),
            F.sum("row_count").alias("row_count"),
            *(F.max(name).alias(name) for name in ("ended_at", *peak_cols)),
        )
        .select("*", "_start.*")
    )
