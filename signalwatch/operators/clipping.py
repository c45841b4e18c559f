"""Sigma clipping: iteratively remove outliers far from the mean until convergence.

A naive implementation scans the data once per iteration. Instead, each key's values are aggregated
into narrow histogram cells, and all iterations run on those cells. The result is exact unless a
clipping threshold falls between a cell's minimum and maximum. Such cells are split in another scan
and the iterations are rerun; a few scans are enough even for billions of rows.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log1p, signum, var_pop, when

from signalwatch.tuning import broadcast_if_small, cached
from signalwatch.workspace import checkpoint

# Cells start about 0.1% wide, so the cell count depends on the value range, not the row count.
_CELLS_PER_LOG_UNIT = 1024
_SPLITS_PER_CELL = 256

# Pickle by value so executors can run this module's functions without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sigma_clip(
    df: DataFrame, key: str, value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Clip each key's finite values at ``sigmas`` sample standard deviations from their mean.

    Returns ``value_count``, ``kept_count``, the number of ``iterations`` that removed outliers, and
    the ``mean`` and ``std`` of the retained values. ``std`` is null for a single value.
    """
    if sigmas < 1:
        raise ValueError(
            f"sigmas must be at least 1, or all values could be removed; got {sigmas}"
        )
    value = col("_value")
    log_bucket = floor(signum(value) * log1p(F.abs(value)) * _CELLS_PER_LOG_UNIT)
    bucketed_df = df.select(
        key, col(value_col).cast("double").alias("_value")
    ).withColumn("_band", log_bucket)

    with cached(bucketed_df) as values_df:
        cells_df = _classify_cells(_summarise_cells(values_df, key), key, sigmas)
        while num_unresolved := cells_df.where("straddles").count():
            refined_df = _split_cells(
                values_df,
                broadcast_if_small(cells_df.where("straddles"), num_unresolved),
                key,
            )
            resolved_df = cells_df.where("NOT straddles").select(*refined_df.columns)
            cells_df = _classify_cells(resolved_df.union(refined_df), key, sigmas)

    return cells_df.groupBy(key).agg(
        F.sum("size").alias("value_count"),
        F.sum(when(col("removed_in") == 0, col("size"))).alias("kept_count"),
        F.max("removed_in").alias("iterations"),
        F.max("mean").alias("mean"),
        F.max("std").alias("std"),
    )


def _summarise_cells(
    values_df: DataFrame, key: str, *extra_group_cols: Column
) -> DataFrame:
    low, high = F.min("_value"), F.max("_value")
    cell_stats = {
        "size": F.count("*"),
        "low": low,
        "high": high,
        "centre": when(low < high, avg("_value")).otherwise(low),
        "variance": when(low < high, var_pop("_value")).otherwise(0.0),
    }
    agg_exprs = [expr.alias(name) for name, expr in cell_stats.items()]
    return (
        values_df.groupBy(key, "_band", *extra_group_cols)
        .agg(*agg_exprs)
        .select(key, "_band", *cell_stats)
    )


def _split_cells(values_df: DataFrame, cells_df: DataFrame, key: str) -> DataFrame:
    """Split the given cells into equal-width subcells and aggregate each one.

    A cell's minimum and maximum always land in different subcells, so refinement terminates.
    """
    value = col("_value")
    start = col("_from")
    end = col("_to")
    bounds_df = cells_df.select(
        key, "_band", col("low").alias("_from"), col("high").alias("_to")
    )
    in_range_df = values_df.join(bounds_df, [key, "_band"]).where(
        value.between(start, end)
    )
    subcell_index = floor((value - start) / (end - start) * _SPLITS_PER_CELL)
    return _summarise_cells(in_range_df, key, start, subcell_index)


def _classify_cells(cells_df: DataFrame, key: str, sigmas: float) -> DataFrame:
    result_fields = "removed_in bigint, straddles boolean, mean double, std double"
    schema = f"{cells_df.schema.toNullable().toDDL()}, {result_fields}"
    classified_df = cells_df.groupBy(key).applyInArrow(
        lambda table: _clip_cells(table, sigmas), schema
    )
    return checkpoint(classified_df)


def _clip_cells(cells: pa.Table, sigmas: float) -> pa.Table:
    """Clip one key's cells to convergence. Cells that span a threshold are classified by their mean."""
    size, low, high, centre, variance = (
        cells[name].to_numpy() for name in ("size", "low", "high", "centre", "variance")
    )
    removal_iteration = np.zeros(len(size), dtype=np.int64)
    spans_threshold = np.zeros(len(size), dtype=bool)
    while True:
        is_retained = removal_iteration == 0
        count = size[is_retained].sum()
        # Centre on the most populated cell so that the mean of identical values is exact.
        origin = centre[is_retained][size[is_retained].argmax()]
        mean = origin + (size * (centre - origin))[is_retained].sum() / count
        std = np.sqrt(
            (size * (variance + (centre - mean) ** 2))[is_retained].sum()
            / max(count - 1, 1)
        )
        low_side, centre_side, high_side = (
            np.sign(point - mean) * (np.abs(point - mean) > sigmas * std)
            for point in (low, centre, high)
        )
        spans_threshold |= is_retained & (low_side != high_side)
        is_outlier = is_retained & (centre_side != 0)
        if not is_outlier.any():
            break
        removal_iteration[is_outlier] = removal_iteration.max() + 1
    std_scalar = pa.scalar(std if count > 1 else None, pa.float64())
    return (
        cells.append_column("removed_in", pa.array(removal_iteration))
        .append_column("straddles", pa.array(spans_threshold))
        .append_column("mean", pa.repeat(mean, len(size)))
        .append_column("std", pa.repeat(std_scalar, len(size)))
    )
