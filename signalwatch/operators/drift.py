"""Build drift reports from baseline and current means."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from signalwatch.functions.rules import drifted


def compare_means(
    means_df: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, tuple[str, str]],
    tolerance: float,
) -> DataFrame:
    """Compare baseline and current means, returning one row per key and metric.

    ``metrics`` maps each metric name to its baseline and current mean columns. ``difference`` and
    ``drifted`` are null if either mean is null.
    """
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(baseline_col).alias("baseline_mean"),
            col(current_col).alias("current_mean"),
        )
        for metric, (baseline_col, current_col) in metrics.items()
    ]
    return means_df.select(*keys, inline(array(*metric_structs))).withColumns(
        {
            "difference": col("current_mean") - col("baseline_mean"),
            "drifted": drifted("baseline_mean", "current_mean", tolerance),
        }
    )
