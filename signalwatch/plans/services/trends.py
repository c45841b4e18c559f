"""Per-service time series analysis. Duplicate observations are counted once."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from signalwatch.functions.rules import DRIFT_TOLERANCE
from signalwatch.functions.signals import divide_if_positive
from signalwatch.functions.times import time_literal
from signalwatch.operators.drift import compare_means
from signalwatch.operators.periods import find_gaps
from signalwatch.operators.recurrences import CumulativeExcess
from signalwatch.operators.rolling import BASELINE_WINDOW, DEFAULT_WINDOW, RollingWindow
from signalwatch.operators.series import Series
from signalwatch.plans.services.signals import (
    BASELINE_END,
    OBSERVATION_ORDER,
    SERVICE_KEY,
    filter_attributed_observations,
    filter_active_observations,
    deduplicate_observations,
    read_observations,
    throughput,
)
from signalwatch.sources.reports import write_parquet
from signalwatch.workspace import resolve_output_folder


def build_service_series(observations: DataFrame, lookback: int = 0) -> Series:
    """Build a deduplicated series of timestamped observations per service, in event-time order."""
    return Series.arrange(
        filter_attributed_observations(observations),
        OBSERVATION_ORDER,
        SERVICE_KEY,
        lookback=lookback,
        distinct=True,
    )


def compute_rolling_service_means(
    observations: DataFrame, window: RollingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute rolling means of requests, errors, error rate and latency; idle rows lack ratios."""
    signals = observations.withColumns(
        {
            "error_rate": divide_if_positive("errors", "requests"),
            "latency_ms": divide_if_positive("total_latency_ms", "requests"),
        }
    )
    series = build_service_series(signals, window.lookback)
    means = {
        f"rolling_avg_{signal}": window.mean(series, signal)
        for signal in ("requests", "errors", "error_rate", "latency_ms")
    }
    return series.with_trailing(means).select(
        "observation_id", "service_id", "observed_at", *means
    )


def find_request_drops(
    observations: DataFrame,
    min_ratio: float = 0.5,
    baseline: RollingWindow = BASELINE_WINDOW,
) -> DataFrame:
    """Return observations whose throughput is below ``min_ratio`` times the trailing baseline."""
    series = build_service_series(
        observations.where("requests >= 0 AND interval_seconds > 0"), baseline.lookback
    )
    requests, seconds = (
        baseline.total(series, name) for name in ("requests", "interval_seconds")
    )
    baseline_throughput = when(
        baseline.count(series, "requests").isNotNull(), requests / seconds
    )
    return (
        series.with_trailing({"baseline_throughput": baseline_throughput})
        .select(
            "observation_id",
            "service_id",
            "observed_at",
            throughput().alias("throughput"),
            "baseline_throughput",
        )
        .where(col("throughput") < col("baseline_throughput") * min_ratio)
    )


def compute_latency_cusum(observations: DataFrame, limit_ms: int = 40) -> DataFrame:
    """Compute the cumulative sum (CUSUM) of latency above ``limit_ms`` per request, floored at 0.

    ``rows_in_excess`` is the number of consecutive observations for which the sum has been positive.
    """
    series = build_service_series(
        filter_active_observations(observations).where(col("total_latency_ms") >= 0)
    )
    excess = col("total_latency_ms") - col("requests").cast("decimal(20,0)") * limit_ms
    return (
        series.transform(lambda df: df.withColumn("excess", excess))
        .with_functions(cusum=CumulativeExcess("excess"))
        .select(
            "observation_id",
            "service_id",
            col("cusum.level").try_cast("long").alias("cumulative_excess_ms"),
            col("cusum.rows").alias("rows_in_excess"),
        )
    )


def find_reporting_gaps(
    observations: DataFrame, longer_than: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find periods in which a service reported no data; ``gap_end`` is null for ongoing gaps."""
    return find_gaps(
        filter_attributed_observations(observations),
        SERVICE_KEY,
        "observed_at",
        longer_than,
    )


def compare_with_baseline(
    observations: DataFrame,
    baseline_end: datetime = BASELINE_END,
    tolerance: float = DRIFT_TOLERANCE,
) -> DataFrame:
    """Compare each counter's mean before and since ``baseline_end``, per service."""
    is_baseline = col("observed_at") < time_literal(baseline_end)
    counters = ("requests", "errors", "total_latency_ms")
    means = (
        deduplicate_observations(filter_attributed_observations(observations))
        .groupBy(*SERVICE_KEY)
        .agg(
            *(
                avg(when(is_baseline, col(name))).alias(f"{name}_before")
                for name in counters
            ),
            *(
                avg(when(~is_baseline, col(name))).alias(f"{name}_since")
                for name in counters
            ),
        )
    )
    return compare_means(
        means,
        SERVICE_KEY,
        {name: (f"{name}_before", f"{name}_since") for name in counters},
        tolerance,
    )


def service_rolling_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-observation moving averages of traffic, errors and latency per service."""
    return compute_rolling_service_means(read_observations(spark, data_dir))


def request_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations where a service's throughput fell below half its trailing baseline."""
    return find_request_drops(read_observations(spark, data_dir))


def latency_cusum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative latency above the limit to detect small but sustained breaches."""
    return compute_latency_cusum(read_observations(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than six hours, which signal thresholds cannot detect."""
    return find_reporting_gaps(read_observations(spark, data_dir))


def service_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a per-service report of drift from the baseline in requests, errors and latency."""
    drift = compare_with_baseline(read_observations(spark, data_dir))
    return write_parquet(drift, resolve_output_folder(spark, output), "service_drift")
