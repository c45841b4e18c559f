"""Wait time metrics beyond the 50-visit mean: outliers, trailing 24 hours, EWMA and percentiles."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from signalwatch.functions.signals import all_not_null, divide_if_positive
from signalwatch.operators.distributions import exact_percentile, with_cumulative_counts
from signalwatch.operators.periods import trailing_period_means
from signalwatch.operators.positions import RowIndex
from signalwatch.operators.recurrences import ExponentialMovingAverage
from signalwatch.operators.rolling import BASELINE_WINDOW, RollingWindow
from signalwatch.operators.series import Series
from signalwatch.plans.emergency.scoring import (
    DEFAULT_POLICY,
    HOSPITAL_KEY,
    LWBS,
    VISIT_ORDER,
    WAIT,
    VisitPolicy,
    filter_attributed_visits,
    deduplicate_visits,
    read_visits,
)


def find_wait_outliers(
    visits: DataFrame,
    z_threshold: float = 3.0,
    baseline_window: RollingWindow = BASELINE_WINDOW,
) -> DataFrame:
    """Return visits whose wait time has an absolute z-score above ``z_threshold``.

    The baseline is a rolling window of the hospital's preceding visits.
    """
    series = Series.arrange(
        filter_attributed_visits(visits),
        VISIT_ORDER,
        HOSPITAL_KEY,
        lookback=baseline_window.lookback,
        distinct=True,
    )
    z_score = divide_if_positive(
        col(WAIT) - col("baseline_mean"), "baseline_std"
    ).alias("z_score")
    return (
        baseline_window.with_std(series, WAIT, "baseline_std")
        .with_trailing({"baseline_mean": baseline_window.mean(series, WAIT)})
        .select(
            "visit_id", "hospital_id", WAIT, "baseline_mean", "baseline_std", z_score
        )
        .where(F.abs("z_score") > z_threshold)
    )


def compute_trailing_wait(
    visits: DataFrame,
    duration: timedelta = timedelta(hours=24),
    policy: VisitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the visit count, mean wait and LWBS rate over the trailing ``duration``.

    Returns one row per hospital and visit time. LWBS stands for "left without being seen".
    """
    mean_columns = {"avg_wait_time": WAIT, "lwbs_rate": LWBS}
    return (
        trailing_period_means(
            filter_attributed_visits(deduplicate_visits(visits)),
            HOSPITAL_KEY,
            "visit_datetime",
            duration,
            mean_columns,
            policy.window.min_values,
        )
        .withColumnRenamed("row_count", "visit_count")
        .withColumn("wait_time_anomaly", col("avg_wait_time") > policy.max_wait)
    )


def compute_wait_ewma(
    visits: DataFrame, policy: VisitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the EWMA of wait time over all timestamped visits, with the window size as span."""
    has_min_values = col("row_index") >= policy.window.min_values - 1
    is_anomaly = when(has_min_values, col("smoothed_wait") > policy.max_wait)
    return (
        Series.arrange(visits.where(isnotnull(WAIT)), VISIT_ORDER, distinct=True)
        .where(isnotnull("visit_datetime"))
        .with_functions(
            smoothed_wait=ExponentialMovingAverage(WAIT, policy.window.size),
            row_index=RowIndex(),
        )
        .select(
            "visit_id",
            "visit_datetime",
            "smoothed_wait",
            is_anomaly.alias("wait_time_anomaly"),
        )
    )


def compute_wait_percentiles(
    visits: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute wait time percentiles per hospital, plus an overall row with a null ``hospital_id``.

    Wait times are whole minutes, so a histogram is exact and smaller than a quantile sketch.
    """
    histogram = (
        visits.where(all_not_null("hospital_id", WAIT))
        .groupingSets([[*HOSPITAL_KEY, WAIT], [WAIT]], *HOSPITAL_KEY, WAIT)
        .agg(count("*").alias("visits"))
    )
    percentiles = [
        exact_percentile(WAIT, "visits", percent)
        .cast("double")
        .alias(f"p{percent}_wait")
        for percent in percents
    ]
    return (
        with_cumulative_counts(histogram, HOSPITAL_KEY, WAIT, "visits")
        .groupBy(*HOSPITAL_KEY)
        .agg(F.sum("visits").alias("wait_count"), *percentiles)
    )


def wait_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits whose wait time is an outlier against the hospital's rolling baseline."""
    return find_wait_outliers(read_visits(spark, data_dir))


def trailing_day_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour metrics, which are comparable across busy and quiet hospitals."""
    return compute_trailing_wait(read_visits(spark, data_dir))


def smoothed_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth wait time across all hospitals with an EWMA, avoiding a fixed window's cutoff."""
    return compute_wait_ewma(read_visits(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail wait times as a guide for setting thresholds."""
    return compute_wait_percentiles(read_visits(spark, data_dir))
