"""Per-hospital drift and change point detection. Redelivered visits are deduplicated."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    try_divide,
    unix_date,
)

from signalwatch.functions.rules import DRIFT_TOLERANCE
from signalwatch.functions.times import date_of, time_literal, week_start
from signalwatch.functions.totals import partial_mean_aggregates
from signalwatch.operators.distributions import ks_distance, with_cumulative_counts
from signalwatch.operators.drift import compare_means
from signalwatch.operators.segmentation import find_level_shifts
from signalwatch.plans.emergency.scoring import (
    HOSPITAL_KEY,
    LWBS,
    NURSE_RATIO,
    SATISFACTION,
    WAIT,
    filter_attributed_visits,
    deduplicate_visits,
    read_visits,
)


def aggregate_hospital_days(visits: DataFrame) -> DataFrame:
    """Compute the means of the four monitored signals per hospital and ``visit_day``."""
    return (
        filter_attributed_visits(deduplicate_visits(visits))
        .groupBy(*HOSPITAL_KEY, date_of("visit_datetime").alias("visit_day"))
        .agg(
            count(WAIT).alias("wait_count"),
            avg(WAIT).alias("avg_wait_time"),
            avg(SATISFACTION).alias("avg_satisfaction"),
            avg(LWBS).alias("lwbs_rate"),
            avg(NURSE_RATIO).alias("avg_nurse_patient_ratio"),
        )
    )


def detect_weekly_drift(
    visits: DataFrame, baseline_weeks: int = 4, tolerance: float = DRIFT_TOLERANCE
) -> DataFrame:
    """Compare each hospital's weekly means with its pooled means over preceding calendar weeks."""
    measures = {"wait": WAIT, "satisfaction": SATISFACTION, "nurse_ratio": NURSE_RATIO}
    weekly = (
        filter_attributed_visits(deduplicate_visits(visits))
        .groupBy(*HOSPITAL_KEY, week_start("visit_datetime").alias("week_start"))
        .agg(
            *(
                agg
                for measure in measures.values()
                for agg in partial_mean_aggregates(measure)
            )
        )
    )
    baseline_window = (
        Window.partitionBy(*HOSPITAL_KEY)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    means = {}
    for metric, measure in measures.items():
        sum_col = f"{measure}_sum"
        count_col = f"{measure}_count"
        means[f"{metric}_before"] = try_divide(
            F.sum(sum_col).over(baseline_window), F.sum(count_col).over(baseline_window)
        )
        means[metric] = try_divide(sum_col, count_col)
    metrics = {metric: (f"{metric}_before", metric) for metric in measures}
    return compare_means(
        weekly.withColumns(means), [*HOSPITAL_KEY, "week_start"], metrics, tolerance
    )


def compare_wait_distributions(
    visits: DataFrame, baseline_end: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Compute each hospital's Kolmogorov-Smirnov distance between baseline and current waits.

    Visits before ``baseline_end`` form the baseline; those at or after it are current.
    """
    is_baseline = col("visit_datetime") < time_literal(baseline_end)
    histogram = (
        filter_attributed_visits(deduplicate_visits(visits.where(isnotnull(WAIT))))
        .groupBy(*HOSPITAL_KEY, WAIT)
        .agg(
            count_if(is_baseline).alias("baseline"),
            count_if(~is_baseline).alias("current"),
        )
    )
    return (
        with_cumulative_counts(histogram, HOSPITAL_KEY, WAIT, "baseline", "current")
        .groupBy(*HOSPITAL_KEY)
        .agg(
            F.sum("baseline").alias("baseline_count"),
            F.sum("current").alias("current_count"),
            ks_distance("baseline", "current").alias("ks_distance"),
        )
    )


def find_wait_shifts(
    visits: DataFrame, min_days: int = 7, min_shift_minutes: float = 20.0
) -> DataFrame:
    """Find the dates of level shifts in each hospital's daily mean wait."""
    daily_means = aggregate_hospital_days(visits.where(isnotnull(WAIT)))
    return find_level_shifts(
        daily_means,
        "hospital_id",
        "visit_day",
        "avg_wait_time",
        min_days,
        min_shift_minutes,
    )


def hospital_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in wait, satisfaction and staffing against a rolling four-week baseline."""
    return detect_weekly_drift(read_visits(spark, data_dir))


def wait_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each hospital's wait distribution, which comparing means can miss."""
    return compare_wait_distributions(read_visits(spark, data_dir))


def wait_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each hospital's wait times without a predefined baseline."""
    return find_wait_shifts(read_visits(spark, data_dir))
