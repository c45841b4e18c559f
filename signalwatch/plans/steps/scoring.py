"""Step-level jobs from raw visits to the overall state, treating all visits as one time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalwatch.operators.positions import RowIndex
from signalwatch.operators.rolling import DEFAULT_WINDOW
from signalwatch.operators.series import Series
from signalwatch.plans.emergency.assessment import assess_visits
from signalwatch.plans.emergency.scoring import (
    HIGH_WAIT,
    LWBS,
    ROLLING_LWBS,
    ROLLING_MEANS,
    ROLLING_NURSE_RATIO,
    ROLLING_SATISFACTION,
    ROLLING_WAIT,
    RULE_FLAGS,
    VISIT_ORDER,
    WAIT,
    read_visits,
    score_visits,
)


def _read_scored_visits(spark: SparkSession, data_dir: str) -> Series:
    return score_visits(read_visits(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's raw date string and parsed timestamp."""
    return read_visits(spark, data_dir).select(
        "visit_id", "visit_date", "visit_datetime"
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort visits by timestamp, nulls first, and add a row index."""
    visits = read_visits(spark, data_dir)
    series = Series.arrange(visits, VISIT_ORDER).with_functions(row_index=RowIndex())
    return series.sorted_rows().select("row_index", *VISIT_ORDER)


def category_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's outcome and left-without-being-seen (LWBS) flag."""
    return read_visits(spark, data_dir).select(
        "visit_id", "patient_outcome", col(LWBS).cast("long")
    )


def threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's wait time and high-wait flag."""
    return read_visits(spark, data_dir).select(
        "visit_id", WAIT, col(HIGH_WAIT).cast("long")
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling mean wait time, satisfaction and nurse ratio for each visit."""
    return _read_scored_visits(spark, data_dir).select(
        "visit_id", ROLLING_WAIT, ROLLING_SATISFACTION, ROLLING_NURSE_RATIO
    )


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling standard deviation of wait time for each visit."""
    visits = read_visits(spark, data_dir)
    series = Series.arrange(visits, VISIT_ORDER, lookback=DEFAULT_WINDOW.lookback)
    std_column = "rolling_std_wait_time"
    return DEFAULT_WINDOW.with_std(series, WAIT, std_column).select(
        "visit_id", std_column
    )


def rolling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling left-without-being-seen rate for each visit."""
    return _read_scored_visits(spark, data_dir).select("visit_id", ROLLING_LWBS)


def upper_limit_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two signals that have upper thresholds, with their anomaly flags."""
    return _read_scored_visits(spark, data_dir).select(
        "visit_id", ROLLING_WAIT, "wait_time_anomaly", ROLLING_LWBS, "lwbs_anomaly"
    )


def lower_limit_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two signals that have lower thresholds, with their anomaly flags."""
    return _read_scored_visits(spark, data_dir).select(
        "visit_id",
        ROLLING_SATISFACTION,
        "satisfaction_anomaly",
        ROLLING_NURSE_RATIO,
        "staffing_anomaly",
    )


def anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's four anomaly flags and their sum."""
    return _read_scored_visits(spark, data_dir).select(
        "visit_id", *RULE_FLAGS, "anomaly_count"
    )


def row_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's anomaly count and the system state derived from it."""
    return _read_scored_visits(spark, data_dir).select(
        "visit_id", "anomaly_count", "system_state_row"
    )


def filter_anomalous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with at least one anomaly, with the unrounded means the rules evaluated."""
    return (
        _read_scored_visits(spark, data_dir)
        .select("visit_id", *ROLLING_MEANS, "anomaly_count")
        .where("anomaly_count > 0")
    )


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum anomaly count across all visits."""
    return assess_visits(_read_scored_visits(spark, data_dir)).select(
        "max_anomaly_count"
    )


def overall_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall system state and the four aggregates it is derived from."""
    return assess_visits(_read_scored_visits(spark, data_dir)).select(
        "max_anomaly_count",
        "avg_anomaly_count",
        "avg_rolling_wait_time",
        "avg_rolling_nurse_patient_ratio",
        "system_state",
    )
