"""Online platform metrics from the raw event log, using all events with a non-null timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    unix_date,
    when,
    zeroifnull,
)

from signalwatch.functions.signals import category_flag
from signalwatch.functions.states import STABLE
from signalwatch.functions.times import date_of, hour_start
from signalwatch.operators.positions import cumulative_frame
from signalwatch.operators.series import Series
from signalwatch.plans.services.signals import ServiceLimits, with_signals
from signalwatch.sources.tables import read_table

# Event logs are noisier than service counters, so their thresholds are higher.
EVENT_LIMITS = ServiceLimits(max_error_rate=0.3, max_avg_latency_ms=60.0)

_ERROR_EVENT = "error"
_MAX_RESPONSE_MS = 1e9


def assess_event_hours(
    events: DataFrame, limits: ServiceLimits = EVENT_LIMITS
) -> DataFrame:
    """Assess health per clock hour, treating each event as a request with latency ``value``."""
    response_ms = when(
        col("value").between(0, _MAX_RESPONSE_MS), floor("value")
    ).otherwise(0)
    hourly_metrics = (
        events.where(isnotnull("ts"))
        .groupBy(hour_start("ts").alias("hour_start"))
        .agg(
            count("*").alias("requests"),
            count_if(col("event_type") == _ERROR_EVENT).alias("errors"),
            F.sum(response_ms).alias("total_latency_ms"),
        )
    )
    return (
        with_signals(hourly_metrics)
        .drop("requests_per_error")
        .withColumn("system_state", limits.state())
    )


def daily_activity(
    events: DataFrame, baseline_days: int = 7, tolerance_pct: int = 2
) -> DataFrame:
    """Compute daily event count, active users, error rate and user trend.

    The trend is GROWING, DECLINING or STABLE relative to the baseline: the mean active users over
    the preceding ``baseline_days`` calendar days, counting days without events as 0. Both are null
    until the log has that much history. The comparison uses integer arithmetic, so it is exact at
    the tolerance boundary.
    """
    daily_metrics = (
        events.where(isnotnull("ts"))
        .groupBy(date_of("ts").alias("activity_date"))
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("active_users"),
            avg(category_flag("event_type", _ERROR_EVENT)).alias("error_rate"),
        )
    )
    series = Series.of_bounded(
        daily_metrics.withColumn("day", unix_date("activity_date")), ["day"]
    )
    has_baseline = (
        col("day") - F.min("day").over(cumulative_frame(series.window)) >= baseline_days
    )
    baseline_user_days = zeroifnull(
        F.sum("active_users").over(series.window.rangeBetween(-baseline_days, -1))
    )
    scaled_active_users = col("active_users") * (100 * baseline_days)
    trend = (
        when(
            scaled_active_users > baseline_user_days * (100 + tolerance_pct), "GROWING"
        )
        .when(
            scaled_active_users < baseline_user_days * (100 - tolerance_pct),
            "DECLINING",
        )
        .otherwise(STABLE)
    )
    return series.select(
        *daily_metrics.columns,
        when(has_baseline, baseline_user_days / baseline_days).alias("baseline_users"),
        when(has_baseline, trend).alias("trend"),
    )


def event_hourly_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform's system state for each hour in the event log."""
    return assess_event_hours(read_table(spark, data_dir, "events"))


def platform_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the platform's daily activity with its trailing seven-day baseline."""
    return daily_activity(read_table(spark, data_dir, "events"))
