"""Build the monitoring table and the datasets for the dashboard charts.

The ``monitored`` argument is the series returned by ``scoring.monitor_visits``. Rules are
evaluated on unrounded means, but shaded spans use the rounded values displayed in the chart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    explode,
    isnotnull,
    when,
)

from signalwatch.functions.rules import Rule, breach_reasons
from signalwatch.functions.signals import floor_bin, round_half_even
from signalwatch.functions.states import capped_severity
from signalwatch.functions.times import date_text
from signalwatch.operators.positions import (
    NextValue,
    RowIndex,
    SeriesLength,
    is_on_stride,
)
from signalwatch.operators.series import Series
from signalwatch.plans.emergency.scoring import (
    DEFAULT_POLICY,
    HOSPITAL_KEY,
    ROLLING_MEANS,
    ROLLING_SATISFACTION,
    ROLLING_WAIT,
    SATISFACTION,
    WAIT,
    VisitPolicy,
    monitor_visits,
    read_visits,
)
from signalwatch.sources.reports import write_csv, write_parquet
from signalwatch.workspace import checkpoint, resolve_output_folder

MONITORING_COLUMNS = (
    "visit_datetime",
    *ROLLING_MEANS,
    "anomaly_count",
    "system_state_row",
)
BIN_MINUTES = 10
LABEL_INTERVALS = 8


def with_rounded_means(scored: DataFrame) -> DataFrame:
    """Round the rolling means to two decimal places for display."""
    return scored.withColumns({name: round_half_even(name) for name in ROLLING_MEANS})


def build_monitoring_table(monitored: Series) -> DataFrame:
    """Return each visit's rounded rolling means, anomaly count and state, sorted by time."""
    return with_rounded_means(monitored.sorted_rows()).select(
        *monitored.keys, *MONITORING_COLUMNS
    )


def with_position_columns(monitored: Series, *names: str) -> Series:
    """Add the named columns if missing; defaults to ``row_index``, ``length`` and ``span_end``."""
    functions = {
        "row_index": RowIndex(),
        "length": SeriesLength(),
        "span_end": NextValue("visit_datetime"),
    }
    existing_columns = monitored.arranged.columns
    missing = {
        name: functions[name]
        for name in names or functions
        if name not in existing_columns
    }
    return monitored.with_functions(**missing) if missing else monitored


def build_indexed_monitoring_table(monitored: Series) -> DataFrame:
    """Return the monitoring table unsorted, with each row's ``row_index`` within its series."""
    indexed = with_position_columns(monitored, "row_index")
    return with_rounded_means(
        indexed.select(*monitored.keys, "row_index", *MONITORING_COLUMNS)
    )


def build_severity_timeline(
    monitored: Series, label_intervals: int = LABEL_INTERVALS
) -> DataFrame:
    """Return each visit's severity (0 to 3), with date tick labels on evenly spaced rows."""
    is_tick = is_on_stride("row_index", "length", label_intervals)
    return with_position_columns(monitored, "row_index", "length").select(
        *monitored.keys,
        "row_index",
        "visit_datetime",
        capped_severity("anomaly_count").alias("severity_level"),
        when(is_tick, date_text("visit_datetime")).alias("tick_label"),
    )


def build_wait_spans(
    monitored: Series, policy: VisitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the visit-to-visit spans whose rounded rolling wait exceeds the threshold."""
    return _build_spans(monitored, ROLLING_WAIT).where(
        col(ROLLING_WAIT) > policy.max_wait
    )


def build_satisfaction_spans(
    monitored: Series, policy: VisitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return low rolling satisfaction spans by ``tier``. Critical visits appear in both tiers."""
    tier_rules = (
        Rule("warning", ROLLING_SATISFACTION, "below", policy.satisfaction_warning),
        Rule("critical", ROLLING_SATISFACTION, "below", policy.min_satisfaction),
    )
    tier = explode(breach_reasons(tier_rules)).alias("tier")
    return _build_spans(monitored, ROLLING_SATISFACTION).select(
        *monitored.keys,
        "row_index",
        tier,
        "span_start",
        "span_end",
        ROLLING_SATISFACTION,
    )


def _build_spans(monitored: Series, signal: str) -> DataFrame:
    """Build a span from each visit to the next, omitting the last visit of each series.

    Adjacent spans are not merged, and a span may have zero length.
    """
    return (
        with_position_columns(monitored, "row_index", "span_end")
        .where(isnotnull("span_end"))
        .select(
            *monitored.keys,
            "row_index",
            col("visit_datetime").alias("span_start"),
            "span_end",
            round_half_even(signal).alias(signal),
        )
    )


def downsample(monitored: Series, max_points: int = 1000) -> DataFrame:
    """Downsample each series to at most ``max_points`` equal-count buckets, keeping extremes."""
    point_no = call_function("div", col("row_index") * max_points, col("length"))
    return (
        with_position_columns(monitored, "row_index", "length")
        .rows()
        .groupBy(*monitored.keys, point_no.alias("point_no"))
        .agg(
            count("*").alias("row_count"),
            F.min("visit_datetime").alias("first_time"),
            F.max("visit_datetime").alias("last_time"),
            F.min(ROLLING_WAIT).alias("min_rolling_wait"),
            F.max(ROLLING_WAIT).alias("max_rolling_wait"),
            F.min(ROLLING_SATISFACTION).alias("min_rolling_satisfaction"),
            capped_severity(F.max("anomaly_count")).alias("severity_level"),
        )
    )


def aggregate_satisfaction_by_wait(
    visits: DataFrame, bin_minutes: int = BIN_MINUTES
) -> DataFrame:
    """Compute mean satisfaction per non-empty wait time bin. Null waits get their own bin."""
    wait_bin = floor_bin(WAIT, bin_minutes).alias("wait_time_bin")
    return visits.groupBy(wait_bin).agg(
        avg(SATISFACTION).alias("avg_patient_satisfaction")
    )


def with_bin_index(bins: DataFrame) -> DataFrame:
    """Add a ``row_index`` ordered by ``wait_time_bin`` ascending, nulls first."""
    series = Series.arrange(checkpoint(bins), ["wait_time_bin"])
    return (
        series.with_functions(row_index=RowIndex())
        .sorted_rows()
        .select("row_index", *bins.columns)
    )


def rolling_monitoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the monitoring table for all visits as CSV, sorted by time."""
    table = build_monitoring_table(monitor_visits(read_visits(spark, data_dir)))
    return write_csv(table, resolve_output_folder(spark, output), "rolling_monitoring")


def hospital_rolling_monitoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-hospital monitoring tables as independently readable Parquet partitions."""
    table = build_indexed_monitoring_table(
        monitor_visits(read_visits(spark, data_dir), HOSPITAL_KEY)
    )
    return write_parquet(
        table,
        resolve_output_folder(spark, output),
        "hospital_rolling_monitoring",
        "hospital_id",
    )


def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the dashboard's severity timeline."""
    return build_severity_timeline(monitor_visits(read_visits(spark, data_dir)))


def alert_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert spans to shade on the wait time chart."""
    return build_wait_spans(monitor_visits(read_visits(spark, data_dir)))


def tiered_alert_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warning and critical spans to shade on the satisfaction chart."""
    return build_satisfaction_spans(monitor_visits(read_visits(spark, data_dir)))


def dashboard_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the monitoring series to at most 1,000 points, preserving peaks and alerts."""
    return downsample(monitor_visits(read_visits(spark, data_dir)))


def binned_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart data for mean satisfaction per 10-minute wait time bin."""
    return with_bin_index(aggregate_satisfaction_by_wait(read_visits(spark, data_dir)))
