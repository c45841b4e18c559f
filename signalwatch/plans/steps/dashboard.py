"""Step-level jobs that transform scored visits into dashboard data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from signalwatch.functions import signals
from signalwatch.functions.states import (
    capped_severity,
    format_card_value,
    severity_colour,
    state_colour,
)
from signalwatch.functions.times import date_text
from signalwatch.operators.positions import RowIndex, SeriesLength, is_on_stride
from signalwatch.plans.emergency.dashboard import (
    BIN_MINUTES,
    LABEL_INTERVALS,
    MONITORING_COLUMNS,
    with_bin_index,
    aggregate_satisfaction_by_wait,
    with_rounded_means,
)
from signalwatch.plans.emergency.scoring import (
    ROLLING_MEANS,
    ROLLING_SATISFACTION,
    ROLLING_WAIT,
    WAIT,
    monitor_visits,
    read_visits,
    score_visits,
)
from signalwatch.plans.emergency.status import (
    get_latest_status,
    satisfaction_band,
    wait_band,
)
from signalwatch.sources.reports import write_csv
from signalwatch.workspace import resolve_output_folder


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the monitoring columns for all visits, before filtering or rounding."""
    return score_visits(read_visits(spark, data_dir)).select(
        "visit_id", *MONITORING_COLUMNS
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring columns, dropping visits with a null in any of them."""
    return monitor_visits(read_visits(spark, data_dir)).select(
        "visit_id", *MONITORING_COLUMNS
    )


def round_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling means rounded for display."""
    monitored_visits = drop_incomplete_rows(spark, data_dir)
    return with_rounded_means(monitored_visits).select("visit_id", *ROLLING_MEANS)


def csv_sink_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the monitored visits to CSV in time order, with their IDs and unrounded means."""
    sorted_visits = (
        monitor_visits(read_visits(spark, data_dir))
        .sorted_rows()
        .select("visit_id", *MONITORING_COLUMNS)
    )
    return write_csv(
        sorted_visits, resolve_output_folder(spark, output), "monitored_visits"
    )


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row of the monitoring table, which populates the KPI cards."""
    return get_latest_status(read_visits(spark, data_dir))


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly count and system state of the latest monitored visit."""
    return latest_row(spark, data_dir).select(
        "anomaly_count", col("system_state_row").alias("current_state")
    )


def kpi_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the wait time and satisfaction card labels for each monitored visit."""
    return round_signals(spark, data_dir).select(
        "visit_id",
        format_card_value(ROLLING_WAIT, 1, "min").alias("wait_text"),
        format_card_value(ROLLING_SATISFACTION, 2).alias("satisfaction_text"),
    )


def kpi_band_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time card's colour band for each monitored visit."""
    return round_signals(spark, data_dir).select(
        "visit_id", ROLLING_WAIT, wait_band().alias("band")
    )


def kpi_band_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the satisfaction card's colour band for each monitored visit."""
    return round_signals(spark, data_dir).select(
        "visit_id", ROLLING_SATISFACTION, satisfaction_band().alias("band")
    )


def anomaly_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly card's colour band for each monitored visit."""
    band = severity_colour("anomaly_count").alias("band")
    return drop_incomplete_rows(spark, data_dir).select(
        "visit_id", "anomaly_count", band
    )


def state_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state card's colour band for each monitored visit."""
    band = state_colour("system_state_row").alias("band")
    return drop_incomplete_rows(spark, data_dir).select(
        "visit_id", "system_state_row", band
    )


def severity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored visit's anomaly count and its capped level for the severity strip."""
    level = capped_severity("anomaly_count").alias("severity_level")
    return drop_incomplete_rows(spark, data_dir).select(
        "visit_id", "anomaly_count", level
    )


def stride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample monitored visits at a fixed stride for the severity strip's axis labels."""
    return (
        monitor_visits(read_visits(spark, data_dir))
        .with_functions(row_index=RowIndex(), length=SeriesLength())
        .where(is_on_stride("row_index", "length", LABEL_INTERVALS))
        .select("row_index", "visit_id", "visit_datetime")
    )


def date_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each visit's date as a time axis label."""
    return read_visits(spark, data_dir).select(
        "visit_id", date_text("visit_datetime").alias("date_label")
    )


def floor_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visit to a fixed-width wait time bin."""
    wait_bin = signals.floor_bin(WAIT, BIN_MINUTES).alias("wait_time_bin")
    return read_visits(spark, data_dir).select("visit_id", WAIT, wait_bin)


def grouped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean satisfaction per wait time bin, without sorting the bins."""
    return aggregate_satisfaction_by_wait(read_visits(spark, data_dir))


def sort_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits per wait time bin and index the bins in chart order."""
    return with_bin_index(
        floor_bin(spark, data_dir)
        .groupBy("wait_time_bin")
        .agg(count("*").alias("visit_count"))
    )
