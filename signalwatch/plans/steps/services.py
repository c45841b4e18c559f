"""Step-level jobs that assess service observations and compute the row counts reported per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from signalwatch.plans.emergency.assessment import visit_count_aggregates
from signalwatch.plans.emergency.scoring import read_visits, score_visits
from signalwatch.plans.services.assessment import assess_health
from signalwatch.plans.services.signals import (
    DEFAULT_LIMITS,
    filter_active_observations,
    read_observations,
    with_signals,
)
from signalwatch.sources.reports import write_summary_csv
from signalwatch.workspace import resolve_output_folder


def derive_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the three derived ratio columns to every observation."""
    return with_signals(read_observations(spark, data_dir))


def ratio_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests, error rate and mean latency. Zero requests yield infinity or NaN."""
    return derive_signals(spark, data_dir).select(
        "observation_id", "requests", "error_rate", "avg_latency_ms"
    )


def guarded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return errors and requests per error. The ratio is null when there are no errors."""
    return derive_signals(spark, data_dir).select(
        "observation_id", "errors", "requests_per_error"
    )


def filter_any_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that exceed either threshold, with only their input columns."""
    observations = read_observations(spark, data_dir)
    return (
        with_signals(observations)
        .where(DEFAULT_LIMITS.exceeded())
        .select(*observations.columns)
    )


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five metric means over all observations with at least one request."""
    return assess_health(
        filter_active_observations(read_observations(spark, data_dir))
    ).drop("system_state")


def binary_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet-wide system state and the two means it is derived from."""
    return assess_health(
        filter_active_observations(read_observations(spark, data_dir))
    ).select("avg_error_rate", "avg_latency_ms", "system_state")


def csv_sink_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the assessment of all observations, including idle ones, to a single CSV file."""
    summary = assess_health(read_observations(spark, data_dir))
    return write_summary_csv(
        summary, resolve_output_folder(spark, output), "fleet_assessment"
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded and anomalous rows in the observation and visit tables."""
    observation_counts = derive_signals(spark, data_dir).select(
        lit("system_metrics").alias("source_table"),
        count("*").alias("loaded_rows"),
        count_if(DEFAULT_LIMITS.exceeded()).alias("anomalous_rows"),
    )
    visit_counts = score_visits(read_visits(spark, data_dir)).select(
        lit("ed_visits"), *visit_count_aggregates()
    )
    return observation_counts.union(visit_counts)
