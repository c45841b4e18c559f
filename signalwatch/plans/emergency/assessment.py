"""Overall state assessment for a series of scored visits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from signalwatch.functions.states import CRITICAL, STABLE, WARNING
from signalwatch.operators.series import Series
from signalwatch.plans.emergency.scoring import (
    DEFAULT_POLICY,
    HIGH_WAIT,
    HOSPITAL_KEY,
    LWBS,
    NURSE_RATIO,
    ROLLING_LWBS,
    ROLLING_NURSE_RATIO,
    ROLLING_SATISFACTION,
    ROLLING_WAIT,
    SATISFACTION,
    WAIT,
    VisitPolicy,
    read_visits,
    score_visits,
)
from signalwatch.sources.reports import write_summary_csv
from signalwatch.workspace import resolve_output_folder

_ASSESSMENT_MEANS = {
    "avg_total_wait_time": WAIT,
    "avg_patient_satisfaction": SATISFACTION,
    "avg_nurse_patient_ratio": NURSE_RATIO,
    "avg_left_without_being_seen_rate": LWBS,
    "high_wait_rate": HIGH_WAIT,
    "avg_rolling_wait_time": ROLLING_WAIT,
    "avg_rolling_satisfaction": ROLLING_SATISFACTION,
    "avg_rolling_lwbs_rate": ROLLING_LWBS,
    "avg_rolling_nurse_patient_ratio": ROLLING_NURSE_RATIO,
}


def assess_visits(
    scored: Series, policy: VisitPolicy = DEFAULT_POLICY, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each series into raw and rolling signal means, anomaly counts and ``system_state``.

    The state is stricter than the per-visit state. It is CRITICAL if at least two rules ever fired
    together, or if average waits and staffing both breach their thresholds. Otherwise it is WARNING
    if the mean anomaly count is at least 1. ``extra_aggs`` are computed in the same pass.
    """
    summary = (
        scored.rows()
        .groupBy(*scored.keys)
        .agg(
            *(avg(signal).alias(name) for name, signal in _ASSESSMENT_MEANS.items()),
            F.max("anomaly_count").alias("max_anomaly_count"),
            avg("anomaly_count").alias("avg_anomaly_count"),
            *extra_aggs,
        )
    )
    has_long_waits = col("avg_rolling_wait_time") > policy.max_wait
    is_understaffed = col("avg_rolling_nurse_patient_ratio") < policy.min_nurse_ratio
    state = (
        when(
            (col("max_anomaly_count") >= 2) | (has_long_waits & is_understaffed),
            CRITICAL,
        )
        .when(col("avg_anomaly_count") >= 1, WARNING)
        .otherwise(STABLE)
    )
    return summary.withColumn("system_state", state)


def visit_count_aggregates() -> list[Column]:
    """Return the ``loaded_rows`` and ``anomalous_rows`` aggregates for scored visits."""
    return [
        count("*").alias("loaded_rows"),
        count_if(col("anomaly_count") > 0).alias("anomalous_rows"),
    ]


def write_assessment(
    scored: Series, output: str, policy: VisitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Write the assessment of one series as a one-row CSV, and log the visit counts."""
    summary = assess_visits(scored, policy, *visit_count_aggregates())
    return write_summary_csv(
        summary, output, "ed_assessment", ["loaded_rows", "anomalous_rows"]
    )


def ed_assessment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assess all visits as one series and write the result as CSV."""
    return write_assessment(
        score_visits(read_visits(spark, data_dir)), resolve_output_folder(spark, output)
    )


def hospital_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each hospital as a separate series; visits without a hospital form their own."""
    return assess_visits(score_visits(read_visits(spark, data_dir), HOSPITAL_KEY))
