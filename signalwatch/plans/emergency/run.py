"""End-to-end emergency department job: read CSV exports, write assessment and dashboard tables."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from signalwatch.functions.times import STANDARD_TIME_FORMAT
from signalwatch.operators.series import Series
from signalwatch.plans.emergency import dashboard
from signalwatch.plans.emergency.assessment import write_assessment
from signalwatch.plans.emergency.scoring import (
    DEFAULT_POLICY,
    HIGH_WAIT,
    ROLLING_MEANS,
    VisitPolicy,
    is_monitored,
    prepare_visits,
    score_visits,
)
from signalwatch.plans.emergency.status import build_status_cards
from signalwatch.sources.csv_files import VISIT_COLUMNS, parse_records, read_file_table
from signalwatch.sources.reports import write_csv
from signalwatch.tuning import cached, run_concurrently
from signalwatch.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

# Exports have no reliable visit ID, so timestamp ties are broken by file and record order.
_RECORD_ORDER = ("visit_datetime", "file_id", "record_no")


def write_monitoring_reports(
    records: DataFrame,
    output: str,
    policy: VisitPolicy = DEFAULT_POLICY,
    date_formats: Sequence[str] = (STANDARD_TIME_FORMAT,),
) -> DataFrame:
    """Score parsed CSV records once and write seven CSV reports, overwriting previous output.

    Returns a manifest with each report's name, its read-back row count and the overall state.
    """
    required_cols = (*_RECORD_ORDER, *ROLLING_MEANS.values(), HIGH_WAIT)
    error_flags = {
        "skipped_records": isnotnull("reject_reason"),
        "unread_dates": isnotnull("visit_date") & isnull("visit_datetime"),
    }
    prepared = prepare_visits(records, policy, date_formats).withColumns(error_flags)
    with cached(prepared.select(*required_cols, *error_flags)) as parsed:
        error_counts = parsed.agg(*map(count_if, error_flags)).first()
        logger.info("skipped_records=%d, unread_dates=%d", *error_counts)
        visits = parsed.where("NOT skipped_records").select(*required_cols)
        scored = score_visits(visits, policy=policy, order=_RECORD_ORDER)
        monitored = dashboard.with_position_columns(scored.where(is_monitored()))
        with cached(scored.own_rows), cached(monitored.own_rows):
            assessment = write_assessment(scored, output, policy)
            builders = _get_dashboard_builders(scored, monitored, policy)
            row_counts = run_concurrently(
                records.sparkSession,
                (partial(_write, output, *item) for item in builders.items()),
            )

    manifest = reduce(DataFrame.union, row_counts, _count(assessment, "ed_assessment"))
    return manifest.withColumn("system_state", lit(assessment.first()["system_state"]))


def _get_dashboard_builders(
    scored: Series, monitored: Series, policy: VisitPolicy
) -> dict[str, Callable[[], DataFrame]]:
    latest_row = monitored.rows().where(col("row_index") == col("length") - 1)
    return {
        "rolling_monitoring": lambda: dashboard.build_monitoring_table(monitored),
        "kpi_snapshot": lambda: build_status_cards(
            dashboard.with_rounded_means(latest_row), policy
        ),
        "alert_timeline": lambda: dashboard.build_severity_timeline(monitored),
        "alert_spans": lambda: dashboard.build_wait_spans(monitored, policy),
        "tiered_alert_spans": lambda: dashboard.build_satisfaction_spans(
            monitored, policy
        ),
        "binned_response": lambda: dashboard.with_bin_index(
            dashboard.aggregate_satisfaction_by_wait(scored.rows())
        ),
    }


def _write(output: str, name: str, table: Callable[[], DataFrame]) -> DataFrame:
    return _count(write_csv(table(), output, name), name)


def _count(report: DataFrame, name: str) -> DataFrame:
    return report.select(lit(name).alias("artifact"), count("*").alias("row_count"))


def ed_monitoring_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the assessment, monitoring table and dashboard datasets from all visit exports."""
    records = parse_records(
        read_file_table(spark, data_dir, "visit_files"), VISIT_COLUMNS
    )
    return write_monitoring_reports(records, resolve_output_folder(spark, output))
