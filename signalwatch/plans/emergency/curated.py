"""End-to-end visit pipeline: apply corrections, quarantine invalid visits and monitor the rest."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, size

from signalwatch.functions.rules import reasons
from signalwatch.plans.emergency.assessment import assess_visits
from signalwatch.plans.emergency.corrections import apply_corrections
from signalwatch.plans.emergency.dashboard import build_indexed_monitoring_table
from signalwatch.plans.emergency.history import find_alert_episodes
from signalwatch.plans.emergency.scoring import (
    DEFAULT_POLICY,
    HIGH_WAIT,
    HOSPITAL_KEY,
    SCORING_INPUTS,
    VisitPolicy,
    is_monitored,
    prepare_visits,
    score_visits,
)
from signalwatch.plans.emergency.status import build_status_board
from signalwatch.plans.emergency.validation import build_visit_checks
from signalwatch.sources.reports import write_parquet_reports
from signalwatch.sources.tables import read_table
from signalwatch.tuning import cached
from signalwatch.workspace import checkpoint, resolve_output_folder

logger = logging.getLogger(__name__)


def write_hospital_reports(
    raw_visits: DataFrame,
    corrections: DataFrame,
    hospitals: DataFrame,
    output: str,
    policy: VisitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the quarantine table and four reports, and return a per-hospital summary.

    The ``future_date`` check is skipped because corrections have no recording timestamp.
    """
    checks = {
        name: condition
        for name, condition in build_visit_checks().items()
        if name != "future_date"
    }
    merged = apply_corrections(raw_visits, corrections).distinct()
    is_clean = size("reasons") == 0
    with cached(
        prepare_visits(merged, policy).withColumn("reasons", reasons(checks))
    ) as visits:
        counts = checkpoint(
            visits.groupBy(*HOSPITAL_KEY).agg(
                count_if(is_clean).alias("clean_count"),
                count_if(~is_clean).alias("quarantined_count"),
                count("correction_id").alias("corrected_count"),
            )
        )
        clean_visits = visits.where(is_clean).select(*SCORING_INPUTS, HIGH_WAIT)
        scored = score_visits(clean_visits, HOSPITAL_KEY, policy)
        with cached(scored.own_rows):
            anomalous_count = scored.rows().where(col("anomaly_count") > 0).count()
            monitored = scored.where(is_monitored())
            _, monitoring, episodes, assessments, status_board = write_parquet_reports(
                output,
                quarantined_visits=visits.where(~is_clean).select(
                    *merged.columns, "reasons"
                ),
                hospital_rolling_monitoring=build_indexed_monitoring_table(monitored),
                hospital_alert_episodes=find_alert_episodes(monitored),
                hospital_assessment=assess_visits(scored, policy),
                hospital_kpi_board=build_status_board(clean_visits, hospitals, policy),
                partition_by={"hospital_rolling_monitoring": "hospital_id"},
            )
    totals = counts.groupBy().sum("clean_count", "quarantined_count").first()
    clean_count, quarantined_count = (total or 0 for total in totals)
    logger.info(
        "merged=%d, quarantined=%d, anomalous=%d",
        clean_count + quarantined_count,
        quarantined_count,
        anomalous_count,
    )

    report_summaries = [
        monitoring.groupBy(*HOSPITAL_KEY).agg(count("*").alias("monitored_rows")),
        episodes.groupBy(*HOSPITAL_KEY).agg(count("*").alias("episode_count")),
        assessments.select(
            *HOSPITAL_KEY, "avg_total_wait_time", "avg_anomaly_count", "system_state"
        ),
        status_board.select(*HOSPITAL_KEY, "as_of", "current_state"),
    ]
    summary = reduce(
        lambda left, right: left.join(right, "hospital_id", "left"),
        report_summaries,
        counts,
    )
    return summary.fillna(0, ["monitored_rows", "episode_count"])


def curated_hospital_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each hospital's monitoring, alert episodes and state from corrected, valid visits."""
    table_names = ("ed_visits", "visit_corrections", "hospitals")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return write_hospital_reports(*tables, resolve_output_folder(spark, output))
