"""End-to-end service monitoring job: builds five reports and a summary from raw observations."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    sort_array,
    zeroifnull,
)

from signalwatch.functions.signals import all_not_null
from signalwatch.operators.rolling import get_latest_rows
from signalwatch.plans.services.assessment import assess_health
from signalwatch.plans.services.signals import (
    DEFAULT_LIMITS,
    OBSERVATION_ORDER,
    SERVICE_KEY,
    ServiceLimits,
    build_anomaly_table,
    read_observations,
    build_signal_table,
    with_signals,
)
from signalwatch.plans.services.trends import (
    compare_with_baseline,
    compute_rolling_service_means,
)
from signalwatch.sources.reports import write_parquet_reports
from signalwatch.tuning import cached
from signalwatch.workspace import checkpoint, resolve_output_folder

logger = logging.getLogger(__name__)


def is_valid_observation() -> Column:
    """Check that an observation has a service ID, a timestamp, requests and valid counters."""
    errors = zeroifnull("errors")
    has_valid_counters = errors.between(0, col("requests")) & (
        zeroifnull("total_latency_ms") >= 0
    )
    return (
        all_not_null("service_id", "observed_at", "requests")
        & (col("requests") > 0)
        & has_valid_counters
    )


def write_service_reports(
    observations: DataFrame, output: str, limits: ServiceLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Write five reports from the valid observations and return a per-service summary.

    Observations are deduplicated, and reports from earlier runs are overwritten.
    """
    count_conditions = {
        "observation_count": is_valid_observation(),
        "excluded_count": ~is_valid_observation(),
        "anomalous_rows": is_valid_observation() & limits.exceeded(),
    }
    with cached(
        observations.drop("instance_name", "received_at").distinct()
    ) as deduplicated:
        count_exprs = (
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
        counts = checkpoint(
            with_signals(deduplicated).groupBy(*SERVICE_KEY).agg(*count_exprs)
        )
        valid_observations = deduplicated.where(is_valid_observation())
        _, _, rolling, drift, assessments = write_parquet_reports(
            output,
            system_signals=build_signal_table(valid_observations),
            system_anomalies=build_anomaly_table(valid_observations, limits),
            service_rolling_signals=compute_rolling_service_means(valid_observations),
            service_drift=compare_with_baseline(valid_observations),
            service_assessment=assess_health(
                valid_observations, *SERVICE_KEY, limits=limits
            ),
        )
    valid_count, excluded_count, anomalous_count = (
        total or 0 for total in counts.groupBy().sum(*count_conditions).first()
    )
    logger.info(
        "loaded=%d, excluded=%d, anomalous=%d",
        valid_count + excluded_count,
        excluded_count,
        anomalous_count,
    )

    latest = get_latest_rows(rolling, OBSERVATION_ORDER, SERVICE_KEY, 1)
    latest = latest.withColumnRenamed("observed_at", "as_of")
    drifted_metrics = sort_array(collect_list("metric")).alias("drifted_metrics")
    summary_dfs = [
        latest.select(
            *SERVICE_KEY, "as_of", "rolling_avg_error_rate", "rolling_avg_latency_ms"
        ),
        drift.where("drifted").groupBy(*SERVICE_KEY).agg(drifted_metrics),
        assessments.select(
            *SERVICE_KEY, "avg_error_rate", "avg_latency_ms", "system_state"
        ),
    ]
    summary = reduce(
        lambda left, right: left.join(right, "service_id", "left"), summary_dfs, counts
    )
    return summary.withColumn("drifted_metrics", coalesce("drifted_metrics", array()))


def service_monitoring_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute signals, anomalies, trends and a per-service summary from raw observations."""
    return write_service_reports(
        read_observations(spark, data_dir), resolve_output_folder(spark, output)
    )
