"""Service incident detection, release impact analysis and recommended actions."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hour,
    lit,
    min_by,
    struct,
    when,
)

from signalwatch.functions.signals import divide_if_positive
from signalwatch.functions.states import DEGRADED, STABLE
from signalwatch.functions.times import hour_start, seconds_between
from signalwatch.operators.periods import merge_sessions
from signalwatch.operators.runs import find_runs
from signalwatch.operators.time_joins import as_of_join, join_periods
from signalwatch.plans.services.assessment import (
    compute_health_totals,
    merged_health_aggregates,
)
from signalwatch.plans.services.signals import (
    DEFAULT_LIMITS,
    SERVICE_KEY,
    ServiceLimits,
    filter_attributed_observations,
    filter_active_observations,
    deduplicate_observations,
    read_observations,
    throughput,
    with_signals,
)
from signalwatch.plans.services.trends import build_service_series
from signalwatch.sources.tables import read_table

# Session gap: anomalies at most this far apart belong to the same incident.
INCIDENT_GAP = timedelta(hours=1)

_PEAK_COLUMNS = {"peak_error_rate": "error_rate", "peak_latency_ms": "avg_latency_ms"}


@dataclass(frozen=True)
class AdvicePolicy:
    """Thresholds that determine the recommended action for an incident."""

    min_anomalous_rows: int = 3
    release_lookback: timedelta = timedelta(hours=3)
    overload_ratio: float = 1.2
    widespread_share: float = 0.25
    min_widespread_services: int = 3


DEFAULT_ADVICE_POLICY = AdvicePolicy()


def find_degraded_periods(
    observations: DataFrame, limits: ServiceLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find runs of consecutive anomalies per service. Only a healthy observation ends a run."""
    series = build_service_series(filter_active_observations(observations)).transform(
        with_signals
    )
    return find_runs(series, limits.exceeded(), "observed_at", _PEAK_COLUMNS).select(
        col("observation_id").alias("first_observation_id"),
        "service_id",
        col("observed_at").alias("started_at"),
        col("ended_at").alias("recovered_at"),
        seconds_between("observed_at", "ended_at").alias("recovery_seconds"),
        col("row_count").alias("observation_count"),
        *_PEAK_COLUMNS,
    )


def assess_releases(
    observations: DataFrame,
    deployments: DataFrame,
    period: timedelta = timedelta(hours=24),
    limits: ServiceLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Assess service health in the ``period`` before and after each timestamped release.

    A phase without observations has a null state. ``turned_degraded`` flags releases where the
    service was STABLE before and DEGRADED after.
    """
    phase = col("phase")
    deployed_at = col("deployed_at")
    start = when(phase == "before", deployed_at - lit(period)).otherwise(deployed_at)
    phases = (
        deployments.where(deployed_at.isNotNull())
        .withColumn("phase", explode(lit(["before", "after"])))
        .withColumn("start", start)
        .select("deployment_id", "phase", "service_id", "start")
    )
    segments = _aggregate_phase_segments(observations, phases, period)
    health = (
        join_periods(segments, phases, "service_id", "edge", "start", period)
        .groupBy("deployment_id", "phase")
        .agg(*merged_health_aggregates(limits))
    )
    matches_regression = col("system_state") == when(
        phase == "before", STABLE
    ).otherwise(DEGRADED)
    return (
        phases.drop("start")
        .join(health, ["deployment_id", "phase"], "left")
        .fillna({"observation_count": 0})
        .withColumn(
            "turned_degraded",
            count(when(matches_regression, 1)).over(Window.partitionBy("deployment_id"))
            == 2,
        )
    )


def _aggregate_phase_segments(
    observations: DataFrame, phases: DataFrame, period: timedelta
) -> DataFrame:
    """Pre-aggregate between phase boundaries (``edge``) to avoid fan-out when phases overlap."""
    boundary = explode(array("start", col("start") + lit(period))).alias("edge")
    boundaries = phases.select(*SERVICE_KEY, boundary)
    active_observations = deduplicate_observations(
        filter_active_observations(filter_attributed_observations(observations))
    )
    segmented = as_of_join(
        active_observations, boundaries, "service_id", "observed_at", "edge"
    )
    return compute_health_totals(segmented, *SERVICE_KEY, "edge")


def hourly_incident_aggregates(is_anomalous: Column) -> list[Column]:
    """Return aggregate expressions that summarize the anomalies of one service and hour."""
    return [
        F.min(when(is_anomalous, col("observed_at"))).alias("started_at"),
        F.max(when(is_anomalous, col("observed_at"))).alias("last_seen_at"),
        count_if(is_anomalous).alias("anomalous_rows"),
        *(
            F.max(when(is_anomalous, col(signal))).alias(peak)
            for peak, signal in _PEAK_COLUMNS.items()
        ),
    ]


def merge_incident_segments(segments: DataFrame, *aggregates: Column) -> DataFrame:
    """Sessionize ``hourly_incident_aggregates`` rows, or existing incidents, into incidents."""
    return merge_sessions(
        segments.where(col("anomalous_rows") > 0),
        SERVICE_KEY,
        INCIDENT_GAP,
        F.sum("anomalous_rows").alias("anomalous_rows"),
        *(F.max(peak).alias(peak) for peak in _PEAK_COLUMNS),
        *aggregates,
    )


def recommend_incident_actions(
    observations: DataFrame,
    deployments: DataFrame,
    services: DataFrame,
    policy: AdvicePolicy = DEFAULT_ADVICE_POLICY,
    limits: ServiceLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each incident with its evidence, recommended action (``advice``) and ``reason``.

    The evidence is ``traffic_ratio``, the incident's throughput divided by the service's mean for
    the same hours of the day; the latest preceding release; and ``simultaneous_incidents``, the
    number of other services with an incident starting in the same clock hour.
    """
    incidents = _find_incidents_with_traffic(observations, limits).withColumn(
        "simultaneous_incidents",
        count("*").over(Window.partitionBy(hour_start("started_at"))) - 1,
    )
    return (
        as_of_join(
            incidents,
            deployments,
            "service_id",
            "started_at",
            "deployed_at",
            "deployment_id",
        )
        .join(services, "service_id", "left")
        .withColumn(
            "seconds_since_release", seconds_between("deployed_at", "started_at")
        )
        .withColumn("verdict", _classify_incident(policy))
        .select(
            "service_id",
            "service_name",
            "team_name",
            "started_at",
            "last_seen_at",
            "anomalous_rows",
            *_PEAK_COLUMNS,
            "traffic_ratio",
            "deployment_id",
            "release_tag",
            "seconds_since_release",
            "simultaneous_incidents",
            "verdict.*",
        )
    )


def _find_incidents_with_traffic(
    observations: DataFrame, limits: ServiceLimits
) -> DataFrame:
    is_anomalous = limits.exceeded()
    anomalous_throughput = when(is_anomalous, throughput())
    hourly_stats = (
        with_signals(
            deduplicate_observations(
                filter_active_observations(filter_attributed_observations(observations))
            )
        )
        .groupBy(*SERVICE_KEY, hour_start("observed_at").alias("hour"))
        .agg(
            *hourly_incident_aggregates(is_anomalous),
            avg(throughput()).alias("traffic"),
            F.sum(anomalous_throughput).alias("load"),
            count(anomalous_throughput).alias("load_rows"),
        )
        .withColumn("reporting_services", count("*").over(Window.partitionBy("hour")))
        .withColumn(
            "usual_traffic",
            avg("traffic").over(Window.partitionBy(*SERVICE_KEY, hour("hour"))),
        )
    )
    baseline_load = F.sum(col("usual_traffic") * col("load_rows"))
    return merge_incident_segments(
        hourly_stats,
        divide_if_positive(F.sum("load"), baseline_load).alias("traffic_ratio"),
        min_by("reporting_services", "hour").alias("reporting_services"),
    )


def _classify_incident(policy: AdvicePolicy) -> Column:
    """Apply the first matching rule. Widespread incidents are never attributed to a release."""
    affected_service_count = col("simultaneous_incidents") + 1
    has_too_few_anomalies = col("anomalous_rows") < policy.min_anomalous_rows
    is_widespread = (affected_service_count >= policy.min_widespread_services) & (
        affected_service_count >= col("reporting_services") * policy.widespread_share
    )
    has_recent_release = (
        col("seconds_since_release") <= policy.release_lookback.total_seconds()
    )
    is_overloaded = col("traffic_ratio") >= policy.overload_ratio
    rules = [
        (has_too_few_anomalies, "INVESTIGATE", "too few anomalies to act on"),
        (is_widespread, "INVESTIGATE", "many services were hit at once"),
        (has_recent_release, "ROLL_BACK", "began soon after a release"),
        (is_overloaded, "SCALE_UP", "traffic was above its usual level"),
        (lit(True), "INVESTIGATE", "no release or load explains it"),
    ]
    return coalesce(
        *(
            when(
                condition,
                struct(lit(advice).alias("advice"), lit(reason).alias("reason")),
            )
            for condition, advice, reason in rules
        )
    )


def service_degraded_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive anomalies per service, with peak values and time to recovery."""
    return find_degraded_periods(read_observations(spark, data_dir))


def deployment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare health in the 24 hours before and after each release to inform rollbacks."""
    return assess_releases(
        read_observations(spark, data_dir), read_table(spark, data_dir, "deployments")
    )


def operational_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to investigate, scale up or roll back for each service incident."""
    return recommend_incident_actions(
        read_observations(spark, data_dir),
        read_table(spark, data_dir, "deployments"),
        read_table(spark, data_dir, "services"),
    )
