"""Per-observation signals and the limits used to detect anomalies."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from signalwatch.functions.rules import Rule, any_breached, breach_reasons
from signalwatch.functions.signals import all_not_null, divide_if_positive, ieee_divide
from signalwatch.functions.states import health_state
from signalwatch.sources.tables import read_table

SERVICE_KEY = ("service_id",)
OBSERVATION_ORDER = ("observed_at", "observation_id")

# Default cutoff: baselines and models are fitted on observations before this time.
BASELINE_END = datetime(2024, 3, 18)

# An observation that takes longer than this to reach the collector is late.
MAX_DELIVERY_DELAY = timedelta(hours=2)

# Relative tolerance: floating-point summation order can push a mean at its limit just above it.
_MEAN_TOLERANCE = 1e-14


@dataclass(frozen=True)
class ServiceLimits:
    """Maximum error rate and per-request latency of a healthy service."""

    max_error_rate: float = 0.05
    max_avg_latency_ms: float = 40.0

    def rules(self) -> tuple[Rule, Rule]:
        """Return the threshold rules for ``error_rate`` and ``avg_latency_ms``."""
        return (
            Rule("error_rate", "error_rate", "above", self.max_error_rate),
            Rule("latency", "avg_latency_ms", "above", self.max_avg_latency_ms),
        )

    def exceeded(self) -> Column:
        """Return whether an observation exceeds either limit, making it anomalous."""
        return any_breached(self.rules())

    def state(self) -> Column:
        """Return DEGRADED if the row's error rate or latency exceeds its limit, else STABLE."""
        return health_state(self.exceeded())

    def state_of_means(
        self,
        mean: Callable[[str], Column] = avg,
        count: Callable[[str], Column] = F.count,
    ) -> Column:
        """Aggregate signal means into a health state. No tolerance applies to a single value."""

        def exceeds_limit(signal: str, limit: float) -> Column:
            limit_with_tolerance = when(
                count(signal) > 1, limit * (1 + _MEAN_TOLERANCE)
            ).otherwise(limit)
            return mean(signal) > limit_with_tolerance

        latency_exceeded = exceeds_limit("avg_latency_ms", self.max_avg_latency_ms)
        return health_state(
            exceeds_limit("error_rate", self.max_error_rate) | latency_exceeded
        )


DEFAULT_LIMITS = ServiceLimits()


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw observations, including duplicates."""
    return read_table(spark, data_dir, "system_metrics")


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``observation_id``."""
    return observations.dropDuplicates(["observation_id"])


def filter_attributed_observations(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null service ID and timestamp."""
    return observations.where(all_not_null("service_id", "observed_at"))


def filter_active_observations(observations: DataFrame) -> DataFrame:
    """Keep observations with at least one request, so that per-request ratios are finite."""
    return observations.where(col("requests") > 0)


def is_late(max_delay: timedelta = MAX_DELIVERY_DELAY) -> Column:
    """Return whether the delivery delay exceeds ``max_delay``; null if a timestamp is missing."""
    return col("received_at") - col("observed_at") > lit(max_delay)


def throughput() -> Column:
    """Return requests per second; null unless ``interval_seconds`` is positive."""
    return divide_if_positive("requests", "interval_seconds")


def with_signals(observations: DataFrame) -> DataFrame:
    """Add ``error_rate``, ``avg_latency_ms`` and ``requests_per_error`` (null without errors)."""
    return observations.withColumns(
        {
            "error_rate": ieee_divide("errors", "requests"),
            "avg_latency_ms": ieee_divide("total_latency_ms", "requests"),
            "requests_per_error": divide_if_positive("requests", "errors"),
        }
    )


def find_anomalies(
    observations: DataFrame, limits: ServiceLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return observations that exceed a limit, with their signals and ``reasons``."""
    anomalies = with_signals(observations).where(limits.exceeded())
    return anomalies.withColumn("reasons", breach_reasons(limits.rules()))


def build_signal_table(observations: DataFrame) -> DataFrame:
    """Return each observation's ID, three ratio signals and throughput."""
    return with_signals(observations).select(
        "observation_id",
        "error_rate",
        "avg_latency_ms",
        "requests_per_error",
        throughput().alias("throughput"),
    )


def build_anomaly_table(
    observations: DataFrame, limits: ServiceLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each anomaly's ID, service, timestamp, signals and breach reasons."""
    return find_anomalies(observations, limits).select(
        "observation_id",
        "service_id",
        "observed_at",
        "error_rate",
        "avg_latency_ms",
        "reasons",
    )


def system_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rate, latency, requests per error and throughput for each raw observation."""
    return build_signal_table(read_observations(spark, data_dir))


def system_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw observations that exceed the error-rate or latency limit, with the reasons."""
    return build_anomaly_table(read_observations(spark, data_dir))
