"""Incrementally maintained service assessments, such as the daily health table."""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from signalwatch.functions.times import date_of, epoch_seconds
from signalwatch.plans.incremental import (
    SECOND_COLUMN,
    IncrementalJob,
    IncrementalAggregationJob,
)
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
    read_observations,
)
from signalwatch.workspace import resolve_output_folder

HEALTH_SCHEMA = "avg_error_rate double, avg_latency_ms double, system_state string"
TOTALS_SCHEMA = """
    error_rate_sum double, error_rate_count bigint,
    avg_latency_ms_sum double, avg_latency_ms_count bigint
"""

_TOTAL_COLUMNS = (
    "error_rate_sum",
    "error_rate_count",
    "avg_latency_ms_sum",
    "avg_latency_ms_count",
)


@dataclass(kw_only=True)
class IncrementalObservationJob(IncrementalJob):
    """Base class for incremental jobs over service observations."""

    row_id = "observation_id"
    arrival = "received_at"

    limits: ServiceLimits = DEFAULT_LIMITS

    def counters(self, observations: DataFrame) -> DataFrame:
        """Filter to observations with requests and select the columns that assessments need."""
        measurement_columns = ("observed_at", "requests", "errors", "total_latency_ms")
        return filter_active_observations(observations).select(
            self.row_id, self.arrival, *SERVICE_KEY, *measurement_columns
        )

    def merged_totals(self) -> list[Column]:
        """Return aggregates that merge ``compute_health_totals`` rows into an assessment.

        The sums and counts are retained so that later batches can be merged in.
        """
        return [
            *merged_health_aggregates(self.limits),
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        ]


class PeriodAssessmentJob(IncrementalObservationJob, IncrementalAggregationJob):
    """Assesses health per service and period. Late observations update their event-time period."""

    bookkeeping = f"{TOTALS_SCHEMA}, {SECOND_COLUMN} bigint"

    @abstractmethod
    def period(self) -> Column:
        """Return the start of an observation's period, which is the last column of the key."""

    def usable(self, batch: DataFrame) -> DataFrame:
        return self.counters(filter_attributed_observations(batch))

    def totals(self, new_rows: DataFrame) -> DataFrame:
        totals = compute_health_totals(
            new_rows, *SERVICE_KEY, self.period().alias(self.key[-1])
        )
        return totals.withColumn(
            SECOND_COLUMN, epoch_seconds(col(self.key[-1]).cast("timestamp_ntz"))
        )

    def merged(self) -> list[Column]:
        return self.merged_totals()


class DailyAssessmentJob(PeriodAssessmentJob):
    """Assesses health per service and day."""

    name = "daily_assessments"
    schema = f"service_id bigint, observed_on date, observation_count bigint, {HEALTH_SCHEMA}"
    key = (*SERVICE_KEY, "observed_on")

    def period(self) -> Column:
        return date_of("observed_at")


def incremental_daily_assessment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored daily assessments in three batches split by arrival time."""
    job = DailyAssessmentJob(spark, resolve_output_folder(spark, output))
    return job.catch_up(read_observations(spark, data_dir))
