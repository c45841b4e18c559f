"""Streaming jobs that monitor web services. Redelivered observations are deduplicated."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    bool_or,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from signalwatch.functions.rules import DRIFT_TOLERANCE, drifted
from signalwatch.functions.times import (
    date_of,
    epoch_seconds,
    hour_start,
    period_index,
    time_literal,
)
from signalwatch.plans.incremental import SECOND_COLUMN, IncrementalAggregationJob
from signalwatch.plans.services.assessment import assess_health, compute_health_totals
from signalwatch.plans.services.daily import (
    HEALTH_SCHEMA,
    TOTALS_SCHEMA,
    IncrementalObservationJob,
    PeriodAssessmentJob,
)
from signalwatch.plans.services.incidents import (
    INCIDENT_GAP,
    hourly_incident_aggregates,
    merge_incident_segments,
)
from signalwatch.plans.services.signals import (
    BASELINE_END,
    DEFAULT_LIMITS,
    MAX_DELIVERY_DELAY,
    SERVICE_KEY,
    ServiceLimits,
    filter_attributed_observations,
    filter_active_observations,
    deduplicate_observations,
    find_anomalies,
    is_late,
    read_observations,
    with_signals,
)
from signalwatch.sources.csv_files import METRIC_COLUMNS, parse_records, split_files
from signalwatch.sources.stored import StoredTable, TimeRangeFilter
from signalwatch.sources.tables import SCHEMAS, read_table, get_schema_ddl
from signalwatch.streaming.job import StreamJob
from signalwatch.workspace import resolve_output_folder


@dataclass(kw_only=True)
class FileAssessmentStream(StreamJob):
    """Appends one assessment for each delivered metric export with a valid header."""

    name = "file_assessments"
    schema = f"file_id bigint, avg_requests double, avg_errors double, {HEALTH_SCHEMA}"
    source = "metric_files"
    row_id = arrival = "file_id"

    limits: ServiceLimits = DEFAULT_LIMITS

    def arrival_second(self) -> Column:
        """Use the file ID for ledger lookups, as files have no timestamp. IDs need not increase."""
        return col("file_id")

    def usable(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select("file_id", "file_text")

    def take(self, new_df: DataFrame) -> None:
        """Parse and assess the new files.

        Headers and rejected records are kept as nulls, so a file with no values still gets a row.
        """
        records_df = parse_records(
            split_files(new_df), METRIC_COLUMNS, keep_headers=True
        )
        valid_header_df = records_df.where(
            "reject_reason IS DISTINCT FROM 'bad_header'"
        )
        self.table.commit(assess_health(valid_header_df, "file_id", limits=self.limits))


class ObservationStream(IncrementalObservationJob, StreamJob):
    """Base class for streaming jobs on the service observation feed."""

    source = "system_metrics"


class ServiceAssessmentStream(ObservationStream, IncrementalAggregationJob):
    """Maintains a running assessment of each service over all of its observations."""

    name = "service_assessments"
    schema = f"""
        service_id bigint, observation_count bigint, last_observed_at timestamp_ntz,
        {HEALTH_SCHEMA}
    """
    bookkeeping = TOTALS_SCHEMA
    key = SERVICE_KEY

    def usable(self, raw_df: DataFrame) -> DataFrame:
        return self.counters(raw_df).where(isnotnull("service_id"))

    def totals(self, new_df: DataFrame) -> DataFrame:
        return compute_health_totals(
            new_df, *SERVICE_KEY, more=[F.max("observed_at").alias("last_observed_at")]
        )

    def merged(self) -> list[Column]:
        return [
            *self.merged_totals(),
            F.max("last_observed_at").alias("last_observed_at"),
        ]


@dataclass(kw_only=True)
class HourlyHealthStream(ObservationStream, PeriodAssessmentJob):
    """Assesses each service per clock hour and quarantines rows received after ``max_delay``.

    An hour is written as soon as it has data, and upserted whenever another on-time row arrives.
    """

    name = "hourly_health"
    schema = f"""
        service_id bigint, hour_start timestamp_ntz, observation_count bigint, {HEALTH_SCHEMA}
    """
    key = (*SERVICE_KEY, "hour_start")

    max_delay: timedelta = MAX_DELIVERY_DELAY

    @cached_property
    def late_rows(self) -> StoredTable:
        """The quarantine table for late observations."""
        return self.stored("late_rows", get_schema_ddl(self.source))

    def period(self) -> Column:
        return hour_start("observed_at")

    def usable(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(*SCHEMAS[self.source]).where(isnotnull("observed_at"))

    def take(self, new_df: DataFrame) -> None:
        self.late_rows.commit(new_df.where(is_late(self.max_delay)))
        super().take(
            filter_active_observations(filter_attributed_observations(new_df)).where(
                ~is_late(self.max_delay)
            )
        )


@dataclass(kw_only=True)
class AnomalyAlertStream(ObservationStream):
    """Appends one alert per anomalous observation, enriched with its team from ``services``."""

    name = "anomaly_alerts"
    schema = """
        observation_id bigint, service_id bigint, team_name string, observed_at timestamp_ntz,
        error_rate double, avg_latency_ms double, reasons array<string>
    """

    services: DataFrame

    def usable(self, raw_df: DataFrame) -> DataFrame:
        return find_anomalies(self.counters(raw_df), self.limits)

    def take(self, new_df: DataFrame) -> None:
        self.table.commit(new_df.join(self.services, "service_id", "left"))


@dataclass(kw_only=True)
class IncidentSessionStream(ObservationStream):
    """Sessionizes on-time anomalies into incidents, allowing gaps of up to one hour.

    Open incidents are included in the result. An out-of-order anomaly can move an incident's start
    or merge two incidents; the superseded rows are then soft-deleted with the ``absorbed`` flag.
    """

    name = "incident_sessions"
    schema = """
        service_id bigint, started_at timestamp_ntz, last_seen_at timestamp_ntz,
        anomalous_rows bigint, peak_error_rate double, peak_latency_ms double
    """
    bookkeeping = f"absorbed boolean, {SECOND_COLUMN} bigint, last_second bigint"
    key = (*SERVICE_KEY, "started_at")

    max_delay: timedelta = MAX_DELIVERY_DELAY

    def usable(self, raw_df: DataFrame) -> DataFrame:
        on_time_df = self.counters(filter_attributed_observations(raw_df)).where(
            ~is_late(self.max_delay)
        )
        return find_anomalies(on_time_df, self.limits).drop("reasons")

    def result(self) -> DataFrame:
        return self.visible(self.table.read().where("NOT absorbed"))

    def take(self, new_df: DataFrame) -> None:
        """Merge new anomalies into the stored incidents and upsert those that changed.

        An incident's time range only grows, so incidents too far from the new anomalies can be
        filtered out before deduplicating across loads.
        """
        period = period_index("observed_at", INCIDENT_GAP).alias("period")
        segments_df = new_df.groupBy(*SERVICE_KEY, period).agg(
            *hourly_incident_aggregates(lit(True))
        )
        is_within_gap = TimeRangeFilter.covering(
            new_df, epoch_seconds("observed_at")
        ).touch(SECOND_COLUMN, "last_second", margin=int(INCIDENT_GAP.total_seconds()))
        stored_df = self.table.read(is_within_gap).where("NOT absorbed")
        is_new = isnull("absorbed")
        incidents_df = merge_incident_segments(
            segments_df.unionByName(stored_df, allowMissingColumns=True),
            collect_list(when(~is_new, col("started_at"))).alias("stored_starts"),
            bool_or(is_new).alias("touched"),
        )
        self.table.commit(
            incidents_df.where("touched")
            .withColumn(
                "start", explode(array_union("stored_starts", array("started_at")))
            )
            .withColumn("absorbed", col("start") != col("started_at"))
            .withColumn("started_at", col("start"))
            .withColumn(SECOND_COLUMN, epoch_seconds("start"))
            .withColumn("last_second", epoch_seconds("last_seen_at"))
        )


@dataclass(kw_only=True)
class DriftDetectionStream(ObservationStream, PeriodAssessmentJob):
    """Compares each service's daily mean latency with a precomputed baseline."""

    name = "drift_watch"
    schema = """
        service_id bigint, observed_on date, observation_count bigint,
        baseline_latency_ms double, current_latency_ms double, drifted boolean
    """
    key = (*SERVICE_KEY, "observed_on")

    baseline_end: datetime = BASELINE_END
    tolerance: float = DRIFT_TOLERANCE

    @cached_property
    def baseline(self) -> StoredTable:
        """The table of each service's mean latency before ``baseline_end``."""
        return StoredTable(
            self.spark,
            self.path("baseline"),
            "service_id bigint, baseline_latency_ms double",
        )

    def store_baseline(self, observations_df: DataFrame) -> None:
        """Store the baseline unless one exists, since a resumed job must use the same baseline."""
        if not self.baseline.load_count():
            historical_df = with_signals(
                deduplicate_observations(
                    self._measured(observations_df).where(self._in_baseline())
                )
            )
            mean_latency = avg("avg_latency_ms").alias("baseline_latency_ms")
            self.baseline.commit(historical_df.groupBy(*SERVICE_KEY).agg(mean_latency))

    def period(self) -> Column:
        return date_of("observed_at")

    def usable(self, raw_df: DataFrame) -> DataFrame:
        if not self.baseline.load_count():
            raise RuntimeError("call store_baseline before starting the drift watch")
        return self._measured(raw_df).where(~self._in_baseline())

    def finish(self, merged_df: DataFrame) -> DataFrame:
        has_drifted = drifted(
            "baseline_latency_ms", "current_latency_ms", self.tolerance
        )
        return (
            merged_df.withColumnRenamed("avg_latency_ms", "current_latency_ms")
            .join(self.baseline.read(), "service_id", "left")
            .withColumn("drifted", has_drifted)
        )

    def _in_baseline(self) -> Column:
        return col("observed_at") < time_literal(self.baseline_end)

    def _measured(self, observations_df: DataFrame) -> DataFrame:
        return self.counters(filter_attributed_observations(observations_df)).where(
            isnotnull("total_latency_ms")
        )


def stream_file_assessments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assess each metric export once, as it is delivered."""
    return FileAssessmentStream(spark, resolve_output_folder(spark, output)).replay(
        data_dir
    )


def stream_service_assessment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each service's overall state as its observations arrive."""
    return ServiceAssessmentStream(spark, resolve_output_folder(spark, output)).replay(
        data_dir
    )


def stream_hourly_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assess each service hourly and quarantine observations more than two hours late."""
    return HourlyHealthStream(spark, resolve_output_folder(spark, output)).replay(
        data_dir
    )


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert the owning team exactly once about each anomalous observation."""
    services_df = read_table(spark, data_dir, "services")
    return AnomalyAlertStream(
        spark, resolve_output_folder(spark, output), services=services_df
    ).replay(data_dir)


def stream_incident_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize anomalies into incidents that close after an hour without anomalies."""
    return IncidentSessionStream(spark, resolve_output_folder(spark, output)).replay(
        data_dir
    )


def stream_drift_watch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each service's baseline latency, then monitor the stream for daily drift."""
    job = DriftDetectionStream(spark, resolve_output_folder(spark, output))
    job.store_baseline(read_observations(spark, data_dir))
    return job.replay(data_dir)
