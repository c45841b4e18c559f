"""Health assessments that classify a system, service or team as STABLE or DEGRADED.

All averages are unweighted means of per-observation ratios, so low-traffic and high-traffic minutes
count equally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    row_number,
)

from signalwatch.functions import ColumnOrName
from signalwatch.functions.times import date_of
from signalwatch.functions.totals import merged_mean, partial_mean_aggregates
from signalwatch.plans.services.signals import (
    DEFAULT_LIMITS,
    ServiceLimits,
    filter_attributed_observations,
    filter_active_observations,
    deduplicate_observations,
    read_observations,
    with_signals,
)
from signalwatch.sources.csv_files import METRIC_COLUMNS, parse_records, read_file_table
from signalwatch.sources.reports import write_summary_csv
from signalwatch.sources.tables import read_table
from signalwatch.workspace import resolve_output_folder


def health_mean_aggregates() -> list[Column]:
    """Return aggregates for the observation count and the two means that determine the state."""
    return [
        count("*").alias("observation_count"),
        avg("error_rate").alias("avg_error_rate"),
        avg("avg_latency_ms").alias("avg_latency_ms"),
    ]


def all_mean_aggregates() -> list[Column]:
    """Return ``health_mean_aggregates`` plus mean requests, errors and requests per error."""
    observation_count, *health_means = health_mean_aggregates()
    return [
        observation_count,
        avg("requests").alias("avg_requests"),
        avg("errors").alias("avg_errors"),
        *health_means,
        avg("requests_per_error").alias("avg_requests_per_error"),
    ]


def assess_health(
    observations: DataFrame,
    *keys: ColumnOrName,
    figures: Sequence[Column] | None = None,
    limits: ServiceLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute summary metrics and ``system_state`` per key, or overall if no keys are given.

    ``figures`` lists the aggregate expressions to compute and defaults to ``all_mean_aggregates``.
    """
    state = limits.state_of_means().alias("system_state")
    return (
        with_signals(observations)
        .groupBy(*keys)
        .agg(*(figures or all_mean_aggregates()), state)
    )


def compute_health_totals(
    observations: DataFrame, *keys: ColumnOrName, more: Sequence[Column] = ()
) -> DataFrame:
    """Compute partial sums and counts per key, for rollup with ``merged_health_aggregates``."""
    return (
        with_signals(observations)
        .groupBy(*keys)
        .agg(
            count("*").alias("observation_count"),
            *partial_mean_aggregates("error_rate"),
            *partial_mean_aggregates("avg_latency_ms"),
            *more,
        )
    )


def merged_health_aggregates(limits: ServiceLimits = DEFAULT_LIMITS) -> list[Column]:
    """Return aggregates that merge the output of ``compute_health_totals``.

    They produce the same columns as ``health_mean_aggregates``, plus ``system_state``.
    """
    state = limits.state_of_means(merged_mean, lambda signal: F.sum(f"{signal}_count"))
    return [
        F.sum("observation_count").alias("observation_count"),
        merged_mean("error_rate").alias("avg_error_rate"),
        merged_mean("avg_latency_ms").alias("avg_latency_ms"),
        state.alias("system_state"),
    ]


def write_assessment(
    records: DataFrame,
    output_dir: str,
    extended: bool = False,
    limits: ServiceLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Assess parsed CSV records as one system, write the one-row CSV and log the record counts.

    ``extended`` adds the mean number of requests per error, which never affects the state.
    """
    count_conditions = {
        "loaded_records": isnull("reject_reason"),
        "skipped_records": isnotnull("reject_reason"),
        "anomalous_records": limits.exceeded(),
    }
    aggregates = [
        *all_mean_aggregates(),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    ]
    summary = assess_health(records, figures=aggregates, limits=limits).drop(
        "observation_count"
    )
    if not extended:
        summary = summary.drop("avg_requests_per_error")
    report_name = "system_assessment_extended" if extended else "system_assessment"
    return write_summary_csv(
        summary, output_dir, report_name, logged=list(count_conditions)
    )


def roll_up_teams(
    observations: DataFrame, services: DataFrame, limits: ServiceLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Aggregate health per team and day, per team, per day and overall, labelled by ``grain``.

    Observations without a known team are grouped under a null team. Subtotals and the grand total
    average the underlying observations, not the finer-grained means.
    """
    dated_observations = filter_active_observations(observations).where(
        isnotnull("observed_at")
    )
    grain = get(lit(["team_day", "team", "day", "all"]), grouping_id().cast("int"))
    return (
        compute_health_totals(
            dated_observations,
            "service_id",
            date_of("observed_at").alias("observed_on"),
        )
        .join(services, "service_id", "left")
        .cube("team_name", "observed_on")
        .agg(grain.alias("grain"), *merged_health_aggregates(limits))
        .select(
            "grain",
            "team_name",
            "observed_on",
            "observation_count",
            "avg_error_rate",
            "avg_latency_ms",
            "system_state",
        )
    )


def rank_worst_services(
    observations: DataFrame,
    services: DataFrame,
    top_n: int = 5,
    limits: ServiceLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each day's ``top_n`` services by share, then count, of anomalous observations."""
    rank_window = Window.partitionBy("observed_on").orderBy(
        desc("anomalous_share"), desc("anomalous_rows"), "service_id"
    )
    anomaly_count = count_if(limits.exceeded())
    return (
        with_signals(
            deduplicate_observations(
                filter_active_observations(filter_attributed_observations(observations))
            )
        )
        .groupBy("service_id", date_of("observed_at").alias("observed_on"))
        .agg(
            anomaly_count.alias("anomalous_rows"),
            (anomaly_count / count("*")).alias("anomalous_share"),
        )
        .where(col("anomalous_rows") > 0)
        .withColumn("day_rank", row_number().over(rank_window))
        .where(col("day_rank") <= top_n)
        .join(services, "service_id", "left")
        .select(
            "observed_on",
            col("day_rank").cast("long"),
            "service_id",
            "service_name",
            "team_name",
            "anomalous_rows",
            "anomalous_share",
        )
    )


def system_assessment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assess all metric exports as one system and write the result as CSV."""
    records = parse_records(
        read_file_table(spark, data_dir, "metric_files"), METRIC_COLUMNS
    )
    return write_assessment(records, resolve_output_folder(spark, output))


def system_assessment_extended(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the system assessment, including the mean number of requests per error."""
    records = parse_records(
        read_file_table(spark, data_dir, "metric_files"), METRIC_COLUMNS
    )
    return write_assessment(
        records, resolve_output_folder(spark, output), extended=True
    )


def service_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extended assessment of each service over all of its observations."""
    return assess_health(read_observations(spark, data_dir), "service_id")


def team_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up service health by owning team and day, with subtotals and a grand total."""
    return roll_up_teams(
        read_observations(spark, data_dir), read_table(spark, data_dir, "services")
    )


def worst_services_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most anomalous services per day, with their owning teams."""
    return rank_worst_services(
        read_observations(spark, data_dir), read_table(spark, data_dir, "services")
    )
