"""Fleet-wide reports: data quality, latency percentiles and top failing instances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    sequence,
)

from signalwatch.functions.signals import all_not_null
from signalwatch.functions.times import date_of, seconds_between
from signalwatch.plans.services.signals import (
    SERVICE_KEY,
    filter_attributed_observations,
    filter_active_observations,
    is_late,
    read_observations,
    with_signals,
)
from signalwatch.sources.reports import write_parquet
from signalwatch.workspace import resolve_output_folder

# A KLL sketch of this size uses at most about 25 KB and has a rank error of about 0.3%.
_SKETCH_SIZE = 1000

_COUNTER_COLUMNS = ("requests", "errors", "total_latency_ms")


def report_feed_quality(observations: DataFrame) -> DataFrame:
    """Count delivered, distinct, incomplete, invalid, idle and late rows per service."""
    has_invalid_counters = (least(*_COUNTER_COLUMNS) < 0) | (
        col("errors") > col("requests")
    )
    return (
        observations.groupBy(
            "observation_id",
            "service_id",
            "observed_at",
            "received_at",
            *_COUNTER_COLUMNS
        )
        .agg(count("*").alias("deliveries"))
        .groupBy(*SERVICE_KEY)
        .agg(
            F.sum("deliveries").alias("delivered_rows"),
            count("*").alias("observation_count"),
            count_if(~all_not_null("observed_at", *_COUNTER_COLUMNS)).alias(
                "incomplete_count"
            ),
            count_if(has_invalid_counters).alias("impossible_count"),
            count_if(col("requests") == 0).alias("idle_count"),
            count_if(is_late()).alias("late_count"),
            F.max(seconds_between("observed_at", "received_at")).alias(
                "max_delay_seconds"
            ),
        )
    )


def sketch_daily_latency(observations: DataFrame) -> DataFrame:
    """Build a bounded-size KLL latency sketch and an exact row count per service and day."""
    return (
        with_signals(
            filter_active_observations(
                filter_attributed_observations(observations)
            ).where(isnotnull("total_latency_ms"))
        )
        .groupBy(*SERVICE_KEY, date_of("observed_at").alias("observed_on"))
        .agg(
            count("*").alias("observation_count"),
            kll_sketch_agg_double("avg_latency_ms", _SKETCH_SIZE).alias("sketch"),
        )
    )


def compute_rolling_latency_percentiles(
    sketches: DataFrame, days: int = 7
) -> DataFrame:
    """Estimate p50 and p95 latency over a trailing window of ``days`` for each daily sketch."""
    return (
        sketches.withColumn("days_ago", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(*SERVICE_KEY, date_add("observed_on", "days_ago").alias("observed_on"))
        .agg(
            F.min("days_ago").alias("days_ago"),
            F.sum("observation_count").alias("observation_count"),
            kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .where(col("days_ago") == 0)
        .select(
            "service_id",
            "observed_on",
            "observation_count",
            kll_sketch_get_quantile_double("sketch", lit(0.5)).alias("p50_latency_ms"),
            kll_sketch_get_quantile_double("sketch", lit(0.95)).alias("p95_latency_ms"),
        )
    )


def find_failing_instances(
    observations: DataFrame, min_per_mille: int = 5
) -> DataFrame:
    """Return instances that account for at least ``min_per_mille`` thousandths of all errors.

    Partial aggregation sums errors per instance before the shuffle, so the exact result is as
    cheap to compute as an approximation.
    """
    error_rows = observations.where(isnotnull("instance_name") & (col("errors") > 0))
    error_sum = F.sum(col("errors").cast("decimal(20,0)"))
    instance_errors = error_rows.groupBy("instance_name").agg(error_sum.alias("errors"))
    return (
        instance_errors.withColumn(
            "total", instance_errors.agg(F.sum("errors")).scalar()
        )
        .where(col("errors") * 1000 >= col("total") * min_per_mille)
        .select(
            "instance_name",
            col("errors").try_cast("long").alias("estimated_errors"),
            col("total").try_cast("long").alias("total_errors"),
        )
    )


def metric_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for each service's feed."""
    return report_feed_quality(read_observations(spark, data_dir))


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily latency sketches and compute seven-day percentiles from the stored sketches."""
    sketches = sketch_daily_latency(read_observations(spark, data_dir))
    return compute_rolling_latency_percentiles(
        write_parquet(
            sketches, resolve_output_folder(spark, output), "daily_latency_sketches"
        )
    )


def approx_failing_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instances that account for at least 0.5% of all errors."""
    return find_failing_instances(read_observations(spark, data_dir))
