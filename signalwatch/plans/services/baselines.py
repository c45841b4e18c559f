"""Per-service baselines learned from historical data, as an alternative to static thresholds."""

from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hour,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from signalwatch.functions.signals import all_not_null
from signalwatch.functions.times import time_literal
from signalwatch.functions.totals import correlation, stddev_or_null
from signalwatch.operators.clipping import sigma_clip
from signalwatch.plans.services.signals import (
    BASELINE_END,
    SERVICE_KEY,
    filter_attributed_observations,
    filter_active_observations,
    deduplicate_observations,
    read_observations,
    with_signals,
)
from signalwatch.sources.reports import write_parquet
from signalwatch.tuning import materialize_lookup_table
from signalwatch.workspace import resolve_output_folder

# Prior weights for shrinkage: at this many observations, an hour's median or tail percentile is
# weighted equally with the service-wide value.
_MEDIAN_PRIOR_ROWS = 2
_TAIL_PRIOR_ROWS = 40

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
JOINT_SCORE_LIMIT = 16.27
_JOINT_SIGNALS = {"x": "requests", "y": "error_rate", "z": "avg_latency_ms"}
_MIN_JOINT_ROWS = 30
_MIN_DETERMINANT = 1e-6


def clip_latencies(observations: DataFrame, num_sigmas: float = 3.0) -> DataFrame:
    """Compute each service's latency baseline by sigma clipping until no outliers remain."""
    valid_observations = filter_active_observations(observations).where(
        all_not_null("service_id", "total_latency_ms")
    )
    latencies = with_signals(deduplicate_observations(valid_observations))
    return sigma_clip(latencies, "service_id", "avg_latency_ms", num_sigmas).select(
        "service_id",
        col("value_count").alias("observation_count"),
        "kept_count",
        col("iterations").alias("rounds"),
        col("mean").alias("baseline_mean"),
        col("std").alias("baseline_std"),
        (col("mean") + col("std") * num_sigmas).alias("upper_limit"),
    )


def learn_hourly_limits(
    observations: DataFrame, train_until: datetime = BASELINE_END
) -> DataFrame:
    """Estimate the expected latency (median) and upper limit (p95) per service and hour of day.

    Each hourly percentile is shrunk toward the service-wide one, weighted by the hour's observation
    count, so sparse hours are not overfitted and empty hours fall back to the service-wide values.
    """
    valid_observations = filter_active_observations(
        filter_attributed_observations(observations)
    ).where(
        (col("total_latency_ms") >= 0)
        & (col("observed_at") < time_literal(train_until))
    )
    training_data = with_signals(
        deduplicate_observations(valid_observations)
    ).withColumn("hour", hour("observed_at"))
    percentiles = percentile_approx("avg_latency_ms", [0.5, 0.95], 1000)
    stats = struct(
        "rows",
        col("percentiles")[0].alias("median"),
        col("percentiles")[1].alias("tail"),
    )
    hourly_entries = collect_list(when(isnotnull("hour"), struct("hour", stats)))
    service_stats = (
        training_data.groupingSets(
            [[*SERVICE_KEY, "hour"], SERVICE_KEY], *SERVICE_KEY, "hour"
        )
        .agg(count("*").alias("rows"), percentiles.alias("percentiles"))
        .groupBy(*SERVICE_KEY)
        .agg(
            F.max(when(isnull("hour"), stats)).alias("overall"),
            map_from_entries(hourly_entries).alias("hours"),
        )
    )

    hourly_stats = try_element_at("hours", "hour_of_day")
    overall_stats = col("overall")
    row_count = zeroifnull(hourly_stats["rows"])

    def shrink_to_prior(
        hourly_value: Column, prior_value: Column, prior_rows: int
    ) -> Column:
        return (zeroifnull(hourly_value) * row_count + prior_value * prior_rows) / (
            row_count + prior_rows
        )

    expected_latency = shrink_to_prior(
        hourly_stats["median"], overall_stats["median"], _MEDIAN_PRIOR_ROWS
    )
    upper_limit = shrink_to_prior(
        hourly_stats["tail"], overall_stats["tail"], _TAIL_PRIOR_ROWS
    )
    return service_stats.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(23)))
    ).select(
        "service_id",
        col("hour_of_day").cast("long"),
        row_count.alias("training_rows"),
        expected_latency.alias("expected_latency_ms"),
        greatest(upper_limit, expected_latency).alias("upper_limit_ms"),
    )


def score_joint_anomalies(
    observations: DataFrame,
    train_until: datetime = BASELINE_END,
    threshold: float = JOINT_SCORE_LIMIT,
) -> DataFrame:
    """Score post-training observations by squared Mahalanobis distance from the service baseline.

    Traffic, error rate and latency are scored jointly, so an unusual combination is flagged even if
    each value is normal. The score is null for a service with too few training rows or a singular
    or near-singular covariance matrix.
    """
    complete_observations = filter_active_observations(
        filter_attributed_observations(observations)
    ).where(all_not_null("errors", "total_latency_ms"))
    is_training = col("observed_at") < time_literal(train_until)
    models = _fit_joint_models(
        with_signals(deduplicate_observations(complete_observations.where(is_training)))
    )
    return (
        with_signals(
            deduplicate_observations(complete_observations.where(~is_training))
        )
        .join(materialize_lookup_table(models), "service_id", "left")
        .select(
            "observation_id",
            "service_id",
            _squared_mahalanobis_distance().alias("anomaly_score"),
        )
        .withColumn("is_anomaly", col("anomaly_score") > threshold)
    )


def _fit_joint_models(training_data: DataFrame) -> DataFrame:
    """Compute the means, standard deviations and correlations of each service's signals.

    Only services with enough rows and an invertible correlation matrix are returned.
    """
    signals = _JOINT_SIGNALS.items()
    xy, xz, yz = col("xy"), col("xz"), col("yz")
    return (
        training_data.groupBy(*SERVICE_KEY)
        .agg(
            count("*").alias("training_rows"),
            *(avg(signal).alias(f"mean_{axis}") for axis, signal in signals),
            *(stddev_or_null(signal).alias(f"std_{axis}") for axis, signal in signals),
            *(
                correlation(a, b).alias(i + j)
                for (i, a), (j, b) in combinations(signals, 2)
            ),
        )
        .where(col("training_rows") >= _MIN_JOINT_ROWS)
        .withColumn("determinant", 1 + 2 * xy * xz * yz - xy**2 - xz**2 - yz**2)
        .where(col("determinant") > _MIN_DETERMINANT)
    )


def _squared_mahalanobis_distance() -> Column:
    """Compute the squared Mahalanobis distance from sequential regression residuals.

    Each standardised signal is regressed on the preceding ones and contributes its squared residual
    divided by the residual variance.
    """
    x, y, z = (
        (col(signal) - col(f"mean_{axis}")) / col(f"std_{axis}")
        for axis, signal in _JOINT_SIGNALS.items()
    )
    xy, xz, yz = col("xy"), col("xz"), col("yz")
    y_residual, y_variance = y - xy * x, 1 - xy * xy
    z_residual = z - xz * x - (yz - xy * xz) / y_variance * y_residual
    z_variance = col("determinant") / y_variance
    return x**2 + y_residual**2 / y_variance + z_residual**2 / z_variance


def clipped_latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-service latency limit that is robust to outliers from past incidents."""
    return clip_latencies(read_observations(spark, data_dir))


def learned_latency_limits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the expected latency and its upper limit for every service and hour of the day."""
    limits = learn_hourly_limits(read_observations(spark, data_dir))
    return write_parquet(
        limits, resolve_output_folder(spark, output), "learned_latency_limits"
    )


def joint_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent observations for multivariate anomalies in traffic, error rate and latency."""
    return score_joint_anomalies(read_observations(spark, data_dir))
