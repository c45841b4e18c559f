"""Breaches of per-service limits and threshold sweeps over candidate limits."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    grouping,
    lit,
    nanvl,
    struct,
    when,
)

from signalwatch.operators.time_joins import as_of_join
from signalwatch.plans.services.signals import (
    DEFAULT_LIMITS,
    ServiceLimits,
    filter_attributed_observations,
    filter_active_observations,
    deduplicate_observations,
    read_observations,
    with_signals,
)
from signalwatch.sources.tables import read_table


def find_limit_breaches(
    observations: DataFrame,
    limit_history: DataFrame,
    defaults: ServiceLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return deduplicated observations that exceed their service's limits as of ``observed_at``.

    A null or NaN limit in the effective record falls back to the default, not to an older record.
    """
    effective_limits = {
        name: coalesce(nanvl(name, lit(default)), lit(default))
        for name, default in asdict(defaults).items()
    }
    signals = with_signals(
        filter_active_observations(filter_attributed_observations(observations))
    )
    breaches = (
        as_of_join(
            signals,
            limit_history,
            "service_id",
            "observed_at",
            "valid_from",
            "limit_id",
        )
        .withColumns(effective_limits)
        .where("error_rate > max_error_rate OR avg_latency_ms > max_avg_latency_ms")
    )
    return deduplicate_observations(breaches).select(
        "observation_id",
        "service_id",
        "limit_id",
        "error_rate",
        "avg_latency_ms",
        *effective_limits
    )


def sweep_limits(
    observations: DataFrame,
    error_limits_pct: Sequence[int] = range(1, 21),
    latency_limits_ms: Sequence[int] = range(25, 80, 5),
) -> DataFrame:
    """Count the observations and services each pair of limits would flag, in a single pass."""
    error_limit = col("error_limit_pct")
    latency_limit = col("latency_limit_ms")
    flagged_cells = F.filter(
        "cells", lambda c: (c.error >= error_limit) | (c.latency >= latency_limit)
    )

    def sum_flagged(field: str) -> Column:
        return aggregate(
            flagged_cells[field], lit(0).cast("long"), lambda acc, x: acc + x
        )

    return (
        _count_by_exceeded_limits(observations, error_limits_pct, latency_limits_ms)
        .agg(collect_list(struct("*")).alias("cells"), F.sum("rows").alias("all_rows"))
        .withColumn("error_limit_pct", explode(lit(list(error_limits_pct))))
        .withColumn("latency_limit_ms", explode(lit(list(latency_limits_ms))))
        .select(
            error_limit.cast("long"),
            latency_limit.cast("long"),
            sum_flagged("rows").alias("anomalous_rows"),
            (sum_flagged("rows") / col("all_rows")).alias("anomalous_share"),
            sum_flagged("services").alias("service_count"),
        )
    )


def _count_by_exceeded_limits(
    observations: DataFrame,
    error_limits_pct: Sequence[int],
    latency_limits_ms: Sequence[int],
) -> DataFrame:
    """Count ``rows`` and ``services`` by the highest ``error`` and ``latency`` limit they exceed.

    The result size is bounded by the number of candidate limits, regardless of input size.
    """
    error_bucket = _highest_exceeded_limit("error_rate", error_limits_pct, per=100)
    latency_bucket = _highest_exceeded_limit("avg_latency_ms", latency_limits_ms)
    is_service_group = grouping("service_id") == 0
    return (
        with_signals(filter_active_observations(observations))
        .groupBy(
            "service_id", error_bucket.alias("error"), latency_bucket.alias("latency")
        )
        .agg(count("*").alias("rows"))
        .withColumn("cell", struct("error", "latency"))
        .groupingSets([["cell"], ["service_id"]], "cell", "service_id")
        .agg(
            F.max("error").alias("error"),
            F.max("latency").alias("latency"),
            when(is_service_group, 0).otherwise(F.sum("rows")).alias("rows"),
        )
        .groupBy("error", "latency")
        .agg(F.sum("rows").alias("rows"), count("service_id").alias("services"))
    )


def _highest_exceeded_limit(signal: str, limits: Sequence[int], per: int = 1) -> Column:
    """Return the highest limit for which the signal exceeds ``limit / per``, or null if none."""
    value = col(signal)
    return coalesce(
        *(when(value > limit / per, limit) for limit in sorted(limits, reverse=True))
    )


def service_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies using the per-service limits in effect at observation time."""
    return find_limit_breaches(
        read_observations(spark, data_dir),
        read_table(spark, data_dir, "service_limits"),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies for error-rate limits of 1 to 20% and latency limits of 25 to 75 ms."""
    return sweep_limits(read_observations(spark, data_dir))
