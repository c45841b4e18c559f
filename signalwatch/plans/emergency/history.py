"""Historical analysis of scored visits: alert episodes, time in state and rule statistics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from signalwatch.functions.signals import all_not_null, floor_bin
from signalwatch.functions.times import whole_seconds_between
from signalwatch.operators.positions import NextValue, RowIndex
from signalwatch.operators.runs import find_runs
from signalwatch.operators.series import Series
from signalwatch.plans.emergency.scoring import (
    DEFAULT_POLICY,
    HOSPITAL_KEY,
    LWBS,
    ROLLING_NURSE_RATIO,
    ROLLING_WAIT,
    RULE_FLAGS,
    SATISFACTION,
    VISIT_ORDER,
    WAIT,
    VisitPolicy,
    monitor_visits,
    read_visits,
    score_visits,
)
from signalwatch.workspace import checkpoint


def find_alert_episodes(monitored: Series) -> DataFrame:
    """Find runs of consecutive visits that breach at least one rule.

    Episodes are numbered from 1 within each series. The last one may still be open.
    """
    peak_columns = {
        "max_anomaly_count": "anomaly_count",
        "peak_rolling_wait": ROLLING_WAIT,
    }
    return (
        find_runs(monitored, col("anomaly_count") > 0, "visit_datetime", peak_columns)
        .transform(checkpoint)
        .with_functions(episodes_before=RowIndex())
        .select(
            *monitored.keys,
            (col("episodes_before") + 1).alias("episode_no"),
            col("visit_datetime").alias("started_at"),
            "ended_at",
            "row_count",
            *peak_columns,
        )
    )


def compute_time_in_state(monitored: Series) -> DataFrame:
    """Compute the visit count, duration in seconds and entry count per series and state.

    A state lasts from one visit to the next. Each run of a state has exactly one first and one
    last row, so counting run ends gives the entry count and only requires the next row.
    """
    duration_seconds = zeroifnull(whole_seconds_between("visit_datetime", "next_time"))
    is_run_end = ~col("system_state_row").eqNullSafe(col("next_state"))
    return (
        monitored.with_functions(
            next_time=NextValue("visit_datetime"),
            next_state=NextValue("system_state_row"),
        )
        .rows()
        .groupBy(*monitored.keys, col("system_state_row").alias("system_state"))
        .agg(
            count("*").alias("row_count"),
            F.sum(duration_seconds).alias("seconds_in_state"),
            count_if(is_run_end).alias("entry_count"),
        )
    )


def count_rule_combinations(scored: Series) -> DataFrame:
    """Count rows and distinct hospitals for each combination of rule flags (at most 16)."""
    return (
        scored.rows()
        .where("has_all_means")
        .groupBy(*RULE_FLAGS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("hospital_id").alias("hospital_count"),
        )
        .agg(
            collect_list(struct("*")).alias("combinations"),
            F.sum("row_count").alias("all_rows"),
        )
        .select(inline("combinations"), "all_rows")
        .select(
            *RULE_FLAGS,
            "row_count",
            (col("row_count") / col("all_rows")).alias("row_share"),
            "hospital_count",
        )
    )


def aggregate_crowding_response(scored: Series, bin_minutes: int = 10) -> DataFrame:
    """Aggregate visit-level walkouts and satisfaction by rolling wait bin and staffing flag."""
    return (
        scored.rows()
        .where(all_not_null("visit_datetime", ROLLING_WAIT, ROLLING_NURSE_RATIO))
        .groupBy(
            floor_bin(ROLLING_WAIT, bin_minutes).alias("rolling_wait_bin"),
            "staffing_anomaly",
        )
        .agg(
            count("*").alias("row_count"),
            avg(LWBS).alias("lwbs_rate"),
            avg(SATISFACTION).alias("avg_patient_satisfaction"),
        )
    )


def sweep_window_sizes(
    visits: DataFrame,
    sizes: Sequence[int] = (10, 50, 250, 1000, 10_000),
    policy: VisitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the wait rule's alert rows and alert starts per window size, using a single sort.

    An alert starts when the rolling mean exceeds the threshold and the previous row's did not.
    """
    series = Series.arrange(visits, VISIT_ORDER, lookback=max(sizes))
    means = {}
    for size in sizes:
        window = replace(policy.window, size=size)
        means[f"wait_{size}"] = window.mean(series, WAIT)
        means[f"previous_wait_{size}"] = replace(window, include_current=False).mean(
            series, WAIT
        )

    def summarize(size: int) -> Column:
        rolling_wait = col(f"wait_{size}")
        is_alert = rolling_wait > policy.max_wait
        was_alert = coalesce(col(f"previous_wait_{size}") > policy.max_wait, lit(False))
        return struct(
            lit(size).cast("long").alias("window_size"),
            count(rolling_wait).alias("scored_rows"),
            count_if(is_alert).alias("alert_rows"),
            count_if(is_alert & ~was_alert).alias("alert_starts"),
            avg(rolling_wait).alias("avg_rolling_wait_time"),
            F.max(rolling_wait).alias("peak_rolling_wait"),
        )

    summary = (
        series.with_trailing(means)
        .rows()
        .agg(array(*map(summarize, sizes)).alias("sizes"))
    )
    return summary.select(inline("sizes"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert episodes in the global visit series, with their length and peak values."""
    return find_alert_episodes(monitor_visits(read_visits(spark, data_dir)))


def hospital_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-hospital alert episodes, which the global series can mask."""
    return find_alert_episodes(
        monitor_visits(read_visits(spark, data_dir), HOSPITAL_KEY)
    )


def hospital_time_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long and how often each hospital was STABLE, WARNING and CRITICAL."""
    return compute_time_in_state(
        monitor_visits(read_visits(spark, data_dir), HOSPITAL_KEY)
    )


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule co-occurrence counts, scoring each hospital independently."""
    return count_rule_combinations(
        score_visits(read_visits(spark, data_dir), HOSPITAL_KEY)
    )


def crowding_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return walkout rate and satisfaction by hospital crowding and understaffing."""
    return aggregate_crowding_response(
        score_visits(read_visits(spark, data_dir), HOSPITAL_KEY)
    )


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the wait rule with windows of 10 to 10,000 visits to help tune the window size."""
    return sweep_window_sizes(read_visits(spark, data_dir))
