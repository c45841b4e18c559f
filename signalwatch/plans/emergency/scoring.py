"""Compute rolling metrics, anomaly flags and the system state for each visit.

No data cleaning happens here. Visits with unparseable dates are kept and sort first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, try_divide

from signalwatch.functions.rules import Rule, count_breaches, breach_reasons
from signalwatch.functions.signals import all_not_null, category_flag, threshold_flag
from signalwatch.functions.states import severity_state
from signalwatch.functions.times import STANDARD_TIME_FORMAT, parse_time
from signalwatch.operators.positions import RowIndex
from signalwatch.operators.rolling import DEFAULT_WINDOW, RollingWindow
from signalwatch.operators.series import Series
from signalwatch.sources.tables import read_table
from signalwatch.tuning import computed_once

HOSPITAL_KEY = ("hospital_id",)
VISIT_ORDER = ("visit_datetime", "visit_id")

WAIT = "total_wait_time_min"
SATISFACTION = "patient_satisfaction"
NURSE_RATIO = "nurse_to_patient_ratio"
LWBS = "left_without_being_seen_flag"
HIGH_WAIT = "high_wait_flag"
LWBS_OUTCOME = "Left Without Being Seen"

ROLLING_WAIT = "rolling_avg_wait_time"
ROLLING_SATISFACTION = "rolling_avg_satisfaction"
ROLLING_LWBS = "rolling_left_without_being_seen_rate"
ROLLING_NURSE_RATIO = "rolling_avg_nurse_patient_ratio"
ROLLING_MEANS = {
    ROLLING_WAIT: WAIT,
    ROLLING_SATISFACTION: SATISFACTION,
    ROLLING_LWBS: LWBS,
    ROLLING_NURSE_RATIO: NURSE_RATIO,
}
SCORING_INPUTS = ("visit_id", "hospital_id", "visit_datetime", *ROLLING_MEANS.values())
RULE_FLAGS = (
    "wait_time_anomaly",
    "satisfaction_anomaly",
    "lwbs_anomaly",
    "staffing_anomaly",
)


@dataclass(frozen=True)
class VisitPolicy:
    """Rolling window and thresholds used to score visits. Wait times are in minutes."""

    window: RollingWindow = DEFAULT_WINDOW
    max_wait: float = 120.0
    min_satisfaction: float = 2.5
    max_lwbs_rate: float = 0.08
    min_nurse_ratio: float = 3.0
    satisfaction_warning: float = 2.8
    high_single_wait: float = 180

    def rules(self) -> tuple[Rule, Rule, Rule, Rule]:
        """Return the four threshold rules on the rolling means, in ``RULE_FLAGS`` order."""
        return (
            Rule("wait_time", ROLLING_WAIT, "above", self.max_wait),
            Rule("satisfaction", ROLLING_SATISFACTION, "below", self.min_satisfaction),
            Rule("lwbs", ROLLING_LWBS, "above", self.max_lwbs_rate),
            Rule("staffing", ROLLING_NURSE_RATIO, "below", self.min_nurse_ratio),
        )


DEFAULT_POLICY = VisitPolicy()


def prepare_visits(
    raw_df: DataFrame,
    policy: VisitPolicy = DEFAULT_POLICY,
    date_formats: Sequence[str] = (STANDARD_TIME_FORMAT,),
) -> DataFrame:
    """Add ``visit_datetime`` and the left-without-being-seen (LWBS) and high-wait flags.

    Each date is parsed with the first matching format.
    """
    timestamps = (
        parse_time("visit_date", fmt, ignore_case=True) for fmt in date_formats
    )
    return raw_df.withColumns(
        {
            "visit_datetime": coalesce(*timestamps),
            LWBS: category_flag("patient_outcome", LWBS_OUTCOME),
            HIGH_WAIT: threshold_flag(WAIT, policy.high_single_wait),
        }
    )


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and prepare all visits, including duplicates."""
    return prepare_visits(read_table(spark, data_dir, "ed_visits"))


def deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Deduplicate visits by ``visit_id``."""
    return visits.dropDuplicates(["visit_id"])


def filter_dated_visits(visits: DataFrame) -> DataFrame:
    """Keep visits with a non-null timestamp, without re-parsing dates for the filter."""
    return computed_once(visits, "visit_datetime", col("visit_datetime")).where(
        isnotnull("visit_datetime")
    )


def filter_attributed_visits(visits: DataFrame) -> DataFrame:
    """Keep visits with a non-null hospital ID and timestamp."""
    return filter_dated_visits(visits.where(isnotnull("hospital_id")))


def with_anomaly_flags(
    means_df: DataFrame, policy: VisitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the four rule flags, ``anomaly_count`` and ``system_state_row`` to unrounded means."""
    flags = {
        flag: rule.breached()
        for flag, rule in zip(RULE_FLAGS, policy.rules(), strict=True)
    }
    return (
        means_df.withColumns(flags)
        .withColumn("anomaly_count", count_breaches(RULE_FLAGS))
        .withColumn("system_state_row", severity_state("anomaly_count"))
    )


def score_series(
    series: Series, policy: VisitPolicy = DEFAULT_POLICY, **extra_cols: Column
) -> Series:
    """Score an ordered series of visits, adding ``extra_cols`` as trailing window columns.

    ``has_all_means`` depends only on the counts, so Spark can prune the sums of unused means.
    """
    counts, totals, means = {}, {}, {}
    for name, measure in ROLLING_MEANS.items():
        counts[f"_{name}_count"] = policy.window.count(series, measure)
        totals[f"_{name}_total"] = policy.window.total(series, measure)
        means[name] = try_divide(f"_{name}_total", f"_{name}_count")

    def add_scores(df: DataFrame) -> DataFrame:
        df = df.withColumns(means | {"has_all_means": all_not_null(*counts)})
        return with_anomaly_flags(df.drop(*counts, *totals), policy)

    return series.with_trailing(counts | totals | extra_cols).transform(add_scores)


def score_visits(
    visits: DataFrame,
    keys: Sequence[str] = (),
    policy: VisitPolicy = DEFAULT_POLICY,
    *,
    order: Sequence[str] = VISIT_ORDER,
    distinct: bool = False,
) -> Series:
    """Compute each visit's rolling means, rule flags, anomaly count and state, per key or globally.

    Until all four means are available, the anomaly count is null and the state is STABLE.
    """
    series = Series.arrange(
        visits, order, keys, lookback=policy.window.lookback, distinct=distinct
    )
    return score_series(series, policy)


def is_monitored() -> Column:
    """Return whether a scored visit has a timestamp and all four rolling means."""
    return isnotnull("visit_datetime") & col("has_all_means")


def monitor_visits(
    visits: DataFrame, keys: Sequence[str] = (), policy: VisitPolicy = DEFAULT_POLICY
) -> Series:
    """Score visits and keep the monitored ones. Excluded visits still count in later windows."""
    return score_visits(visits, keys, policy).where(is_monitored())


def ordered_visit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all visits indexed in time order, with their LWBS and high-wait flags."""
    visits = read_visits(spark, data_dir)
    series = Series.arrange(visits, VISIT_ORDER).with_functions(row_index=RowIndex())
    flags = (col(flag).cast("long") for flag in (LWBS, HIGH_WAIT))
    return series.select("row_index", "visit_id", "visit_datetime", *flags)


def rolling_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four unrounded rolling means and the rolling wait stddev over all visits."""
    visits = read_visits(spark, data_dir)
    series = Series.arrange(visits, VISIT_ORDER, lookback=DEFAULT_WINDOW.lookback)
    return (
        score_series(DEFAULT_WINDOW.with_std(series, WAIT, "rolling_std_wait_time"))
        .with_functions(row_index=RowIndex())
        .select("row_index", "visit_id", *ROLLING_MEANS, "rolling_std_wait_time")
    )


def scored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule flags, anomaly count and state of every visit, including warm-up rows."""
    scored = score_visits(read_visits(spark, data_dir)).with_functions(
        row_index=RowIndex()
    )
    return scored.select(
        "row_index", "visit_id", *RULE_FLAGS, "anomaly_count", "system_state_row"
    )


def anomalous_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with a positive anomaly count, with their row index and breached rules."""
    reasons = breach_reasons(DEFAULT_POLICY.rules()).alias("reasons")
    return (
        score_visits(read_visits(spark, data_dir))
        .with_functions(row_index=RowIndex())
        .where(col("anomaly_count") > 0)
        .select("row_index", "visit_id", "visit_datetime", "anomaly_count", reasons)
    )
