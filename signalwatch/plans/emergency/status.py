"""Build KPI cards and a per-hospital status board from the latest scored visits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from signalwatch.functions.states import (
    ceiling_colour,
    floor_colour,
    format_card_value,
    severity_colour,
    state_colour,
)
from signalwatch.operators.rolling import get_latest_rows
from signalwatch.operators.series import Series
from signalwatch.plans.emergency.dashboard import MONITORING_COLUMNS, with_rounded_means
from signalwatch.plans.emergency.scoring import (
    DEFAULT_POLICY,
    HOSPITAL_KEY,
    ROLLING_SATISFACTION,
    ROLLING_WAIT,
    VISIT_ORDER,
    VisitPolicy,
    is_monitored,
    monitor_visits,
    read_visits,
    score_series,
)
from signalwatch.sources.tables import read_table
from signalwatch.tuning import materialize_lookup_table
from signalwatch.workspace import checkpoint

# Number of trailing windows to search for the latest monitored visit before scoring a full series.
_RECENT_WINDOWS = 5


def get_latest_status(
    visits: DataFrame, keys: Sequence[str] = (), policy: VisitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest monitored row of each series, omitting series that have none.

    That row is almost always among the most recent visits, which can be selected without shuffling
    the rest. A series is scored in full only if its recent visits do not determine the row.
    """
    candidates = checkpoint(_find_status_in_recent_visits(visits, keys, policy))
    latest = (
        candidates.where("settled AND last IS NOT NULL")
        .select(*keys, "last.*")
        .drop("place")
    )
    unresolved = candidates.where("NOT settled")
    if not unresolved.isEmpty():
        if keys:
            unresolved_keys = unresolved.select(struct(*keys).alias("series"))
            visits = visits.join(
                materialize_lookup_table(unresolved_keys),
                struct(*keys) == col("series"),
                "left_semi",
            )
        fallback_rows = monitor_visits(visits, keys, policy).last_rows()
        latest = latest.union(fallback_rows.select(*latest.columns))
    return with_rounded_means(latest)


def _find_status_in_recent_visits(
    visits: DataFrame, keys: Sequence[str], policy: VisitPolicy
) -> DataFrame:
    """Return the ``last`` monitored row among each series' recent visits, with a ``settled`` flag.

    ``settled`` is true if the recent visits cover that row's full window or the entire series.
    """
    row_limit = _RECENT_WINDOWS * policy.window.size
    lookback = policy.window.lookback
    recent_visits = get_latest_rows(visits, VISIT_ORDER, keys, row_limit)
    recent_visits = recent_visits.withColumn("place", row_limit - col("recency"))
    scored = score_series(
        Series.of_bounded(recent_visits, ["place"], keys, lookback=lookback), policy
    )
    last_row = F.max(when(is_monitored(), struct("place", *MONITORING_COLUMNS)))
    is_resolved = (count("*") < row_limit) | coalesce(
        last_row["place"] >= lookback, lit(False)
    )
    return (
        scored.rows()
        .groupBy(*keys)
        .agg(last_row.alias("last"), is_resolved.alias("settled"))
    )


def wait_band(policy: VisitPolicy = DEFAULT_POLICY) -> Column:
    """Return the colour band for the rolling wait time."""
    return ceiling_colour(ROLLING_WAIT, policy.max_wait)


def satisfaction_band(policy: VisitPolicy = DEFAULT_POLICY) -> Column:
    """Return the colour band for rolling satisfaction, based on the warning threshold."""
    return floor_colour(ROLLING_SATISFACTION, policy.satisfaction_warning)


def build_status_cards(
    latest: DataFrame, policy: VisitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the wait, satisfaction, anomaly and state cards for a ``get_latest_status`` row."""

    def build_card(title: str, value: Column, subtitle: str, band: Column) -> Column:
        return struct(
            lit(title).alias("title"),
            value.alias("value_text"),
            lit(subtitle).alias("subtitle"),
            band.alias("band"),
        )

    anomaly_count = col("anomaly_count")
    state = col("system_state_row")
    wait_subtitle = f"Threshold: {policy.max_wait:g}"
    satisfaction_subtitle = (
        f"Warn: {policy.satisfaction_warning:g} | Crit: {policy.min_satisfaction:g}"
    )
    cards = array(
        build_card(
            "Rolling Wait Time",
            format_card_value(ROLLING_WAIT, 1, "min"),
            wait_subtitle,
            wait_band(policy),
        ),
        build_card(
            "Rolling Satisfaction",
            format_card_value(ROLLING_SATISFACTION, 2),
            satisfaction_subtitle,
            satisfaction_band(policy),
        ),
        build_card(
            "Current Anomaly Level",
            anomaly_count.cast("string"),
            "Combined active signals",
            severity_colour(anomaly_count),
        ),
        build_card(
            "System State", state, "Current overall status", state_colour(state)
        ),
    )
    return latest.select(inline(cards))


def build_status_board(
    visits: DataFrame, hospitals: DataFrame, policy: VisitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each hospital's latest rolling wait and satisfaction, colour bands and state."""
    return (
        get_latest_status(visits, HOSPITAL_KEY, policy)
        .join(hospitals, "hospital_id", "left")
        .select(
            "hospital_id",
            "hospital_name",
            col("visit_datetime").alias("as_of"),
            ROLLING_WAIT,
            ROLLING_SATISFACTION,
            "anomaly_count",
            wait_band(policy).alias("wait_band"),
            satisfaction_band(policy).alias("satisfaction_band"),
            col("system_state_row").alias("current_state"),
        )
    )


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's four status cards, or no rows if no visit can be scored yet."""
    return build_status_cards(get_latest_status(read_visits(spark, data_dir)))


def hospital_kpi_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of every hospital that has a scored visit."""
    return build_status_board(
        read_visits(spark, data_dir), read_table(spark, data_dir, "hospitals")
    )
