"""Assess sites such as grids, transit lines and factories against a configurable rule table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    get,
    isnull,
    struct,
    when,
)

from signalwatch.functions.rules import is_breached
from signalwatch.functions.signals import finite_or_null, divide_if_positive
from signalwatch.functions.states import health_state
from signalwatch.sources.tables import read_table
from signalwatch.tuning import computed_once

_SIGNAL_KEY = ["reading_id", "rule_id"]


def derive_signals(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Join readings to rules on ``system_kind`` and compute ``signal_value``, keeping duplicates.

    The signal is the rule's numerator metric, divided by its denominator metric if it has one. A
    non-positive denominator yields null. Only the first entry of each metric is used, and
    non-finite values are treated as null.
    """

    def get_metric_amount(metric_column: str) -> Column:
        index = array_position("metrics", col(metric_column)).cast("int") - 1
        return get("readings", index)["amount"].alias(metric_column)

    joined = computed_once(readings, "metrics", col("readings.metric")).join(
        rules, "system_kind"
    )
    joined = computed_once(
        joined,
        "amounts",
        struct(get_metric_amount("numerator"), get_metric_amount("denominator")),
    )
    divisor = when(isnull("denominator"), 1.0).otherwise(
        finite_or_null("amounts.denominator")
    )
    signal = divide_if_positive(finite_or_null("amounts.numerator"), divisor)
    return joined.withColumn("signal_value", signal).drop("metrics", "amounts")


def find_rule_breaches(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the deduplicated signals that breach their rule's threshold."""
    return (
        derive_signals(readings, rules)
        .where(is_breached("signal_value", "direction", "threshold"))
        .select(
            *_SIGNAL_KEY,
            "site_id",
            "observed_at",
            "signal_name",
            "signal_value",
            "threshold"
        )
        .distinct()
    )


def assess_sites(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Average signals per site and rule. A site is DEGRADED if any mean breaches its threshold."""
    return (
        derive_signals(readings, rules)
        .dropDuplicates(_SIGNAL_KEY)
        .groupBy("site_id", "rule_id")
        .agg(
            count("signal_value").alias("value_count"),
            avg("signal_value").alias("avg_signal"),
        )
        .join(rules, "rule_id")
        .select(
            "site_id",
            "rule_id",
            "value_count",
            "avg_signal",
            is_breached("avg_signal", "direction", "threshold").alias("breached"),
        )
        .withColumn(
            "system_state",
            health_state(F.max("breached").over(Window.partitionBy("site_id"))),
        )
    )


def rule_driven_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site readings that breach a rule in ``signal_rules``."""
    return find_rule_breaches(
        read_table(spark, data_dir, "site_readings"),
        read_table(spark, data_dir, "signal_rules"),
    )


def rule_driven_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each site's state from the means of the signals defined in ``signal_rules``."""
    return assess_sites(
        read_table(spark, data_dir, "site_readings"),
        read_table(spark, data_dir, "signal_rules"),
    )
