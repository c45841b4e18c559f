"""System states and their dashboard colours and labels.

Rule thresholds are exclusive, but colour bands are inclusive: a value exactly at the limit is not
an anomaly, although its card is already orange.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, concat, lit, when

from signalwatch.functions import ColumnOrName, as_column

STABLE = "STABLE"
DEGRADED = "DEGRADED"
WARNING = "WARNING"
CRITICAL = "CRITICAL"

# Minimum number of breached rules that makes a single observation critical.
CRITICAL_RULE_COUNT = 3

# Multiples of the limit at which a card turns red, for upper and lower limits respectively.
RED_CEILING_FACTOR = 1.15
RED_FLOOR_FACTOR = 0.9


def health_state(is_degraded: Column) -> Column:
    """Return DEGRADED if the condition is true, otherwise STABLE."""
    return when(is_degraded, DEGRADED).otherwise(STABLE)


def severity_state(anomaly_count: ColumnOrName) -> Column:
    """Return CRITICAL for three or more breaches, WARNING for one or two, STABLE for 0 or null."""
    count = as_column(anomaly_count)
    return (
        when(count >= CRITICAL_RULE_COUNT, CRITICAL)
        .when(count >= 1, WARNING)
        .otherwise(STABLE)
    )


def capped_severity(anomaly_count: ColumnOrName) -> Column:
    """Cap the number of breached rules at ``CRITICAL_RULE_COUNT``, preserving nulls."""
    count = as_column(anomaly_count)
    return when(count > CRITICAL_RULE_COUNT, CRITICAL_RULE_COUNT).otherwise(count)


def ceiling_colour(value: ColumnOrName, limit: float) -> Column:
    """Return the colour band for a signal with an upper limit."""
    value = as_column(value)
    return _first_matching_colour(
        red=value >= limit * RED_CEILING_FACTOR, orange=value >= limit
    )


def floor_colour(value: ColumnOrName, limit: float) -> Column:
    """Return the colour band for a signal with a lower limit."""
    value = as_column(value)
    return _first_matching_colour(
        red=value <= limit * RED_FLOOR_FACTOR, orange=value <= limit
    )


def severity_colour(anomaly_count: ColumnOrName) -> Column:
    """Return the colour band for a number of breached rules."""
    count = as_column(anomaly_count)
    return _first_matching_colour(
        red=count >= CRITICAL_RULE_COUNT, orange=count == 2, gold=count == 1
    )


def state_colour(state: ColumnOrName) -> Column:
    """Return the colour band for a state."""
    state = as_column(state)
    return _first_matching_colour(red=state == CRITICAL, orange=state == WARNING)


def format_card_value(value: ColumnOrName, decimals: int, unit: str = "") -> Column:
    """Format a number for a dashboard card, such as ``87.3 min``.

    The double's exact value is rounded half to even; ``format_string`` would round half up.
    """
    pattern = f"0.{'0' * decimals}".rstrip(".")
    formatted = call_function("format_number", as_column(value), lit(pattern))
    return concat(formatted, lit(f" {unit}")) if unit else formatted


def _first_matching_colour(**conditions: Column) -> Column:
    """Return the first colour whose condition is true, defaulting to green."""
    return coalesce(
        *(when(cond, colour) for colour, cond in conditions.items()), lit("green")
    )
