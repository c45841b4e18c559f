"""Threshold rules and helpers for combining them."""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, isnan, lit, when

from signalwatch.functions import ColumnOrName, as_column

# Default relative deviation from the baseline beyond which a mean counts as drifted.
DRIFT_TOLERANCE = 0.2


@dataclass(frozen=True)
class Rule:
    """A threshold rule that flags a signal strictly above, or strictly below, a limit."""

    name: str
    signal: str
    direction: Literal["above", "below"]
    limit: float

    def __post_init__(self) -> None:
        if self.direction not in ("above", "below"):
            raise ValueError(
                f"direction must be 'above' or 'below', not {self.direction!r}"
            )

    def breached(self) -> Column:
        """Return whether the signal breaches the limit.

        The result is false exactly at the limit and null for a null signal. NaN compares greater
        than every limit.
        """
        signal = col(self.signal)
        return signal > self.limit if self.direction == "above" else signal < self.limit


def any_breached(rules: Iterable[Rule]) -> Column:
    """Return true if any rule is breached, even if the other rules' signals are null."""
    return reduce(operator.or_, (rule.breached() for rule in rules))


def count_breaches(flags: Iterable[ColumnOrName]) -> Column:
    """Count the true flags. Return null if any flag is null, as the count is then unknown."""
    return reduce(operator.add, (as_column(flag).cast("long") for flag in flags))


def reasons(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the true conditions, in input order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def breach_reasons(rules: Iterable[Rule]) -> Column:
    """Return an array of the names of the breached rules, in input order."""
    return reasons({rule.name: rule.breached() for rule in rules})


def is_breached(
    signal: ColumnOrName, direction: ColumnOrName, limit: ColumnOrName
) -> Column:
    """Evaluate a rule stored in columns. Nulls, NaN limits and unknown directions return false."""
    signal = as_column(signal)
    direction = as_column(direction)
    limit = as_column(limit)
    out_of_bounds = when(direction == "above", signal > limit).when(
        direction == "below", signal < limit
    )
    return coalesce(out_of_bounds & ~isnan(limit), lit(False))


def drifted(baseline: ColumnOrName, current: ColumnOrName, tolerance: float) -> Column:
    """Return whether ``current`` deviates from ``baseline`` beyond the relative ``tolerance``."""
    return F.abs(as_column(current) - as_column(baseline)) > F.abs(baseline) * tolerance
