"""Per-hospital signal correlations and regression, computed from moments aggregated in one pass."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    isnotnull,
    lit,
    struct,
    var_pop,
    when,
)

from signalwatch.functions.signals import all_not_null, snap_to_zero
from signalwatch.functions.totals import correlation, has_variation
from signalwatch.plans.emergency.scoring import (
    HOSPITAL_KEY,
    LWBS,
    NURSE_RATIO,
    SATISFACTION,
    WAIT,
    deduplicate_visits,
    read_visits,
)
from signalwatch.plans.emergency.validation import is_in_valid_range

# Two predictors are treated as collinear when 1 - r**2 between them is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def correlate_signals(visits: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of signals per hospital.

    Only visits where both signals are non-null are used. The correlation is null if either
    signal is constant across those visits.
    """
    signals = {
        "wait": WAIT,
        "satisfaction": SATISFACTION,
        "nurse_ratio": NURSE_RATIO,
        "lwbs": LWBS,
    }

    def correlate_pair(signal_a: str, signal_b: str) -> Column:
        both_not_null = all_not_null(signals[signal_a], signals[signal_b])
        a, b = (
            when(both_not_null, col(signals[name])) for name in (signal_a, signal_b)
        )
        return struct(
            lit(signal_a).alias("signal_a"),
            lit(signal_b).alias("signal_b"),
            count(a).alias("pair_count"),
            snap_to_zero(correlation(a, b)).alias("correlation"),
        )

    return (
        deduplicate_visits(visits.where(isnotnull("hospital_id")))
        .groupBy(*HOSPITAL_KEY)
        .agg(
            array(*(correlate_pair(*pair) for pair in combinations(signals, 2))).alias(
                "pairs"
            )
        )
        .select("hospital_id", inline("pairs"))
    )


def regress_satisfaction(visits: DataFrame, min_visits: int = 30) -> DataFrame:
    """Fit a least-squares regression of satisfaction on wait and nurse ratio per hospital.

    Visits with null or out-of-range values are excluded. The estimates are null if there are
    fewer than ``min_visits`` visits or the predictors are constant or collinear.
    """
    valid_visits = visits.where(
        isnotnull("hospital_id")
        & is_in_valid_range(WAIT)
        & is_in_valid_range(SATISFACTION)
        & is_in_valid_range(NURSE_RATIO)
    )
    wait_variance = var_pop(WAIT)
    nurse_variance = var_pop(NURSE_RATIO)
    cov_wait_nurse = covar_pop(WAIT, NURSE_RATIO)
    cov_wait_y = covar_pop(WAIT, SATISFACTION)
    cov_nurse_y = covar_pop(NURSE_RATIO, SATISFACTION)

    determinant = wait_variance * nurse_variance - cov_wait_nurse * cov_wait_nurse
    is_full_rank = (
        has_variation(WAIT)
        & has_variation(NURSE_RATIO)
        & (determinant > wait_variance * nurse_variance * _COLLINEARITY_TOLERANCE)
    )
    divisor = when(is_full_rank & (count("*") >= min_visits), determinant)
    wait_slope = (cov_wait_y * nurse_variance - cov_nurse_y * cov_wait_nurse) / divisor
    nurse_slope = (cov_nurse_y * wait_variance - cov_wait_y * cov_wait_nurse) / divisor
    explained_var = wait_slope * cov_wait_y + nurse_slope * cov_nurse_y
    mean_effect = wait_slope * avg(WAIT) + nurse_slope * avg(NURSE_RATIO)
    estimates = {
        "intercept": avg(SATISFACTION) - mean_effect,
        "wait_slope": wait_slope,
        "nurse_slope": nurse_slope,
        "r_squared": when(
            has_variation(SATISFACTION), explained_var / var_pop(SATISFACTION)
        ),
    }
    return (
        deduplicate_visits(valid_visits)
        .groupBy(*HOSPITAL_KEY)
        .agg(
            count("*").alias("visit_count"),
            *(value.alias(name) for name, value in estimates.items())
        )
        .withColumns({name: snap_to_zero(col(name)) for name in estimates})
    )


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-hospital correlations between wait, satisfaction, staffing and walkouts."""
    return correlate_signals(read_visits(spark, data_dir))


def satisfaction_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hospital's change in satisfaction per wait minute and unit of nurse ratio."""
    return regress_satisfaction(read_visits(spark, data_dir))
