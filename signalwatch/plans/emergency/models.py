"""Predictive models with time-based train/test splits, and operating regime clustering."""

from datetime import datetime, timedelta

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from signalwatch.functions.signals import all_not_null
from signalwatch.functions.times import time_literal, whole_seconds_between
from signalwatch.operators.learning import (
    fit_logistic,
    logistic_probability,
    with_clusters,
)
from signalwatch.plans.emergency.drift import aggregate_hospital_days
from signalwatch.plans.emergency.scoring import (
    DEFAULT_POLICY,
    HOSPITAL_KEY,
    LWBS,
    NURSE_RATIO,
    WAIT,
    VisitPolicy,
    filter_attributed_visits,
    deduplicate_visits,
    read_visits,
)
from signalwatch.plans.emergency.validation import is_in_valid_range
from signalwatch.workspace import checkpoint, resolve_output_folder

# Default training cutoff for the classifiers and default start of the demand forecast.
TRAINING_END = datetime(2024, 3, 4)
FORECAST_START = datetime(2024, 3, 25)

_HOURS_PER_WEEK = 168

# Prior strength: at this many visits, hospital and pooled seasonality have equal weight.
_SEASONALITY_PRIOR_VISITS = 1000

# Prior strength: at this many observed waits, a period's mean and its prior have equal weight.
_LEVEL_PRIOR_VISITS = 5


def fit_walkout_model(visits: DataFrame) -> GeneralizedLinearRegressionModel | None:
    """Fit a logistic regression of LWBS (left without being seen) on wait, triage and staffing.

    Returns None if there are no training rows.
    """
    features = _walkout_features()
    return fit_logistic(
        _select_walkout_training_rows(visits).withColumns(features),
        list(features),
        LWBS,
    )


def score_walkout_risk(
    visits: DataFrame, model: GeneralizedLinearRegressionModel | None
) -> DataFrame:
    """Add ``lwbs_probability`` from a fitted or loaded model. The label is not used."""
    features = _walkout_features()
    probability = logistic_probability(model, list(features))
    return visits.withColumns(features).select(
        *visits.columns, probability.alias("lwbs_probability")
    )


def _select_walkout_training_rows(visits: DataFrame) -> DataFrame:
    return deduplicate_visits(
        visits.where(isnotnull("patient_outcome") & is_in_valid_range(WAIT))
    )


def _walkout_features() -> dict[str, Column]:
    """Return low-cardinality features, imputing typical values for null or out-of-range inputs."""

    def impute_invalid(name: str, low: int, high: int, default: int) -> Column:
        return when(col(name).between(low, high), col(name)).otherwise(default)

    wait_hours = impute_invalid(WAIT, 0, 1440, default=60) / 60
    return {
        "wait_hours": wait_hours,
        "log_wait_hours": log1p(wait_hours),
        "triage_step": impute_invalid("triage_level", 1, 5, default=3),
        "staffing_step": impute_invalid(NURSE_RATIO, 0, 6, default=3),
    }


def forecast_demand(
    visits: DataFrame, start: datetime = FORECAST_START, training_weeks: int = 12
) -> DataFrame:
    """Return forecast and actual hourly arrivals per hospital for the week beginning at ``start``.

    A hospital's mean weekly arrivals are distributed by day-of-week and hour-of-day seasonality.
    Both profiles are shrunk toward the pooled profile of all hospitals, with stronger shrinkage
    for hospitals with fewer visits.
    """
    visit_time = col("visit_datetime")
    start_time = time_literal(start)
    offset_hours = floor(whole_seconds_between(start_time, visit_time) / 3600)
    in_range = (visit_time >= time_literal(start - timedelta(weeks=training_weeks))) & (
        offset_hours < _HOURS_PER_WEEK
    )
    slot_counts = checkpoint(
        deduplicate_visits(filter_attributed_visits(visits).where(in_range))
        .groupBy(*HOSPITAL_KEY, pmod(offset_hours, lit(_HOURS_PER_WEEK)).alias("slot"))
        .agg(
            count_if(offset_hours < 0).alias("past"),
            count_if(offset_hours >= 0).alias("actual_visits"),
        )
    )
    hourly_grid = (
        slot_counts.groupBy(*HOSPITAL_KEY)
        .agg(F.sum("past").alias("all_past"))
        .where(col("all_past") > 0)
        .withColumn("slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))))
        .join(slot_counts, [*HOSPITAL_KEY, "slot"], "left")
        .fillna(0, ["past", "actual_visits"])
    )

    def seasonal_share(period: Column) -> Column:
        """Return the smoothed share of a hospital's visits in ``period`` (weekday or hour)."""
        pooled = slot_counts.groupBy(period.alias("part")).agg(
            F.sum("past").alias("past")
        )
        count_map = map_from_entries(collect_list(struct("part", "past"))).alias(
            "parts"
        )
        pooled_profile = pooled.agg(
            struct(count_map, F.sum("past").alias("total"))
        ).scalar()
        prior_count = (
            zeroifnull(try_element_at(pooled_profile["parts"], period))
            / pooled_profile["total"]
            * _SEASONALITY_PRIOR_VISITS
        )
        observed_count = F.sum("past").over(Window.partitionBy(*HOSPITAL_KEY, period))
        return (observed_count + prior_count) / (
            col("all_past") + _SEASONALITY_PRIOR_VISITS
        )

    slot = col("slot")
    forecast = (
        col("all_past")
        / training_weeks
        * seasonal_share(floor(slot / 24))
        * seasonal_share(slot % 24)
    )
    return hourly_grid.repartition(*HOSPITAL_KEY).select(
        "hospital_id",
        (start_time + slot.cast("interval hour")).alias("hour_start"),
        "actual_visits",
        forecast.alias("forecast_visits"),
    )


def predict_long_waits(
    visits: DataFrame,
    train_until: datetime = TRAINING_END,
    policy: VisitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict the probability that a hospital's daily mean wait exceeds the threshold.

    Scores each day from ``train_until`` onward. The logistic regression uses only features known
    by the end of the previous day: the hospital's long-term, last-week and last-day wait levels,
    its historical log-odds of exceeding the threshold, and the day of the week.
    """
    daily_window = Window.partitionBy(*HOSPITAL_KEY).orderBy(unix_date("visit_day"))
    history_window = daily_window.rangeBetween(Window.unboundedPreceding, -1)
    log_wait_ratio = log(greatest("avg_wait_time", lit(1.0)) / policy.max_wait)

    def smoothed_level(start_offset: int, prior: Column) -> Column:
        frame = daily_window.rangeBetween(start_offset, -1)
        weighted_sum, count = (
            zeroifnull(F.sum(value).over(frame))
            for value in (log_wait_ratio * col("wait_count"), "wait_count")
        )
        return (weighted_sum + prior * _LEVEL_PRIOR_VISITS) / (
            count + _LEVEL_PRIOR_VISITS
        )

    baseline_level = smoothed_level(Window.unboundedPreceding, lit(0.0))
    days_over, days_under = (
        F.count(when(col("over_limit") == label, 1)).over(history_window) + 1
        for label in (True, False)
    )
    features = {
        "usual_level": baseline_level,
        "last_week_level": smoothed_level(-7, baseline_level),
        "last_day_level": smoothed_level(-1, baseline_level),
        "past_odds": log(days_over / days_under),
        "is_monday": (weekday("visit_day") == 0).cast("int"),
        "is_weekend": (weekday("visit_day") >= 5).cast("int"),
    }
    features_df = checkpoint(
        aggregate_hospital_days(visits.where(isnotnull(WAIT)))
        .withColumn("over_limit", col("avg_wait_time") > policy.max_wait)
        .select(
            "hospital_id",
            "visit_day",
            "over_limit",
            *(value.alias(name) for name, value in features.items()),
        )
    )
    is_train = col("visit_day") < lit(train_until.date())
    model = fit_logistic(features_df.where(is_train), list(features), "over_limit")
    probability = logistic_probability(model, list(features)).alias(
        "warning_probability"
    )
    return features_df.where(~is_train).select(
        "hospital_id", "visit_day", "over_limit", probability
    )


def cluster_operating_regimes(visits: DataFrame, num_regimes: int = 4) -> DataFrame:
    """Cluster hospital days that have all four signals; ``regime`` is ordered by mean wait."""
    signals = (
        "avg_wait_time",
        "avg_satisfaction",
        "lwbs_rate",
        "avg_nurse_patient_ratio",
    )
    daily_means = (
        aggregate_hospital_days(visits)
        .where(all_not_null(*signals))
        .select("hospital_id", "visit_day", *signals)
    )
    return with_clusters(checkpoint(daily_means), signals, num_regimes, "regime")


def lwbs_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the LWBS risk model, then score the visits from the training cutoff onward."""
    visits = read_visits(spark, data_dir)
    is_train = col("visit_datetime") < time_literal(TRAINING_END)
    model = fit_walkout_model(visits.where(is_train))
    if model is not None:
        model.write().overwrite().save(
            f"{resolve_output_folder(spark, output)}/lwbs_risk_model"
        )
    scored = score_walkout_risk(
        _select_walkout_training_rows(visits.where(~is_train)), model
    )
    return scored.select(
        "visit_id", col(LWBS).cast("long").alias("lwbs_flag"), "lwbs_probability"
    )


def visit_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly arrivals for the coming week to support staff allocation."""
    return forecast_demand(read_visits(spark, data_dir))


def long_wait_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-ahead probability that a hospital's mean wait exceeds the threshold."""
    return predict_long_waits(read_visits(spark, data_dir))


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospital days into four operating regimes."""
    return cluster_operating_regimes(read_visits(spark, data_dir))
