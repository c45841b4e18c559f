"""Planning reports by region, week and hour. Redelivered visits are counted once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    rank,
    when,
)

from signalwatch.functions.times import week_start
from signalwatch.functions.totals import merged_mean, partial_mean_aggregates
from signalwatch.operators.distributions import exact_percentile, with_cumulative_counts
from signalwatch.operators.positions import unbounded_frame
from signalwatch.plans.emergency.scoring import (
    HIGH_WAIT,
    HOSPITAL_KEY,
    LWBS,
    NURSE_RATIO,
    SATISFACTION,
    WAIT,
    filter_attributed_visits,
    filter_dated_visits,
    deduplicate_visits,
    read_visits,
)
from signalwatch.sources.tables import read_table

_REGION_WEEK_KEYS = ("region_name", "week_start")

# HyperLogLog sketches use 2**15 buckets, for a standard error of about 0.6%.
_SKETCH_BITS = 15


def build_region_weekly_report(visits: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute visit counts, means and the exact median and p90 wait per region and week."""
    measures = {
        "avg_total_wait_time": WAIT,
        "avg_patient_satisfaction": SATISFACTION,
        "avg_nurse_patient_ratio": NURSE_RATIO,
        "lwbs_rate": LWBS,
        "high_wait_rate": HIGH_WAIT,
    }
    wait_count_col = f"{WAIT}_count"
    histogram = (
        _with_region_and_week(deduplicate_visits(visits), hospitals)
        .groupBy(*_REGION_WEEK_KEYS, WAIT)
        .agg(
            count("*").alias("visits"),
            *(
                agg
                for measure in measures.values()
                for agg in partial_mean_aggregates(measure)
            ),
        )
    )
    return (
        with_cumulative_counts(histogram, _REGION_WEEK_KEYS, WAIT, wait_count_col)
        .groupBy(*_REGION_WEEK_KEYS)
        .agg(
            F.sum("visits").alias("visit_count"),
            *(merged_mean(measure).alias(name) for name, measure in measures.items()),
            exact_percentile(WAIT, wait_count_col, 50).alias("median_wait"),
            exact_percentile(WAIT, wait_count_col, 90).alias("p90_wait"),
        )
    )


def estimate_affected_patients(visits: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Estimate distinct patients with a high wait or walkout by region-week, region and overall.

    One HyperLogLog sketch is built per region and week; the rollup totals union those sketches.
    """
    affected_visits = visits.where(
        isnotnull("patient_id") & ((col(HIGH_WAIT) == 1) | (col(LWBS) == 1))
    )
    grain = (
        when(grouping("region_name") == 1, "all")
        .when(grouping("week_start") == 1, "region")
        .otherwise("region_week")
    )
    return (
        _with_region_and_week(affected_visits, hospitals)
        .groupBy(*_REGION_WEEK_KEYS)
        .agg(hll_sketch_agg("patient_id", _SKETCH_BITS).alias("patients"))
        .rollup(*_REGION_WEEK_KEYS)
        .agg(
            grain.alias("grain"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("affected_patients"),
        )
        .select("grain", *_REGION_WEEK_KEYS, "affected_patients")
    )


def _with_region_and_week(visits: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Drop undated visits and add region and week. Unmatched hospitals get a null region."""
    return (
        filter_dated_visits(visits)
        .join(hospitals, "hospital_id", "left")
        .withColumn("week_start", week_start("visit_datetime"))
    )


def build_hourly_profile(visits: DataFrame) -> DataFrame:
    """Compute visit counts and means per hospital and hour of day.

    ``wait_rank`` is 1 for the hour with the longest mean wait.
    """
    rank_window = Window.partitionBy(*HOSPITAL_KEY).orderBy(
        desc_nulls_last("avg_wait_time")
    )
    total_visits = F.sum("visit_count").over(unbounded_frame(rank_window))
    measures = {
        "avg_wait_time": WAIT,
        "avg_nurse_patient_ratio": NURSE_RATIO,
        "lwbs_rate": LWBS,
    }
    return (
        filter_attributed_visits(deduplicate_visits(visits))
        .groupBy(
            *HOSPITAL_KEY, hour("visit_datetime").cast("long").alias("hour_of_day")
        )
        .agg(
            count("*").alias("visit_count"),
            *(avg(measure).alias(name) for name, measure in measures.items()),
        )
        .select(
            "hospital_id",
            "hour_of_day",
            "visit_count",
            (col("visit_count") / total_visits).alias("visit_share"),
            *measures,
            when(isnotnull("avg_wait_time"), rank().over(rank_window))
            .cast("long")
            .alias("wait_rank"),
        )
    )


def region_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly emergency department metrics for each region."""
    return build_region_weekly_report(
        read_visits(spark, data_dir), read_table(spark, data_dir, "hospitals")
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients who had a high wait or left without being seen."""
    return estimate_affected_patients(
        read_visits(spark, data_dir), read_table(spark, data_dir, "hospitals")
    )


def peak_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's hourly visit volume and wait time profile for shift planning."""
    return build_hourly_profile(read_visits(spark, data_dir))
