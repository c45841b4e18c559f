"""Waiting room census: the number of patients waiting concurrently."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from signalwatch.functions.times import epoch_seconds, from_epoch_seconds
from signalwatch.plans.emergency.scoring import (
    HOSPITAL_KEY,
    WAIT,
    filter_attributed_visits,
    deduplicate_visits,
    read_visits,
)
from signalwatch.plans.emergency.validation import is_in_valid_range

_SECONDS_PER_HOUR = 3600


def compute_hourly_census(visits: DataFrame, task_visits: int = 500_000) -> DataFrame:
    """Compute the starting, peak and average number of waiting patients per hospital and hour.

    Clock hours with no waiting patients are omitted. A visit with a valid wait counts from its
    timestamp (inclusive) to the end of the wait (exclusive). It is exploded into every hour it
    overlaps, so hours are independent and are aggregated to at most one row per second before
    sorting.

    Spark would size the partitions before the explode multiplies the rows, so the visits are
    counted eagerly and repartitioned to about ``task_visits`` per task. That setting does not
    affect the result.
    """
    parallelism = visits.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(visits.count() / task_visits), parallelism)
    start, end, hour, second = map(col, ("start", "end", "hour", "second"))
    delta_events = array(
        struct(greatest(start, hour).alias("second"), lit(1).alias("change")),
        struct(end.alias("second"), lit(-1).alias("change")),
    )
    waiting_count = F.sum("change").over(
        Window.partitionBy(*HOSPITAL_KEY, hour).orderBy(second)
    )
    peak_second = min_by(second, struct(-col("waiting"), second))
    return (
        deduplicate_visits(
            filter_attributed_visits(
                visits.where(is_in_valid_range(WAIT) & (col(WAIT) > 0))
            )
        )
        .withColumn("start", epoch_seconds("visit_datetime"))
        .withColumn("end", start + col(WAIT) * 60)
        .select(
            *HOSPITAL_KEY,
            start,
            end,
            pmod(F.hash("visit_id"), num_partitions).alias("task"),
        )
        .repartitionById(num_partitions, "task")
        .withColumn("hour", start - pmod(start, _SECONDS_PER_HOUR))
        .withColumn("hour", explode(sequence(hour, end - 1, lit(_SECONDS_PER_HOUR))))
        .select("task", *HOSPITAL_KEY, hour, inline(delta_events))
        .where(second < hour + _SECONDS_PER_HOUR)
        .groupBy("task", *HOSPITAL_KEY, hour, second)
        .agg(F.sum("change").alias("change"))
        .drop("task")
        .repartition(num_partitions, *HOSPITAL_KEY, hour)
        .groupBy(*HOSPITAL_KEY, hour, second)
        .agg(F.sum("change").alias("change"))
        .withColumn("waiting", waiting_count)
        .groupBy(*HOSPITAL_KEY, hour)
        .agg(
            from_epoch_seconds(hour).alias("hour_start"),
            F.sum(when(second == hour, col("waiting")).otherwise(0)).alias(
                "waiting_at_start"
            ),
            F.max("waiting").alias("peak_waiting"),
            from_epoch_seconds(peak_second).alias("peak_at"),
            (
                F.sum(col("change") * (hour + _SECONDS_PER_HOUR - second))
                / _SECONDS_PER_HOUR
            ).alias("avg_waiting"),
        )
        .drop("hour")
    )


def waiting_room_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly waiting room occupancy for each hospital."""
    return compute_hourly_census(read_visits(spark, data_dir))
