"""As-of and range joins of observations to settings and events, by key and time.

Both add a time bucket to the join key, so a row is compared only with nearby entries, no matter
how many its key has. Neither forces a broadcast: Spark broadcasts the smaller side if it fits, and
otherwise shuffles and splits skewed keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from signalwatch.functions.times import epoch_seconds, period_index
from signalwatch.operators.positions import unbounded_frame


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    valid_from: str,
    *tie_breakers: str
) -> DataFrame:
    """Left join each row to its key's latest history entry at or before ``time_col``.

    Among entries with the same ``valid_from``, the last by ``tie_breakers`` is used. The history is
    converted to non-overlapping intervals, so the input rows are neither sorted nor duplicated.
    Each key's history is divided into as many time buckets as it has entries.
    """
    key_window = Window.partitionBy(key).orderBy(valid_from, *tie_breakers)
    start = epoch_seconds(valid_from)
    full_window = unbounded_frame(key_window)
    min_start = F.min(start).over(full_window)
    count = F.count("*").over(full_window)
    width = (F.max(start).over(full_window) - min_start + 1) / count
    bucket_spec = struct(
        min_start.alias("first"), width.alias("width"), (count - 1).alias("last_slot")
    )
    valid_history = history.where(isnotnull(valid_from))
    intervals = valid_history.withColumns(
        {"_valid_to": lead(valid_from).over(key_window), "_grid": bucket_spec}
    )

    def bucket_index(timestamp_col: str) -> Column:
        """Return the time bucket. Later times and a null interval end map to the last bucket."""
        offset = epoch_seconds(timestamp_col) - col("_grid.first")
        return least(floor(offset / col("_grid.width")), col("_grid.last_slot"))

    bucket_specs = intervals.where(isnull("_valid_to")).select(key, "_grid")
    bucketed = (
        intervals.withColumn(
            "_slot",
            explode(sequence(bucket_index(valid_from), bucket_index("_valid_to"))),
        )
        .withColumnRenamed(key, "_key")
        .drop("_grid")
    )
    join_condition = [
        col(key) == col("_key"),
        bucket_index(time_col) == col("_slot"),
        col(time_col) >= col(valid_from),
        isnull("_valid_to") | (col(time_col) < col("_valid_to")),
    ]
    joined = df.join(bucket_specs, key, "left").join(bucketed, join_condition, "left")
    return joined.drop("_key", "_valid_to", "_grid", "_slot")


def join_periods(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    length: timedelta,
) -> DataFrame:
    """Join each row to its key's periods that contain it (start inclusive, end exclusive).

    The bucket width equals the period length, so each period overlaps at most two buckets.
    """
    first_bucket = period_index(start_col, length)
    bucketed = periods.withColumn(
        "_slot", explode(array(first_bucket, first_bucket + 1))
    )
    return (
        df.withColumn("_slot", period_index(time_col, length))
        .join(bucketed, [key, "_slot"])
        .where(
            (col(time_col) >= col(start_col))
            & (col(time_col) < col(start_col) + lit(length))
        )
        .drop("_slot")
    )
