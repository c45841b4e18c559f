"""Helpers for materializing intermediate tables so that they survive executor loss."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from signalwatch.tuning import briefly_set, broadcast_if_small
from signalwatch.workspace import resolve_output_folder

# Clean up shuffle files once the table is written, and keep Arrow batches sent to Python small.
_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_MIN_NARROW_ROWS_PER_TASK = 50_000


def materialize(df: DataFrame, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Write the DataFrame to a new Parquet table in shared storage and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    It also carries no partitioning, so Spark can split skewed keys in any join against it. Any
    ``settings`` are applied to the Spark session for the duration of the write.
    """
    spark = df.sparkSession
    output_path = resolve_output_folder(spark)
    with briefly_set(spark, {**_STAGING_SETTINGS, **(settings or {})}):
        df.write.option("parquet.enable.dictionary", "false").parquet(output_path)
    return spark.read.schema(df.schema).parquet(output_path)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for a join, and broadcast it if its row count is small."""
    lookup_df = materialize(df)
    return broadcast_if_small(lookup_df, lookup_df.count())


def estimate_task_count(row_count: int) -> int:
    """Return the maximum useful task count for a narrow table; ``coalesce`` never adds tasks."""
    return max(math.ceil(row_count / _MIN_NARROW_ROWS_PER_TASK), 1)
