"""Helpers for reading Parquet directories as streams (feeds) and replaying a table as a stream."""

import math

from pyspark.sql import DataFrame, SparkSession

from signalwatch.sources.stored import get_file_system
from signalwatch.sources.tables import get_schema_ddl

MAX_DELIVERIES = 6

_MAX_FILE_ROWS = 250_000
_MIN_FILE_ROWS = 25_000


def read_feed(
    spark: SparkSession, path: str, table: str, **options: str | int
) -> DataFrame:
    """Read the Parquet files that arrive under ``path`` as a stream with the table's schema."""
    return (
        spark.readStream.schema(get_schema_ddl(table)).options(**options).parquet(path)
    )


def replay_feed(
    df: DataFrame,
    table: str,
    order_by: list[str],
    feed_dir: str,
    num_batches: int | None = None,
) -> DataFrame:
    """Write the rows once to a new directory and stream them in order as equal-sized micro-batches.

    By default there are two to six batches, and larger tables get more files per batch. At each
    batch boundary a job reprocesses the last few hours of rows, whose number also grows with the
    table, so a fixed batch size would make that work quadratic in the table size.
    """
    spark, row_count = df.sparkSession, df.count()
    cores = spark.sparkContext.defaultParallelism
    min_files = math.ceil(row_count / _MAX_FILE_ROWS)
    num_batches = num_batches or min(
        max(math.ceil(min_files / cores), 2), MAX_DELIVERIES
    )
    parallelism = min(max(row_count // (num_batches * _MIN_FILE_ROWS), 1), cores)
    files_per_batch = max(math.ceil(min_files / num_batches), parallelism)
    df.repartitionByRange(num_batches * files_per_batch, *order_by).write.parquet(
        feed_dir
    )

    # The file source reads files in modification time order. If the file system cannot set these
    # times, the order changes but the results do not.
    fs, hadoop_path = get_file_system(spark, feed_dir)
    file_paths = sorted(
        (status.getPath() for status in fs.listStatus(hadoop_path(feed_dir))), key=str
    )
    for mtime, path in enumerate(file_paths, start=1):
        fs.setTimes(path, mtime, -1)
    return read_feed(spark, feed_dir, table, maxFilesPerTrigger=files_per_batch)
