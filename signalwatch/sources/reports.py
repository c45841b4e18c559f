"""Read and write typed CSV and Parquet reports, each in a named subfolder of an output folder.

Writing a report overwrites any existing report of the same name and leaves the rest of the folder
unchanged. The writers return the report as read back from storage.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from signalwatch.tuning import run_concurrently

logger = logging.getLogger(__name__)

# Escape quotes by doubling them, preserve whitespace and keep microsecond timestamp precision.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read well-formed CSV files that share a header, failing fast on malformed records.

    If no schema is given, it is inferred in an extra pass and integers are widened to ``bigint``.
    Set ``multi_line`` if quoted fields contain line breaks; files then cannot be split across tasks.
    """
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=multi_line, mode="FAILFAST", enforceSchema=False
    )
    if schema is not None:
        return reader.csv(path, schema=schema)
    df = reader.csv(path, inferSchema=True)
    int_columns = [name for name, dtype in df.dtypes if dtype == "int"]
    return df.withColumns({name: col(f"`{name}`").cast("long") for name in int_columns})


def write_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write CSV files with headers in parallel, preserving sort order across part files."""
    path = f"{folder}/{name}"
    rows.write.options(**CSV_DIALECT).csv(path, mode="overwrite")
    return read_csv(rows.sparkSession, path, rows.schema)


def write_summary_csv(
    summary: DataFrame, folder: str, name: str, logged: Sequence[str] = ()
) -> DataFrame:
    """Write a small result, such as an assessment, to a single CSV file with a header.

    The count columns listed in ``logged`` are summed and logged instead of written to the file.
    """
    if not logged:
        return write_csv(summary.coalesce(1), folder, name)
    observation = Observation()
    observed = summary.observe(
        observation, *(F.sum(column).alias(column) for column in logged)
    )
    report = write_summary_csv(observed.drop(*logged), folder, name)
    logger.info(
        "%s: %s",
        name,
        ", ".join(f"{column}={observation.get[column]}" for column in logged),
    )
    return report


def write_parquet(
    rows: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet report, optionally partitioned by a column."""
    path = f"{folder}/{name}"
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_parquet_reports(
    folder: str, partition_by: Mapping[str, str] | None = None, **reports: DataFrame
) -> list[DataFrame]:
    """Write reports concurrently. ``partition_by`` optionally maps names to partition columns."""
    write_tasks = [
        partial(write_parquet, df, folder, name, (partition_by or {}).get(name))
        for name, df in reports.items()
    ]
    return run_concurrently(next(iter(reports.values())).sparkSession, write_tasks)
