"""Validate visits and quarantine invalid records before computing signals."""

import logging
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, isnull

from signalwatch.functions.rules import reasons
from signalwatch.functions.times import STANDARD_TIME_FORMAT, parse_time_with_formats
from signalwatch.plans.emergency.scoring import (
    LWBS_OUTCOME,
    NURSE_RATIO,
    SATISFACTION,
    WAIT,
    prepare_visits,
)
from signalwatch.sources.reports import write_parquet
from signalwatch.sources.tables import read_table, enforce_schema
from signalwatch.tuning import computed_once, run_concurrently
from signalwatch.workspace import checkpoint, resolve_output_folder

logger = logging.getLogger(__name__)

VALID_RANGES = {WAIT: (0, 1440), SATISFACTION: (1, 5), NURSE_RATIO: (1, math.inf)}
KNOWN_OUTCOMES = ("Discharged", "Admitted", "Transferred", LWBS_OUTCOME)

# Date formats used by hospital systems and spreadsheets.
DEFAULT_DATE_LAYOUTS = (
    STANDARD_TIME_FORMAT,
    "yyyy-MM-dd HH:mm:ss.SSS",
    "yyyy-MM-dd'T'HH:mm:ss",
    "M/d/yyyy H:mm",
    "M/d/yyyy h:mm a",
    "yyyy-MM-dd",
)


def is_in_valid_range(measure: str) -> Column:
    """Return whether a measure is within its valid range (inclusive), or null if it is null."""
    return col(measure).between(*VALID_RANGES[measure])


def build_visit_checks() -> dict[str, Column]:
    """Map each data quality check's name to its failure condition on a prepared visit."""
    return {
        "missing_hospital": isnull("hospital_id"),
        "bad_date": isnull("visit_datetime"),
        "future_date": col("visit_datetime") > col("recorded_at"),
        "wait_range": ~is_in_valid_range(WAIT),
        "satisfaction_range": ~is_in_valid_range(SATISFACTION),
        "nurse_ratio_range": ~is_in_valid_range(NURSE_RATIO),
        "unknown_outcome": ~col("patient_outcome").isin(*KNOWN_OUTCOMES),
    }


def validate_visits(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate raw visits and split them into valid rows and invalid rows with ``reasons``.

    Null measures and outcomes pass validation. Raises ``SchemaError`` if a column is missing or has
    the wrong type.
    """
    checks = build_visit_checks()
    visits = prepare_visits(enforce_schema(raw_df, "ed_visits"))
    is_invalid = greatest(*checks.values())
    return (
        visits.where(~is_invalid).select(*raw_df.columns).distinct(),
        visits.where(is_invalid)
        .select(*raw_df.columns, reasons(checks).alias("reasons"))
        .distinct(),
    )


def parse_visit_dates(raw_df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Parse each visit's date with the first matching format and log the unparseable count."""
    parse_result = parse_time_with_formats("visit_date", date_formats)
    dates_df = checkpoint(
        computed_once(
            raw_df.select("visit_id", "visit_date").distinct(), "reading", parse_result
        )
        .select("visit_id", "visit_date", "reading.*")
        .withColumnsRenamed({"layout": "date_layout", "time": "visit_datetime"})
    )
    unparsed_df = dates_df.where(isnotnull("visit_date") & isnull("date_layout"))
    logger.info("unread_dates=%d", unparsed_df.count())
    return dates_df


def declared_date_layouts(
    spark: SparkSession,
    data_dir: str,
    date_formats: Sequence[str] = DEFAULT_DATE_LAYOUTS,
) -> DataFrame:
    """Read the visits and parse each date with the first matching format in ``date_formats``."""
    return parse_visit_dates(read_table(spark, data_dir, "ed_visits"), date_formats)


def visit_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the clean and quarantine tables, and return quarantined visits with their reasons."""
    output_dir = resolve_output_folder(spark, output)
    valid_df, invalid_df = validate_visits(read_table(spark, data_dir, "ed_visits"))
    write_tasks = (
        partial(write_parquet, valid_df, output_dir, "clean_visits"),
        partial(write_parquet, invalid_df, output_dir, "quarantined_visits"),
    )
    _, quarantine_df = run_concurrently(spark, write_tasks)
    return quarantine_df.select("visit_id", "hospital_id", "reasons")
