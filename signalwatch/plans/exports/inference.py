"""Per-file type and date format inference, to detect and handle schema drift in CSV exports.

Inference uses every record whose field count matches the header, without sampling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from signalwatch.functions.times import STANDARD_TIME_FORMAT, parse_time
from signalwatch.sources.csv_files import (
    explode_records,
    field_at,
    header_contains_once,
    header_index,
    parse_decimal,
    parse_integer,
    read_file_table,
)
from signalwatch.tuning import materialize_lookup_table

# Date formats used by exporters, in priority order: the earlier format wins a tie.
DATE_LAYOUTS = (
    STANDARD_TIME_FORMAT,
    "yyyy-MM-dd'T'HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    "MM/dd/yyyy HH:mm",
    "yyyy-MM-dd",
)

_WIDENING_TYPES = ["bigint", "double", "string"]


def infer_column_types(
    file_parts: DataFrame, keys: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Infer the narrowest type of each column in each file, and count its values and nulls.

    A column with no values defaults to string.
    """
    value = col("value")
    is_data = col("record_no") > 0
    has_value = is_data & (value != "")
    type_index = (
        when(parse_integer(value).isNotNull(), 0)
        .when(parse_decimal(value).isNotNull(), 1)
        .otherwise(2)
    )
    widest_type = get(lit(_WIDENING_TYPES), F.max(when(has_value, type_index)))
    column_keys = [
        col("column_index").cast("long"),
        get("header", "column_index").alias("column_name"),
    ]
    return (
        _filter_complete_records(file_parts)
        .select(
            *keys,
            "header",
            "record_no",
            posexplode("fields").alias("column_index", "value"),
        )
        .groupBy(*keys, *column_keys)
        .agg(
            coalesce(widest_type, lit("string")).alias("inferred_type"),
            count_if(has_value).alias("value_count"),
            count_if(is_data & ~has_value).alias("null_count"),
        )
    )


def infer_date_layouts(
    records: DataFrame, date_column: str, formats: Sequence[str] = DATE_LAYOUTS
) -> DataFrame:
    """Infer the format that parses the most dates per ``file_id``, with counts and date range."""

    def build_format_stats(index: int) -> Column:
        time_column = f"time_{index}"
        return struct(
            count(time_column).alias("parsed"),
            lit(-index).alias("preference"),
            lit(formats[index]).alias("layout"),
            F.min(time_column).alias("first"),
            F.max(time_column).alias("last"),
        )

    parsed_times = {
        f"time_{index}": parse_time(date_column, fmt)
        for index, fmt in enumerate(formats)
    }
    best_match = array_max(array(*map(build_format_stats, range(len(formats)))))
    return (
        records.withColumns(parsed_times)
        .groupBy("file_id")
        .agg(count(date_column).alias("dates"), best_match.alias("best"))
        .select(
            "file_id",
            when(col("best.parsed") > 0, col("best.layout")).alias("date_layout"),
            col("best.parsed").alias("parsed_count"),
            (col("dates") - col("best.parsed")).alias("failed_count"),
            col("best.first").alias("first_visit"),
            col("best.last").alias("last_visit"),
        )
    )


def standardise_dates(
    records: DataFrame, date_column: str, formats: Sequence[str] = DATE_LAYOUTS
) -> DataFrame:
    """Convert dates from their file's inferred ``date_layout`` to the standard format.

    Dates that do not match the inferred format become null.
    """
    file_formats = infer_date_layouts(records, date_column, formats).select(
        "file_id", "date_layout"
    )
    parsed_times = (
        when(col("date_layout") == fmt, parse_time(date_column, fmt)) for fmt in formats
    )
    return records.join(materialize_lookup_table(file_formats), "file_id").withColumn(
        date_column, coalesce(*parsed_times).cast("string")
    )


def _filter_complete_records(file_parts: DataFrame) -> DataFrame:
    """Return records whose field count matches the header.

    The header row is included so that files with no data rows are still reported.
    """
    return explode_records(file_parts).where(
        array_size("fields") == array_size("header")
    )


def _extract_visit_dates(
    file_parts: DataFrame, column_name: str = "Visit Date"
) -> DataFrame:
    """Extract each record's ``visit_date`` from files that have ``column_name`` exactly once."""
    visit_date = when(col("record_no") > 0, field_at(header_index(column_name)))
    records = _filter_complete_records(
        file_parts.where(header_contains_once(column_name))
    )
    return records.select("file_id", "record_no", visit_date.alias("visit_date"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every metric and visit export."""
    metric_files, visit_files = (
        read_file_table(spark, data_dir, table).withColumn("source_table", lit(table))
        for table in ("metric_files", "visit_files")
    )
    all_files = metric_files.unionByName(visit_files, allowMissingColumns=True)
    return infer_column_types(all_files, ["source_table", "file_id"])


def date_layout_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the date format of every visit export and count the dates that match it."""
    dates = _extract_visit_dates(read_file_table(spark, data_dir, "visit_files"))
    return infer_date_layouts(dates, "visit_date")


def visit_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every exported visit date from its file's format to the standard format."""
    dates = _extract_visit_dates(read_file_table(spark, data_dir, "visit_files"))
    return standardise_dates(dates.where(col("record_no") > 0), "visit_date")
