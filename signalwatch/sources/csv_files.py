"""Parse and validate raw CSV exports whose headers and data quality vary between files.

Files on disk are grouped by header and read with Spark's CSV reader. Files stored as rows with
``file_id`` and ``file_text`` columns are parsed with Spark string functions. The format is RFC 4180
with LF or CRLF line endings; a leading byte-order mark and empty lines are ignored.
"""

import csv
import operator
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substr,
    transform,
    when,
)

from signalwatch.sources.reports import CSV_DIALECT
from signalwatch.sources.tables import SchemaError, read_table
from signalwatch.tuning import (
    computed_once,
    repartition_if_needed,
    row_index_in_partition,
)

# A quote opens a multiline value only at the start of a field, so a stray quote does not corrupt
# other records. Possessive quantifiers keep matching linear and avoid stack overflow on long fields.
_RECORD_PATTERN = r'(?:[^"\r\n]++|(?<![^,\n])(?:"[^"]*+")++|"|\r(?!\n))++'
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Files above this size are split into chunks by record count so tasks can parse them in parallel.
_LARGE_FILE_BYTES = 200_000
_RECORDS_PER_CHUNK = 2_000
_CHUNK_PATTERN = (
    rf"(?:(?:\r?\n)*+{_RECORD_PATTERN}){{1,{_RECORDS_PER_CHUNK}}}+|[\r\n]++"
)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a long; null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional fraction and exponent as a double; null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


@dataclass(frozen=True)
class CsvColumn:
    """A CSV column definition: exact header name, output name and optional numeric parser."""

    title: str
    name: str
    parse: Callable[[Column], Column] | None = None
    required: bool = True


METRIC_COLUMNS = (
    CsvColumn("requests", "requests", parse_integer),
    CsvColumn("errors", "errors", parse_integer),
    CsvColumn("total_latency_ms", "total_latency_ms", parse_integer),
)

VISIT_COLUMNS = (
    CsvColumn("Visit Date", "visit_date"),
    CsvColumn("Patient Outcome", "patient_outcome"),
    CsvColumn("Total Wait Time (min)", "total_wait_time_min", parse_integer),
    CsvColumn("Patient Satisfaction", "patient_satisfaction", parse_integer),
    CsvColumn("Nurse-to-Patient Ratio", "nurse_to_patient_ratio", parse_integer),
    CsvColumn("Notes", "visit_note", required=False),
)


def with_decimal_parsers(columns: tuple[CsvColumn, ...]) -> tuple[CsvColumn, ...]:
    """Return the column definitions with every numeric parser replaced by ``parse_decimal``."""
    return tuple(replace(c, parse=parse_decimal) if c.parse else c for c in columns)


def read_file_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table of CSV files and split them into chunks with ``split_files``."""
    return split_files(read_table(spark, data_dir, table))


def split_files(files: DataFrame) -> DataFrame:
    """Split freshly read files into chunks for ``explode_records`` and ``parse_records``.

    Most files produce a single chunk. Each chunk keeps its file's columns, with ``file_text``
    replaced by ``header`` (the parsed header fields), ``part_no`` and ``part_text``.
    """
    text = col("file_text")
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    files = computed_once(files, "file_text", without_bom)
    files = computed_once(
        files, "header", _split_fields(regexp_extract(text, _RECORD_PATTERN, 0))
    )
    is_large = octet_length(text) > _LARGE_FILE_BYTES
    chunk_texts = when(
        is_large, regexp_extract_all(text, lit(_CHUNK_PATTERN), 0)
    ).otherwise(array(text))
    chunks = files.select(
        "*", posexplode(chunk_texts).alias("part_no", "part_text")
    ).drop("file_text")
    return repartition_if_needed(chunks, "file_id", "part_no")


def explode_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per record, with ``record_no``, ``record_text`` and ``fields``.

    The header is record 0, so a header-only file still produces a row.
    """
    record_texts = regexp_extract_all("part_text", lit(_RECORD_PATTERN), 0)
    record_no = col("part_no").cast("long") * _RECORDS_PER_CHUNK + col("record_no")
    records = chunks.select(
        "*", posexplode(record_texts).alias("record_no", "record_text")
    )
    records = records.withColumn("record_no", record_no).drop("part_no", "part_text")
    return computed_once(records, "fields", _split_fields(col("record_text")))


def header_contains_once(header_name: str) -> Column:
    """Check whether ``header_name`` appears exactly once in ``header``."""
    return array_size("header") - array_size(array_remove("header", header_name)) == 1


def header_index(header_name: str) -> Column:
    """Return the first zero-based index of ``header_name`` in ``header``, or -1 if missing."""
    return (array_position("header", header_name) - 1).cast("int")


def field_at(index: Column) -> Column:
    """Return the record's field at ``index``, or null if it is empty or missing."""
    field = get("fields", index)
    return when(field != "", field)


def parse_records(
    chunks: DataFrame, columns: tuple[CsvColumn, ...], keep_headers: bool = False
) -> DataFrame:
    """Parse chunks into typed rows, with file-level columns, ``record_no`` and ``record_text``.

    ``reject_reason`` is the first validation error: ``bad_header`` if a required column is missing
    or duplicated in the header, ``field_count`` if the record and header differ in field count, or
    ``bad_number`` if a numeric field cannot be parsed. It is null for valid records. All parsed
    values of a rejected record are null. With ``keep_headers``, headers are included as record 0.
    """
    is_header_valid = reduce(
        operator.and_, (header_contains_once(c.title) for c in columns if c.required)
    )
    layout = struct(
        is_header_valid.alias("fits"),
        array_size("header").alias("width"),
        array(*(header_index(column.title) for column in columns)).alias("places"),
    )
    records = explode_records(computed_once(chunks, "_layout", layout))
    if not keep_headers:
        records = records.where(col("record_no") > 0)

    raw_values = {
        column: field_at(get("_layout.places", index))
        for index, column in enumerate(columns)
    }
    field_count_mismatch = array_size("fields") != col("_layout.width")
    layout_error = when(~col("_layout.fits"), "bad_header").when(
        field_count_mismatch, "field_count"
    )
    file_columns = [
        name
        for name in chunks.columns
        if name not in ("header", "part_no", "part_text")
    ]
    return _cast_and_validate(
        records, raw_values, layout_error, [*file_columns, "record_no", "record_text"]
    )


def scan_records(
    spark: SparkSession, path: str, columns: tuple[CsvColumn, ...]
) -> DataFrame:
    """Like ``parse_records``, but read files of any size from a directory, glob or single path.

    Files are grouped by header, and each group is streamed through Spark's CSV reader. A file can
    be split across tasks unless its quoted fields contain line breaks. ``file_id`` is the file
    path, and ``record_no`` preserves the order within a file but is not consecutive. Raises
    ``SchemaError`` if no file has a valid header.
    """
    paths_by_layout: dict[tuple, list[str]] = defaultdict(list)
    for file_uri, header, multi_line in _detect_file_layouts(
        spark, path, columns
    ).toLocalIterator():
        header_names = tuple(next(csv.reader([header or ""])))
        is_header_valid = all(
            header_names.count(column.title) == 1
            for column in columns
            if column.required
        )
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_uri))
        paths_by_layout[header_names if is_header_valid else (), multi_line].append(
            escaped_path
        )
    if not any(header_names for header_names, _ in paths_by_layout):
        required = ", ".join(column.title for column in columns if column.required)
        raise SchemaError(
            f"no header in {path} names each of these exactly once: {required}"
        )
    scans = (
        _scan_group(spark, paths, *layout, columns)
        for layout, paths in paths_by_layout.items()
    )
    return reduce(DataFrame.union, scans)


def _detect_file_layouts(
    spark: SparkSession, path: str, columns: tuple[CsvColumn, ...]
) -> DataFrame:
    """Return each file's candidate header, if any, and whether it has multiline quoted fields."""
    line = col("value")
    has_required_names = reduce(
        operator.and_, (line.contains(c.title) for c in columns if c.required)
    )
    quote_count = octet_length(line) - octet_length(F.replace(line, lit('"')))
    return (
        spark.read.text(path)
        .select("_metadata.file_path", "_metadata.file_block_start", line)
        .withColumn("place", row_index_in_partition())
        .where(line != "")
        .groupBy(
            "file_path",
            "file_block_start",
            when(has_required_names, line).alias("header"),
        )
        .agg(
            F.min("place").alias("place"),
            bool_or(quote_count % 2 == 1).alias("open_quote"),
        )
        .groupBy("file_path")
        .agg(
            min_by("header", struct("file_block_start", "place")), bool_or("open_quote")
        )
    )


def _scan_group(
    spark: SparkSession,
    paths: list[str],
    header_names: tuple[str, ...],
    multi_line: bool,
    columns: tuple[CsvColumn, ...],
) -> DataFrame:
    """Read files that share a header. Empty ``header_names`` indicates an invalid header."""
    field_names = [f"_field_{index}" for index in range(max(len(header_names), 1))]
    schema = ", ".join(f"{name} string" for name in (*field_names, "_corrupt_record"))
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=multi_line, columnPruning=False
    )
    records = reader.csv(paths, schema=schema).withColumns(
        {
            "file_id": col("_metadata.file_path"),
            "record_no": col("_metadata.file_block_start") + row_index_in_partition(),
        }
    )
    null_string = lit(None).cast("string")
    fields_by_header = dict(zip(header_names, map(col, field_names)))
    raw_values = {
        column: fields_by_header.get(column.title, null_string) for column in columns
    }
    layout_error = (
        when(isnotnull("_corrupt_record"), "field_count")
        if header_names
        else lit("bad_header")
    )
    return _cast_and_validate(
        records, raw_values, layout_error, ["file_id", "record_no"]
    )


def _cast_and_validate(
    records: DataFrame,
    raw_values: dict[CsvColumn, Column],
    layout_error: Column,
    passthrough_columns: list[str],
) -> DataFrame:
    """Return ``passthrough_columns``, the cast and renamed values, and ``reject_reason``."""
    numeric_columns = []
    values = {}
    errors = [layout_error]
    for column, text in raw_values.items():
        values[column.name] = col(f"_numbers.{column.name}") if column.parse else text
        if column.parse:
            numeric_columns.append(column.parse(text).alias(column.name))
            errors.append(
                when(text.isNotNull() & values[column.name].isNull(), "bad_number")
            )
    records = computed_once(records, "_numbers", struct(*numeric_columns))
    records = computed_once(records, "reject_reason", coalesce(*errors))
    is_valid = isnull("reject_reason")
    typed_columns = (
        when(is_valid, value).alias(name) for name, value in values.items()
    )
    return records.select(*passthrough_columns, *typed_columns, "reject_reason")


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records have no quotes and use a plain split."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    plain_fields = split(record, ",")
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)
