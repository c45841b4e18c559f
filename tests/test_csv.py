"""Test CSV reading and writing against Python's csv module and with round trips."""

import csv
import io
import math
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from signalwatch.sources.csv_files import (
    METRIC_COLUMNS,
    VISIT_COLUMNS,
    with_decimal_parsers,
    explode_records,
    parse_records,
    scan_records,
    split_files,
)
from signalwatch.sources.reports import read_csv, write_csv, write_summary_csv
from signalwatch.sources.tables import SchemaError
from tests.comparison import assert_same_rows

FILE_SCHEMA = "file_id long, file_text string"


def to_csv(records: list[list[str]], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def test_records_and_fields_round_trip_with_any_quoting(spark):
    rng = random.Random(0)

    def random_field() -> str:
        return "".join(
            rng.choices(
                ["a", "痛", "😀", " ", ",", '"', "\n", "\r\n", "\\"], k=rng.randrange(5)
            )
        )

    records_by_file = [
        [[random_field() for _ in range(rng.randint(1, 4))] for _ in range(8)]
        for _ in range(100)
    ]
    files = [
        (
            file_id,
            to_csv(
                records,
                quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
                lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
            ),
        )
        for file_id, records in enumerate(records_by_file)
    ]
    actual_df = explode_records(
        split_files(spark.createDataFrame(files, FILE_SCHEMA))
    ).select("file_id", "record_no", "fields")
    expected = [
        (file_id, *record)
        for file_id, records in enumerate(records_by_file)
        for record in enumerate(records)
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_large_file_is_split_across_partitions_and_keeps_record_numbers(spark):
    records = [
        [str(index), 'two\r\n\r\n"lines"' * (index % 2)] for index in range(30_001)
    ]
    text = to_csv(records, lineterminator="\r\n\n") + "\n" * 100_000
    records_df = explode_records(
        split_files(spark.createDataFrame([(1, text)], FILE_SCHEMA))
    )
    assert_same_rows(
        records_df.select("record_no", "fields").collect(), enumerate(records)
    )
    assert records_df.select(spark_partition_id()).distinct().count() > 1


def test_unescaped_quote_does_not_affect_other_records(spark):
    files_df = spark.createDataFrame([(1, 'a,b\n1,5" cut\n2,"x"\n')], FILE_SCHEMA)
    fields = [row.fields for row in explode_records(split_files(files_df)).collect()]
    assert fields == [["a", "b"], ["1", '5" cut'], ["2", "x"]]


def test_decimal_parsing_is_opt_in(spark):
    text = "requests,errors,total_latency_ms\n1e2,0,7.5"
    files_df = split_files(spark.createDataFrame([(1, text)], FILE_SCHEMA))
    assert parse_records(files_df, METRIC_COLUMNS).first().reject_reason == "bad_number"
    record = parse_records(files_df, with_decimal_parsers(METRIC_COLUMNS)).first()
    assert (record.requests, record.total_latency_ms, record.reject_reason) == (
        100,
        7.5,
        None,
    )


def test_long_quoted_field_is_not_truncated(spark):
    note = 'a "b",\n' * 100_000
    text = to_csv(
        [[column.title for column in VISIT_COLUMNS], ["", "", "1", "2", "3", note]]
    )
    files_df = split_files(spark.createDataFrame([(1, text)], FILE_SCHEMA))
    (record,) = parse_records(files_df, VISIT_COLUMNS).collect()
    assert (record.visit_note, record.reject_reason) == (note, None)


@pytest.mark.parametrize("on_disk", [False, True])
@pytest.mark.parametrize("quoted", ["a,b", "a\r\n\r\nb"])
def test_all_readers_reject_the_same_records(spark, tmp_path, on_disk, quoted):
    # Synthetic test data with deliberately malformed records.
    lines = [
        "errors,by,total_latency_ms,requests",
        f'1,"{quoted}",20,"10"',
        "",
        ",,,",
        "1,2",
        "1,2,3,4,5",
        "1,,2, 3",
        "x,,1,1",
    ]
    text = "\N{BYTE ORDER MARK}" + "\r\n".join(lines)
    if on_disk:
        (tmp_path / "metrics.csv").write_text(text)
        records_df = scan_records(spark, str(tmp_path), METRIC_COLUMNS)
    else:
        files_df = spark.createDataFrame([(1, text)], FILE_SCHEMA)
        records_df = parse_records(split_files(files_df), METRIC_COLUMNS)
    rows = records_df.orderBy("record_no").collect()
    assert [row.reject_reason for row in rows] == [
        None,
        None,
        "field_count",
        "field_count",
        "bad_number",
        "bad_number",
    ]
    assert [(row.requests, row.errors, row.total_latency_ms) for row in rows[:2]] == [
        (10, 1, 20),
        (None, None, None),
    ]


def test_scan_records_supports_per_file_headers(spark, tmp_path):
    header = "requests,errors,total_latency_ms"
    files = {
        "a [1] 100%.csv": f"\n{header}\n1,2,3\n{header}\n4,5,6\n",
        "b.csv": '"errors","note","requests","total_latency_ms"\n8,"x\ny",7,9\n',
        "c.csv": f"{header.upper()}\n1,1,1\n{header}\n",
        "d.csv": f"{header},errors\n1,1,1,1\n",
        "e.csv": header,
        "f.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    records_df = scan_records(spark, str(tmp_path), METRIC_COLUMNS).orderBy(
        "file_id", "record_no"
    )
    assert [row.reject_reason or tuple(row[2:5]) for row in records_df.collect()] == [
        (1, 2, 3),
        "bad_number",
        (4, 5, 6),
        (7, 8, 9),
        *["bad_header"] * 3,
    ]


def test_scan_records_preserves_record_order_across_partitions(spark, tmp_path):
    body = "".join(f"{index},0,0\n" for index in range(500_000))
    (tmp_path / "metrics.csv").write_text(f"requests,errors,total_latency_ms\n{body}")
    records_df = scan_records(spark, str(tmp_path), METRIC_COLUMNS)
    assert records_df.rdd.getNumPartitions() > 1
    assert records_df.orderBy("record_no").toArrow()["requests"].to_pylist() == list(
        range(500_000)
    )


def test_shared_header_with_missing_column_raises_schema_error(spark, tmp_path):
    (tmp_path / "metrics.csv").write_text("requests,Errors,total_latency_ms\n1,2,3\n")
    with pytest.raises(SchemaError, match="no header .* requests, errors"):
        scan_records(spark, str(tmp_path), METRIC_COLUMNS)


def test_reports_round_trip(spark, output):
    rows = [
        (2**63 - 1, 0.1 + 0.2, ' a, "b" ', datetime(2024, 3, 10, 2, 30, 0, 123456)),
        (-1, math.nan, "Öst", None),
        (None, -math.inf, None, datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(
        rows, "whole long, real double, text string, time timestamp_ntz"
    )
    assert_same_rows(write_csv(df, output, "report").collect(), rows)


def test_summary_is_a_single_file_and_overwrites_only_previous_summary(spark, output):
    write_summary_csv(spark.range(5), output, "summary")
    unrelated_file = Path(output, "notes.txt")
    unrelated_file.write_text("kept")
    write_summary_csv(spark.range(2), output, "summary")
    (summary_file,) = Path(output, "summary").glob("*.csv")
    assert summary_file.read_text().split() == ["id", "0", "1"]
    assert unrelated_file.exists()


def test_schema_inference_reads_integers_as_bigint(spark, tmp_path):
    (tmp_path / "any.csv").write_text("wait (min.),rate,name\n1,0.5,a\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("wait (min.)", "bigint"),
        ("rate", "double"),
        ("name", "string"),
    ]
