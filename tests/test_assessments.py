"""Test the two monitoring jobs on small inputs with hand-computed expected results."""

import csv
import io
import logging
import math
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from signalwatch.catalog import discover_jobs
from signalwatch.cli import main
from signalwatch.plans.emergency import dashboard
from signalwatch.plans.emergency.assessment import ed_assessment, hospital_assessment
from signalwatch.plans.emergency.run import ed_monitoring_run
from signalwatch.plans.emergency.scoring import rolling_signals
from signalwatch.plans.emergency.status import hospital_kpi_board, kpi_snapshot
from signalwatch.plans.services.assessment import (
    system_assessment,
    system_assessment_extended,
)
from signalwatch.sources.csv_files import VISIT_COLUMNS
from signalwatch.sources.reports import read_csv
from tests.comparison import assert_same_rows
from tests.odd_tables import LWBS, generate_edge_case_tables

START = datetime(2024, 1, 1)
METRICS_CSV = "requests,errors,total_latency_ms\n100,5,4000\n100,6,1000\n100,0,4100\n100,,5000\n100,,1000\n"


def visits(
    waits, satisfaction=3, nurses=3, outcome="Discharged", hospital=1
) -> list[dict]:
    """Build one visit per hour. `satisfaction` and `nurses` are scalars or per-visit lists."""

    def value_at(values, index):
        return values[index] if isinstance(values, list) else values

    return [
        {
            "visit_id": hospital * 10_000 + index,
            "hospital_id": hospital,
            "visit_date": str(START + timedelta(hours=index)),
            "total_wait_time_min": wait,
            "patient_satisfaction": value_at(satisfaction, index),
            "nurse_to_patient_ratio": value_at(nurses, index),
            "patient_outcome": outcome,
        }
        for index, wait in enumerate(waits)
    ]


def read_report(report_dir: Path) -> list[dict]:
    return [
        row
        for part_file in sorted(report_dir.glob("*.csv"))
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_system_assessment_averages_ratios_and_logs_counts(spark, tables, caplog):
    data_dir = tables(metric_files=[{"file_id": 1, "file_text": f"{METRICS_CSV}1,2\n"}])
    with caplog.at_level(logging.INFO, "signalwatch"):
        (row,) = system_assessment_extended(spark, data_dir).collect()
    assert tuple(row) == pytest.approx(
        (100, 11 / 3, 0.11 / 3, 30.2, (20 + 100 / 6) / 2, "STABLE")
    )
    assert "loaded_records=5, skipped_records=1, anomalous_records=3" in caplog.text


def test_zero_request_record_marks_system_degraded(spark, tables):
    (row,) = system_assessment(
        spark, tables(metric_files=[{"file_id": 1, "file_text": f"{METRICS_CSV}0,0,0"}])
    ).collect()
    assert math.isnan(row.avg_error_rate)
    assert row.system_state == "DEGRADED"


@pytest.mark.parametrize(("errors", "state"), [(0, "STABLE"), (1, "DEGRADED")])
def test_mean_equal_to_threshold_is_not_a_breach(spark, tables, errors, state):
    text = f"requests,errors,total_latency_ms\n100,5,0\n100,5,0\n{10**10},{5 * 10**8 + errors},0"
    data_dir = tables(metric_files=[{"file_id": 1, "file_text": text}])
    assert system_assessment(spark, data_dir).first().system_state == state


def test_hospital_assessment_derives_system_state_for_each_scenario(spark, tables):
    cases = [
        ({"waits": [120] * 12}, (0, "STABLE")),
        ({"waits": [121] * 12}, (1, "WARNING")),
        ({"waits": [121] * 11 + [0]}, (1, "STABLE")),
        ({"waits": [121, 121, None] + [121] * 9}, (1, "WARNING")),
        ({"waits": [121] * 12, "satisfaction": 2}, (2, "CRITICAL")),
        (
            {"waits": [138] * 12, "satisfaction": 2, "nurses": 2, "outcome": LWBS},
            (4, "CRITICAL"),
        ),
        ({"waits": [130] * 10 + [0], "nurses": [3] * 10 + [1]}, (1, "CRITICAL")),
        (
            {"waits": [138] * 9, "satisfaction": 2, "nurses": 2, "outcome": LWBS},
            (None, "STABLE"),
        ),
    ]
    data_dir = tables(
        ed_visits=[
            row
            for hospital_id, (case, _) in enumerate(cases)
            for row in visits(**case, hospital=hospital_id)
        ]
    )
    actual_df = (
        hospital_assessment(spark, data_dir)
        .orderBy("hospital_id")
        .select("max_anomaly_count", "system_state")
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        expected for _, expected in cases
    ]


def test_ed_assessment_writes_report_and_logs_counts(spark, tables, output, caplog):
    with caplog.at_level(logging.INFO, "signalwatch"):
        ed_assessment(spark, tables(ed_visits=visits([121] * 12)), output)
    assert [
        row["system_state"] for row in read_report(Path(output, "ed_assessment"))
    ] == ["WARNING"]
    assert "loaded_rows=12, anomalous_rows=3" in caplog.text


def test_rolling_window_requires_ten_rows_and_slides_after_fifty(spark, tables):
    rows = (
        rolling_signals(spark, tables(ed_visits=visits(range(1, 61))))
        .orderBy("row_index")
        .collect()
    )
    boundary_rows = [rows[index] for index in (8, 9, 49, 59)]
    assert [row.rolling_avg_wait_time for row in boundary_rows] == [
        None,
        5.5,
        25.5,
        35.5,
    ]
    assert [row.rolling_std_wait_time for row in boundary_rows] == pytest.approx(
        [None, 3.027650, 14.577380, 14.577380]
    )


def test_kpi_snapshot_returns_formatted_cards(spark, tables):
    cards_df = kpi_snapshot(
        spark, tables(ed_visits=visits([81] * 9 + [82] * 3, satisfaction=2))
    )
    assert [tuple(card) for card in cards_df.collect()] == [
        ("Rolling Wait Time", "81.2 min", "Threshold: 120", "green"),
        ("Rolling Satisfaction", "2.00", "Warn: 2.8 | Crit: 2.5", "red"),
        ("Current Anomaly Level", "1", "Combined active signals", "gold"),
        ("System State", "WARNING", "Current overall status", "orange"),
    ]


def test_finds_latest_status_despite_any_number_of_trailing_nulls(spark, tables):
    trailing_null_counts = {1: 0, 2: 100, 3: 241, 4: 260, 5: 900}
    rows = [
        row
        for hospital_id, null_count in trailing_null_counts.items()
        for row in visits(
            range(100 + null_count),
            satisfaction=[3] * 100 + [None] * null_count,
            hospital=hospital_id,
        )
    ]
    board_df = hospital_kpi_board(
        spark,
        tables(ed_visits=rows + visits(range(400), satisfaction=None, hospital=6)),
    )
    assert dict(board_df.select("hospital_id", "rolling_avg_wait_time").collect()) == {
        1: 74.5
    } | dict.fromkeys((2, 3, 4, 5), 114.5)
    longest_gap_rows = [row for row in rows if row["hospital_id"] == 5]
    assert (
        kpi_snapshot(spark, tables(ed_visits=longest_gap_rows)).first().value_text
        == "114.5 min"
    )


@pytest.mark.parametrize(("scored", "labels"), [(5, 5), (15, 15), (17, 9)])
def test_alert_timeline_tick_label_count(spark, tables, scored, labels):
    timeline_df = dashboard.alert_timeline(
        spark, tables(ed_visits=visits([1] * (9 + scored)))
    )
    assert timeline_df.where("tick_label IS NOT NULL").count() == labels


def test_critical_visit_starts_spans_in_both_tiers_unless_it_is_last(spark, tables):
    data_dir = tables(
        ed_visits=visits([1] * 13, satisfaction=[3] * 8 + [2, 2, 1, 0, 0])
    )
    spans_df = dashboard.tiered_alert_spans(spark, data_dir).select(
        "row_index", "tier", "rolling_avg_satisfaction"
    )
    assert sorted(spans_df.collect()) == [
        (1, "warning", 2.64),
        (2, "critical", 2.42),
        (2, "warning", 2.42),
    ]


def test_rolling_monitoring_is_sorted_by_time_across_part_files(
    spark, sample_dir, output
):
    written_df = dashboard.rolling_monitoring(spark, sample_dir, output)
    timestamps = [
        row["visit_datetime"] for row in read_report(Path(output, "rolling_monitoring"))
    ]
    assert len(written_df.inputFiles()) > 1
    assert timestamps == sorted(timestamps)
    assert len(timestamps) == written_df.count()


def test_output_is_partitioned_by_hospital_and_rerun_drops_stale_partitions(
    spark, tables, output
):
    dashboard.hospital_rolling_monitoring(
        spark, tables(ed_visits=visits([1] * 12)), output
    )
    data_dir = tables(
        ed_visits=visits([1] * 11, hospital=2) + visits([1] * 15, hospital=3)
    )
    dashboard.hospital_rolling_monitoring(spark, data_dir, output)
    partition_dirs = Path(output, "hospital_rolling_monitoring").glob("hospital_id=*")
    assert {
        path.name: spark.read.parquet(str(path)).count() for path in partition_dirs
    } == {
        "hospital_id=2": 2,
        "hospital_id=3": 6,
    }


def test_full_run_output_matches_individual_jobs(spark, tables, output, block_rows):
    block_rows(150)
    rows = sorted(
        generate_edge_case_tables()["ed_visits"], key=lambda row: row["visit_id"]
    )
    files = []
    for start in range(0, len(rows), 100):
        buffer = io.StringIO()
        writer = csv.writer(buffer)
        writer.writerow(column.title for column in VISIT_COLUMNS)
        for row in rows[start : start + 100]:
            writer.writerow(row[column.name] for column in VISIT_COLUMNS)
        files.append({"file_id": start, "file_text": buffer.getvalue()})
    data_dir = tables(ed_visits=rows, visit_files=files)

    ed_monitoring_run(spark, tables(visit_files=files[:1]), output)
    for name, row_count, _ in ed_monitoring_run(spark, data_dir, output).collect():
        expected_df = discover_jobs()[name](spark, data_dir)
        written_rows = read_csv(spark, f"{output}/{name}", expected_df.schema).collect()
        assert len(written_rows) == row_count
        assert_same_rows(written_rows, expected_df.collect())


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_assess_services(self, tmp_path, output):
        input_path = tmp_path / "metrics.csv"
        input_path.write_text(METRICS_CSV)
        main(["assess-services", str(input_path), output, "--max-avg-latency-ms", "30"])
        (row,) = read_report(Path(output, "system_assessment"))
        assert (row["avg_latency_ms"], row["system_state"]) == ("30.2", "DEGRADED")

    def test_single_value_just_above_threshold_is_degraded(self, tmp_path, output):
        input_path = tmp_path / "metrics.csv"
        input_path.write_text(
            f"requests,errors,total_latency_ms\n{4 * 10**15},{2 * 10**14 + 1},0\n"
        )
        main(["assess-services", str(input_path), output])
        assert (
            read_report(Path(output, "system_assessment"))[0]["system_state"]
            == "DEGRADED"
        )

    def test_monitor_visits_tries_each_format_and_counts_unparsed_dates(
        self, tmp_path, output, caplog
    ):
        header = ",".join(column.title for column in VISIT_COLUMNS if column.required)
        dates = ["1/2/2024 3:04 pm", "2024-01-02 03:04:05.25", "yesterday", ""]
        input_path = tmp_path / "visits.csv"
        input_path.write_text(
            "\n".join([header, *(f"{date},Admitted,1,3,3" for date in dates)])
        )
        command = ["monitor-visits", str(input_path), output, "--min-values=1"]
        main(
            [
                *command,
                "--date-layout=M/d/yyyy h:mm a",
                "--date-layout=yyyy-MM-dd HH:mm:ss.SSS",
            ]
        )
        report_rows = read_report(Path(output, "rolling_monitoring"))
        assert [row["visit_datetime"] for row in report_rows] == [
            "2024-01-02T03:04:05.250000",
            "2024-01-02T15:04:00.000000",
        ]
        assert "unread_dates=1" in caplog.text
        with pytest.raises(SystemExit):
            main([*command, "--date-layout=yyyy-MM-dd HH:mm z"])

    @pytest.mark.parametrize("inferred", [False, True])
    def test_monitor_visits_breaks_ties_by_file_and_line(
        self, tmp_path, output, inferred
    ):
        header = ",".join(column.title for column in VISIT_COLUMNS if column.required)
        for name, waits in {"a.csv": [100, 200], "b.csv": [300, 0]}.items():
            records = [f"31/01/2024 08:00,Admitted,{wait},3,3" for wait in waits]
            (tmp_path / name).write_text("\n".join([header, *records]))
        options = ["--window-size=2", "--min-values=1"]
        if inferred:
            options += ["--infer-date-layout", "--fractions"]
        else:
            options += ["--date-layout=dd/MM/yyyy HH:mm"]
        main(["monitor-visits", str(tmp_path / "*.csv"), output, *options])
        reports = {
            report_dir.name: read_report(report_dir)
            for report_dir in Path(output).iterdir()
        }
        assert [
            row["rolling_avg_wait_time"] for row in reports["rolling_monitoring"]
        ] == [
            "100.0",
            "150.0",
            "250.0",
            "150.0",
        ]
        assert {name: len(rows) for name, rows in reports.items()} == {
            "ed_assessment": 1,
            "rolling_monitoring": 4,
            "kpi_snapshot": 4,
            "alert_timeline": 4,
            "alert_spans": 2,
            "tiered_alert_spans": 0,
            "binned_response": 4,
        }


def test_cli_lists_and_runs_jobs_by_name(spark, odd_dir, output, capsys):
    main(["list"])
    assert "service_assessment" in capsys.readouterr().out
    main(["run", "service_assessment", odd_dir, "--output", output])
    assert "system_state" in spark.read.parquet(f"{output}/service_assessment").columns
