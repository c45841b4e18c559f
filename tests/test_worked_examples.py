"""Tests on small inputs with hand-computed results, mostly covering each rule's boundaries."""

import math
from datetime import date, datetime, timedelta

import pytest

from signalwatch.catalog import discover_jobs
from tests.comparison import assert_same_rows

JOBS = discover_jobs()
MONDAY = datetime(2024, 3, 4)
MINUTES_PER_DAY = 24 * 60
LWBS = "Left Without Being Seen"


def at_minute(minute: float) -> datetime:
    return MONDAY + timedelta(minutes=minute)


def visit(
    minute, wait=10, satisfaction=3, nurses=3, outcome="Admitted", hospital=1
) -> dict:
    return {
        "hospital_id": hospital,
        "visit_date": None if minute is None else str(at_minute(minute)),
        "total_wait_time_min": wait,
        "patient_satisfaction": satisfaction,
        "nurse_to_patient_ratio": nurses,
        "patient_outcome": outcome,
        "recorded_at": at_minute(100 * MINUTES_PER_DAY),
    }


def observation(
    minute, requests=100, errors=0, latency=1000, service=1, delay=0
) -> dict:
    return {
        "service_id": service,
        "observed_at": at_minute(minute),
        "interval_seconds": 10,
        "requests": requests,
        "errors": errors,
        "total_latency_ms": latency,
        "received_at": at_minute(minute + delay),
    }


@pytest.fixture
def expect(spark, tables):
    """Return a helper that checks a job's output. Input IDs default to the zero-based row index."""
    id_columns = {
        "ed_visits": "visit_id",
        "system_metrics": "observation_id",
        "events": "event_id",
    }

    def assert_job_output(
        job: str, expected: list[tuple], **inputs: list[dict]
    ) -> None:
        inputs_with_ids = {
            table: [
                {id_columns.get(table, "id"): index} | row
                for index, row in enumerate(rows)
            ]
            for table, rows in inputs.items()
        }
        assert_same_rows(
            JOBS[job](spark, tables(**inputs_with_ids)).collect(), expected
        )

    return assert_job_output


class TestServices:
    def test_deployment_windows_include_start_and_exclude_end(self, expect):
        errors_by_minute = {
            -MINUTES_PER_DAY - 1: 90,
            -MINUTES_PER_DAY: 5,
            0: 6,
            MINUTES_PER_DAY - 1: 8,
            MINUTES_PER_DAY: 0,
        }
        expect(
            "deployment_impact",
            [
                (1, "before", 1, 1, 0.05, 10.0, "STABLE", True),
                (1, "after", 1, 2, 0.07, 10.0, "DEGRADED", True),
                (2, "before", 2, 0, None, None, None, False),
                (2, "after", 2, 0, None, None, None, False),
            ],
            system_metrics=[
                observation(minute, errors=n) for minute, n in errors_by_minute.items()
            ],
            deployments=[
                {"deployment_id": n, "service_id": n, "deployed_at": time}
                for n, time in ((1, MONDAY), (2, MONDAY), (3, None))
            ],
        )

    def test_exactly_six_hours_without_data_is_not_a_gap(self, expect):
        expect(
            "reporting_gaps",
            [
                (1, at_minute(360), at_minute(720.5), 21_630.0),
                (2, at_minute(360), None, 21_630.0),
            ],
            system_metrics=[
                *map(observation, (0, 360, 720.5)),
                observation(360, service=2),
                observation(360.5, service=3),
                observation(9_999, service=None),
            ],
        )

    def test_exactly_half_throughput_is_not_a_drop(self, expect):
        def make_observations(service_id: int, requests: list[int]) -> list[dict]:
            return [
                observation(minute, n, service=service_id)
                for minute, n in enumerate(requests)
            ]

        expect(
            "request_drops",
            [(10, 1, at_minute(10), 4.9, 10.0)],
            system_metrics=[
                *make_observations(1, [100] * 10 + [49]),
                *make_observations(2, [100] * 10 + [50]),
                *make_observations(3, [100] * 9 + [0]),
            ],
        )

    def test_reporting_gaps_and_idle_rows_do_not_end_degraded_period(self, expect):
        expect(
            "service_degraded_periods",
            [
                (
                    0,
                    1,
                    at_minute(0),
                    at_minute(MINUTES_PER_DAY + 1),
                    86_460.0,
                    2,
                    0.06,
                    41.0,
                ),
                (4, 1, at_minute(2 * MINUTES_PER_DAY), None, None, 1, 0.5, None),
            ],
            system_metrics=[
                observation(0, errors=6),
                observation(1, requests=0),
                observation(MINUTES_PER_DAY, latency=4100),
                observation(MINUTES_PER_DAY + 1, errors=5, latency=4000),
                observation(2 * MINUTES_PER_DAY, errors=50, latency=None),
            ],
        )

    def test_current_period_starts_at_baseline_end(self, expect):
        expect(
            "service_drift",
            [
                (1, "requests", 100.0, 119.0, 19.0, False),
                (1, "errors", 0.0, 1.0, 1.0, True),
                (1, "total_latency_ms", 1000.0, None, None, None),
            ],
            system_metrics=[
                observation(14 * MINUTES_PER_DAY - 1),
                observation(14 * MINUTES_PER_DAY, 119, 1, None),
            ],
        )

    def test_worst_services_rank_by_share_then_count_then_id(self, expect):
        errors = {1: [9, 0], 2: [9], 3: [9, 9], 4: [9], 5: [5]}
        expect(
            "worst_services_daily",
            [
                (MONDAY.date(), 1, 3, "pay", "shop", 2, 1.0),
                (MONDAY.date(), 2, 2, None, None, 1, 1.0),
                (MONDAY.date(), 3, 4, None, None, 1, 1.0),
                (MONDAY.date(), 4, 1, None, None, 1, 0.5),
            ],
            system_metrics=[
                observation(0, errors=n, service=s) for s in errors for n in errors[s]
            ],
            services=[{"service_id": 3, "service_name": "pay", "team_name": "shop"}],
        )

    def test_rollup_totals_average_over_observations_not_teams(self, expect):
        team_metrics = {
            "shop": (3, 0.0, 10.0, "STABLE"),
            None: (1, 0.16, 10.0, "DEGRADED"),
        }
        expect(
            "team_health_rollup",
            [
                *(
                    ("team_day", team, MONDAY.date(), *team_metrics[team])
                    for team in team_metrics
                ),
                *(("team", team, None, *team_metrics[team]) for team in team_metrics),
                ("day", None, MONDAY.date(), 4, 0.04, 10.0, "STABLE"),
                ("all", None, None, 4, 0.04, 10.0, "STABLE"),
            ],
            system_metrics=[
                *map(observation, range(3)),
                observation(0, errors=16, service=None),
            ],
            services=[{"service_id": 1, "service_name": "pay", "team_name": "shop"}],
        )

    def test_delay_of_exactly_two_hours_is_not_late(self, expect):
        expect(
            "metric_quality_report",
            [(1, 4, 3, 1, 1, 1, 1, 7230.0)],
            system_metrics=[
                observation(0, requests=0, errors=1, delay=120),
                observation(0, latency=None, delay=120.5),
                *[observation(0, delay=-1) | {"observation_id": 7}] * 2,
            ],
        )

    def test_errors_without_requests_are_anomalous_but_values_at_threshold_are_not(
        self, expect
    ):
        rows = [observation(0, errors=5, latency=4000), observation(1, 0, 2, None)]
        expect(
            "system_signals",
            [(0, 0.05, 40.0, 20.0, 10.0), (1, math.inf, None, 0.0, 0.0)],
            system_metrics=rows,
        )
        expect(
            "system_anomalies",
            [(1, 1, at_minute(1), math.inf, None, ["error_rate"])],
            system_metrics=rows,
        )

    def test_fleet_summary_excludes_invalid_observations(self, expect):
        expect(
            "service_monitoring_run",
            [
                (
                    1,
                    10,
                    1,
                    1,
                    at_minute(14 * MINUTES_PER_DAY),
                    0.01,
                    10.0,
                    ["errors"],
                    0.01,
                    10.0,
                    "STABLE",
                ),
                (None, 0, 1, 0, None, None, None, [], None, None, None),
            ],
            system_metrics=[
                *map(observation, range(9)),
                observation(14 * MINUTES_PER_DAY, errors=10),
                observation(15 * MINUTES_PER_DAY, errors=101),
                observation(0, service=None),
            ],
        )


class TestOtherSystems:
    RULES = [
        dict(
            rule_id=1,
            signal_name="load",
            denominator="supply",
            direction="above",
            threshold=2.0,
        ),
        dict(rule_id=2, signal_name="demand", direction="below", threshold=5.0),
    ]
    READINGS = [
        [("demand", 4.0), ("supply", 2.0), ("demand", 99.0)],
        [("demand", 5.0), ("supply", 1.0)],
        [("demand", 9.0), ("supply", 0.0)],
        [("demand", math.nan), ("SUPPLY", 1.0)],
    ]

    @pytest.mark.parametrize(
        ("job", "expected"),
        [
            (
                "rule_driven_anomalies",
                [
                    (0, 2, 7, None, "demand", 4.0, 5.0),
                    (1, 1, 7, None, "load", 5.0, 2.0),
                ],
            ),
            (
                "rule_driven_assessment",
                [(7, 1, 2, 3.5, True, "DEGRADED"), (7, 2, 3, 6.0, False, "DEGRADED")],
            ),
        ],
    )
    def test_rules_use_strict_thresholds_and_first_entry_per_metric(
        self, expect, job, expected
    ):
        expect(
            job,
            expected,
            signal_rules=[
                dict(r, system_kind="grid", numerator="demand") for r in self.RULES
            ],
            site_readings=[
                dict(
                    reading_id=reading_id,
                    site_id=7,
                    system_kind="grid",
                    readings=readings,
                )
                for reading_id, readings in [
                    *enumerate(self.READINGS),
                    (0, self.READINGS[0]),
                ]
            ],
        )

    @pytest.mark.parametrize(
        ("users", "trend"),
        [(52, "GROWING"), (51, "STABLE"), (49, "STABLE"), (48, "DECLINING")],
    )
    def test_change_of_exactly_two_percent_is_stable(self, expect, users, trend):
        expect(
            "platform_activity_trend",
            [
                (date(2024, 3, 4), 350, 350, None, None, None),
                (date(2024, 3, 11), users, users, None, 50.0, trend),
            ],
            events=[
                {"ts": at_minute(day * MINUTES_PER_DAY), "user_id": user_id}
                for day, user_count in ((0, 350), (7, users))
                for user_id in range(user_count)
            ],
        )

    def test_event_values_are_floored_and_invalid_values_count_as_zero(self, expect):
        events = [(0, "view", 120.9), (59.9, "ERROR", -1.0), (60, "error", math.nan)]
        expect(
            "event_hourly_assessment",
            [
                (at_minute(0), 2, 0, 120, 0.0, 60.0, "STABLE"),
                (at_minute(60), 1, 1, 0, 1.0, 0.0, "DEGRADED"),
            ],
            events=[
                {"ts": at_minute(minute), "event_type": event_type, "value": v}
                for minute, event_type, v in events
            ],
        )


class TestVisits:
    # From the tenth visit on, the rolling wait is 120, 121, 125, 120 and 130.
    RISING = [visit(n, wait) for n, wait in enumerate([120] * 10 + [131, 169, 60, 260])]

    @pytest.mark.parametrize(
        ("job", "expected"),
        [
            (
                "alert_episodes",
                [
                    (1, at_minute(10), at_minute(12), 2, 1, 125.0),
                    (2, at_minute(13), None, 1, 1, 130.0),
                ],
            ),
            (
                "hospital_time_in_state",
                [(1, "STABLE", 2, 120, 2), (1, "WARNING", 3, 120, 2)],
            ),
            (
                "anomalous_visits",
                [(n, n, at_minute(n), 1, ["wait_time"]) for n in (10, 11, 13)],
            ),
            (
                "crowding_response",
                [(120, False, 4, 0.0, 3.0), (130, False, 1, 0.0, 3.0)],
            ),
            (
                "rule_cooccurrence",
                [
                    (False, False, False, False, 2, 0.4, 1),
                    (True, False, False, False, 3, 0.6, 1),
                ],
            ),
            (
                "window_size_sweep",
                [
                    (10, 5, 3, 2, 124.22, 134.0),
                    *(
                        (size, 5, 3, 2, 123.2, 130.0)
                        for size in (50, 250, 1000, 10_000)
                    ),
                ],
            ),
            (
                "dashboard_downsample",
                [
                    (0, 1, at_minute(9), at_minute(9), 120.0, 120.0, 3.0, 0),
                    (200, 1, at_minute(10), at_minute(10), 121.0, 121.0, 3.0, 1),
                    (400, 1, at_minute(11), at_minute(11), 125.0, 125.0, 3.0, 1),
                    (600, 1, at_minute(12), at_minute(12), 120.0, 120.0, 3.0, 0),
                    (800, 1, at_minute(13), at_minute(13), 130.0, 130.0, 3.0, 1),
                ],
            ),
        ],
    )
    def test_rolling_wait_of_exactly_120_does_not_alert(self, expect, job, expected):
        expect(job, expected, ed_visits=self.RISING)

    def test_voiding_a_visit_changes_state_of_later_visits(self, expect):
        void = dict(
            correction_id=1, visit_id=11, change_kind="void", corrected_at=at_minute(2)
        )
        older_amendment = visit(11) | dict(
            void, correction_id=2, change_kind="amend", corrected_at=at_minute(1)
        )
        expect(
            "monitoring_restatement",
            [(11, "WARNING", None), (12, "WARNING", "STABLE")],
            ed_visits=[*self.RISING[:12], visit(12, 61)],
            visit_corrections=[void, older_amendment],
        )

    def test_curated_window_excludes_invalid_and_voided_visits(self, expect):
        amendment = visit(9, 130) | dict(visit_id=9, change_kind="amend")
        expect(
            "curated_hospital_run",
            [
                (1, 10, 1, 1, 1, 1, 121.0, 1.0, "WARNING", at_minute(9), "WARNING"),
                (None, 0, 1, 0, 0, 0, None, None, None, None, None),
            ],
            ed_visits=[*self.RISING[:11], visit(3, wait=1441), visit(0, hospital=None)],
            visit_corrections=[
                dict(correction_id=correction_id, corrected_at=at_minute(0)) | change
                for correction_id, change in enumerate(
                    [amendment, dict(visit_id=10, change_kind="void")]
                )
            ],
        )

    def test_trailing_day_window_excludes_start_and_includes_end(self, expect):
        expect(
            "trailing_day_wait",
            [
                (1, at_minute(0), 1, None, None, None),
                (1, at_minute(MINUTES_PER_DAY - 1), 10, 121.0, 0.1, True),
                (1, at_minute(MINUTES_PER_DAY), 10, 120.0, 0.0, False),
            ],
            ed_visits=[
                visit(0, 130, outcome=LWBS),
                *[visit(MINUTES_PER_DAY - 1, 120)] * 9,
                visit(MINUTES_PER_DAY, 120),
            ],
        )

    def test_outlier_is_excluded_from_its_own_baseline(self, expect):
        waits = [7, 7, 13, 13, *[10] * 6, 17]
        zero_variance_visits = [
            visit(n, 10 if n < 10 else 999, hospital=2) for n in range(11)
        ]
        expect(
            "wait_outliers",
            [(10, 1, 17, 10.0, 2.0, 3.5)],
            ed_visits=[
                *(visit(n, wait) for n, wait in enumerate(waits)),
                *zero_variance_visits,
            ],
        )

    def test_back_to_back_visits_do_not_overlap(self, expect):
        expect(
            "waiting_room_census",
            [
                (1, at_minute(0), 0, 1, at_minute(15), 0.75),
                (1, at_minute(60), 1, 2, at_minute(90), 1.25),
            ],
            ed_visits=[
                visit(15, 15),
                visit(30, 90),
                visit(90, 15),
                visit(200, 0),
                visit(0, 1441),
            ],
        )

    def test_null_dates_sort_first_and_wait_of_180_is_not_high(self, expect):
        expect(
            "ordered_visit_flags",
            [
                (0, 2, None, None, None),
                (1, 0, at_minute(0), 1, 0),
                (2, 1, at_minute(0), 0, 1),
            ],
            ed_visits=[
                visit(0, 180, outcome=LWBS),
                visit(0, 181),
                visit(None, None, outcome=None),
            ],
        )

    def test_weekly_baseline_looks_back_exactly_28_days(self, spark, tables):
        rows = [
            visit(-28 * MINUTES_PER_DAY - 1, 900),
            visit(-28 * MINUTES_PER_DAY, 90),
            visit(-1, 110),
            visit(0, 121),
        ]
        data_dir = tables(
            ed_visits=[row | {"visit_id": n} for n, row in enumerate(rows)]
        )
        drift_df = JOBS["hospital_weekly_drift"](spark, data_dir).where(
            "metric = 'wait'"
        )
        assert (
            1,
            MONDAY.date(),
            "wait",
            100.0,
            121.0,
            21.0,
            True,
        ) in drift_df.collect()

    def test_distribution_distance_groups_tied_waits(self, expect):
        baseline_minute = -3 * MINUTES_PER_DAY - 1
        current_minute = -3 * MINUTES_PER_DAY
        expect(
            "wait_distribution_drift",
            [(1, 2, 4, 0.25)],
            ed_visits=list(
                map(
                    visit,
                    [baseline_minute] * 2 + [current_minute] * 4,
                    [1, 2, 1, 2, 2, 3],
                )
            ),
        )

    def test_hours_with_equal_waits_share_a_rank(self, expect):
        expect(
            "peak_hour_profile",
            [
                (1, 0, 1, 0.25, 30.0, 3.0, 0.0, 1),
                (1, 1, 1, 0.25, 30.0, 3.0, 0.0, 1),
                (1, 2, 1, 0.25, 10.0, 3.0, 0.0, 3),
                (1, 3, 1, 0.25, None, 3.0, 0.0, None),
            ],
            ed_visits=[
                visit(60 * hour, wait) for hour, wait in enumerate([30, 30, 10, None])
            ],
        )

    def test_wait_percentiles_are_not_interpolated(self, expect):
        expect(
            "region_weekly_report",
            [(None, MONDAY.date(), 10, 110.0, 3.0, 3.0, 0.0, 0.1, 100, 180)],
            ed_visits=[visit(7 * MINUTES_PER_DAY - n, 20 * n) for n in range(1, 11)],
        )

    def test_constant_signal_has_null_correlation(self, expect):
        expect(
            "signal_correlations",
            [
                (1, "wait", "satisfaction", 2, -1.0),
                (1, "wait", "nurse_ratio", 2, None),
                (1, "wait", "lwbs", 1, None),
                (1, "satisfaction", "nurse_ratio", 2, None),
                (1, "satisfaction", "lwbs", 1, None),
                (1, "nurse_ratio", "lwbs", 1, None),
            ],
            ed_visits=[visit(0, 10, 5), visit(None, 20, 1, outcome=None)],
        )


class TestExports:
    def test_type_inference_ignores_records_with_wrong_field_count(self, expect):
        csv_text = "a,b,c\n1,9223372036854775808, 1\n,2,\nx,x\n"
        expect(
            "csv_type_inference",
            [
                ("metric_files", 1, 0, "a", "bigint", 1, 1),
                ("metric_files", 1, 1, "b", "double", 2, 0),
                ("metric_files", 1, 2, "c", "string", 1, 1),
            ],
            metric_files=[{"file_id": 1, "file_text": csv_text}],
        )

    def test_date_format_inference_breaks_ties_by_format_order(self, expect):
        parsed_time = datetime(2024, 2, 1, 10)
        expect(
            "date_layout_inference",
            [(1, "dd/MM/yyyy HH:mm", 1, 1, parsed_time, parsed_time)],
            visit_files=[
                {
                    "file_id": 1,
                    "file_text": "Visit Date\n01/02/2024 10:00\n2024-01-05\n",
                }
            ],
        )
