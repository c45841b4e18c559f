"""Check jobs that have no reference SQL against Python implementations and error bounds."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest

from signalwatch.operators.clipping import sigma_clip
from signalwatch.operators.segmentation import find_level_shifts
from signalwatch.plans.emergency import sql as visit_sql
from signalwatch.plans.emergency.drift import wait_change_points
from signalwatch.plans.emergency.relations import satisfaction_regression
from signalwatch.plans.emergency.reports import approx_distinct_patients
from signalwatch.plans.emergency.waits import approx_wait_percentiles, smoothed_wait
from signalwatch.plans.services import sql as service_sql
from signalwatch.plans.services.baselines import (
    clipped_latency_baseline,
    joint_anomaly_scores,
)
from signalwatch.plans.services.fleet import approx_latency_percentiles
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def run_sql_grouped(sql: str, data_dir: str) -> dict[object, list[tuple]]:
    """Run the query and group its rows by the first column."""
    groups = defaultdict(list)
    for key, *rest in run_sql(sql, data_dir)[1]:
        groups[key].append(tuple(rest))
    return groups


def clip(values) -> tuple:
    sample = np.array(values, dtype=float).ravel()
    iterations = 0
    while (
        np.ptp(sample) > 0
        and (
            is_outlier := np.abs(sample - sample.mean()) > 3 * sample.std(ddof=1)
        ).any()
    ):
        sample = sample[~is_outlier]
        iterations = iterations + 1
    return (
        len(values),
        len(sample),
        iterations,
        float(sample.mean()),
        float(sample.std(ddof=1)) if len(sample) > 1 else None,
    )


def segment(days: list[tuple[date, Fraction]], depth: int = 1) -> list[tuple]:
    def mean(points):
        return sum(value for _, value in points) / len(points)

    def sse(points):
        return (
            sum(value * value for _, value in points) - len(points) * mean(points) ** 2
        )

    if len(days) < 14:
        return []
    split_index = min(
        range(7, len(days) - 6), key=lambda index: sse(days[:index]) + sse(days[index:])
    )
    before = days[:split_index]
    after = days[split_index:]
    if abs(mean(before) - mean(after)) <= 20:
        return []
    change_point = (after[0][0], depth, float(mean(before)), float(mean(after)))
    return [change_point, *segment(before, depth + 1), *segment(after, depth + 1)]


def assert_near_rank(values, estimate: float, rank: float, error: float) -> None:
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (rank + error) * len(values) + 1
    assert (values <= estimate).sum() >= (rank - error) * len(values) - 1


def test_smoothed_wait(spark, data):
    from_clause = f"FROM {visit_sql.DISTINCT_VISITS} WHERE visit_datetime IS NOT NULL AND wait IS NOT NULL"
    _, rows = run_sql(
        f"SELECT visit_id, visit_datetime, wait {from_clause} ORDER BY 2, 1", data
    )
    expected, average = [], rows[0][2]
    for index, (visit_id, time, wait) in enumerate(rows):
        average = 2 / 51 * wait + 49 / 51 * average
        expected.append(
            (visit_id, time, average, average > 120 if index >= 9 else None)
        )
    assert_same_rows(smoothed_wait(spark, data).collect(), expected)


def test_clipped_latency_baseline(spark, data):
    predicate = "service_id IS NOT NULL AND latency IS NOT NULL AND requests > 0"
    expected = []
    for service, values in run_sql_grouped(
        f"SELECT service_id, latency FROM {service_sql.DISTINCT_OBSERVATIONS} WHERE {predicate}",
        data,
    ).items():
        *counts, mean, std = clip(values)
        expected.append(
            (service, *counts, mean, std, None if std is None else mean + 3 * std)
        )
    assert_same_rows(clipped_latency_baseline(spark, data).collect(), expected)


def test_sigma_clip_is_exact_for_dense_constant_and_slowly_converging_samples(spark):
    rng = random.Random(0)
    samples = {
        "within one cell": [
            1000 + rng.gauss(0, 1e-3) * rng.choice([1, 1, 1, 9]) for _ in range(5000)
        ],
        "around zero": [rng.gauss(0, 1) ** 3 for _ in range(5000)],
        "many iterations": [0.0] * 50 + [3.0**power for power in range(150)],
        "constant": [0.1] * 1000,
        "constant and one more": [0.1] * 30 + [0.2],
        "single": [-4.0],
    }
    df = spark.createDataFrame(
        [(key, value) for key in samples for value in samples[key]],
        "key string, value double",
    )
    assert_same_rows(
        sigma_clip(df, "key", "value").collect(),
        [(key, *clip(values)) for key, values in samples.items()],
    )


def test_wait_change_points(spark, data):
    daily_totals_sql = f"""
        SELECT hospital_id, visit_datetime::DATE, sum(wait), count(*)
        FROM {visit_sql.ATTRIBUTED_VISITS} WHERE wait IS NOT NULL GROUP BY ALL ORDER BY 2"""
    expected = [
        (hospital, *change_point)
        for hospital, days in run_sql_grouped(daily_totals_sql, data).items()
        for change_point in segment(
            [(day, Fraction(total, count)) for day, total, count in days]
        )
    ]
    assert_same_rows(wait_change_points(spark, data).collect(), expected)


def test_level_shifts_break_ties_by_earliest_split_and_must_exceed_threshold(spark):
    series = {
        "tie": [0.1] * 7 + [90.7] * 7 + [0.1] * 7,
        "exactly": [10.0] * 7 + [30.0] * 7,
        "short": [0.0] * 6 + [99.0] * 7,
    }
    rows = [
        (key, date(2024, 1, day), value)
        for key in series
        for day, value in enumerate(series[key], start=1)
    ]
    shifts = find_level_shifts(
        spark.createDataFrame(rows, "key string, day date, value double"),
        "key",
        "day",
        "value",
        7,
        20,
    )
    assert sorted(row[:3] for row in shifts.collect()) == [
        ("tie", date(2024, 1, 8), 1),
        ("tie", date(2024, 1, 15), 2),
    ]


def test_satisfaction_regression(spark, data):
    valid_visits_sql = f"""
        SELECT hospital_id, 1, wait, nurse_ratio, satisfaction FROM {visit_sql.DISTINCT_VISITS}
        WHERE hospital_id IS NOT NULL AND wait BETWEEN 0 AND 1440
            AND satisfaction BETWEEN 1 AND 5 AND nurse_ratio >= 1"""
    expected = []
    for hospital, rows in run_sql_grouped(valid_visits_sql, data).items():
        matrix = np.array(rows, dtype=float)
        fit = [None] * 4
        if len(rows) >= 30:
            coefficients, (rss,), *_ = np.linalg.lstsq(matrix[:, :3], matrix[:, 3])
            fit = [
                *coefficients.tolist(),
                float(1 - rss / (matrix[:, 3].var() * len(rows))),
            ]
        expected.append((hospital, len(rows), *fit))
    assert_same_rows(satisfaction_regression(spark, data).collect(), expected)


def test_regression_handles_collinear_features_and_constant_target(spark, tables):
    row_factories = {
        1: lambda n: (n, 3, 1 + n % 5),
        2: lambda n: (7 * (n % 3), 1 + n % 3, 1 + n % 5),
        3: lambda n: (n, 1 + n % 3, 4),
    }
    columns = (
        "visit_id",
        "hospital_id",
        "total_wait_time_min",
        "nurse_to_patient_ratio",
        "patient_satisfaction",
    )
    rows = [
        dict(zip(columns, (key * 100 + n, key, *factory(n)), strict=True))
        for key, factory in row_factories.items()
        for n in range(40)
    ]
    expected = [
        (1, 40, None, None, None, None),
        (2, 40, None, None, None, None),
        (3, 40, 4.0, 0.0, 0.0, None),
    ]
    assert_same_rows(
        satisfaction_regression(spark, tables(ed_visits=rows)).collect(), expected
    )


def test_joint_anomaly_scores(spark, data):
    features_sql = f"""
        SELECT service_id, observation_id, observed_at < '2024-03-18',
            [requests, error_rate, latency]
        FROM {service_sql.ACTIVE_OBSERVATIONS} WHERE error_rate IS NOT NULL AND latency IS NOT NULL"""
    expected = []
    for service, rows in run_sql_grouped(features_sql, data).items():
        train = np.array([vector for _, is_train, vector in rows if is_train])
        can_fit = (
            len(train) >= 30
            and np.ptp(train, axis=0).all()
            and np.linalg.det(np.corrcoef(train.T)) > 1e-6
        )
        if can_fit:
            mean = train.mean(axis=0)
            std = train.std(axis=0, ddof=1)
            inv_corr = np.linalg.inv(np.corrcoef(train.T))
        for observation_id, _, vector in (row for row in rows if not row[1]):
            score = (
                float((z := (vector - mean) / std) @ inv_corr @ z) if can_fit else None
            )
            expected.append(
                (observation_id, service, score, score > 16.27 if can_fit else None)
            )
    assert_same_rows(joint_anomaly_scores(spark, data).collect(), expected)


def test_joint_anomaly_scores_are_null_for_constant_or_collinear_features(
    spark, tables
):
    row_factories = {
        1: lambda n: (100 + n, 0, 3000 + n * n),
        2: lambda n: (100 + n, n % 7, 50 * (n % 7)),
    }
    columns = (
        "observation_id",
        "service_id",
        "observed_at",
        "requests",
        "errors",
        "total_latency_ms",
    )
    rows = [
        dict(
            zip(
                columns,
                (
                    key * 100 + n,
                    key,
                    datetime(2024, 3, 18 if n == 40 else 17),
                    *factory(n),
                ),
                strict=True,
            )
        )
        for key, factory in row_factories.items()
        for n in range(41)
    ]
    scores = joint_anomaly_scores(spark, tables(system_metrics=rows))
    assert_same_rows(scores.collect(), [(140, 1, None, None), (240, 2, None, None)])


def test_approx_wait_percentiles(spark, data):
    waits_sql = f"""
        SELECT hospital_id, wait FROM {visit_sql.ALL_VISITS}
        WHERE hospital_id IS NOT NULL AND wait IS NOT NULL"""
    waits = run_sql_grouped(waits_sql, data)
    waits[None] = [wait for hospital_waits in waits.values() for wait in hospital_waits]
    rows = approx_wait_percentiles(spark, data).collect()
    assert_same_rows(
        (row[:2] for row in rows), ((key, len(values)) for key, values in waits.items())
    )
    for hospital, _, *estimates in rows:
        for estimate, rank in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_near_rank(waits[hospital], estimate, rank, error=0.002)


def check_latency_percentiles(spark, data_dir: str, output: str) -> None:
    latency_sql = f"""
        SELECT service_id, observed_at::DATE, latency FROM {service_sql.ALL_OBSERVATIONS}
        WHERE service_id IS NOT NULL AND observed_at IS NOT NULL
            AND requests > 0 AND latency IS NOT NULL"""
    latencies = run_sql_grouped(latency_sql, data_dir)
    rows = approx_latency_percentiles(spark, data_dir, output).collect()
    assert_same_rows(
        (row[:2] for row in rows),
        {(service, day) for service in latencies for day, _ in latencies[service]},
    )
    for service, window_end, count, median, p95 in rows:
        window_values = [
            latency
            for day, latency in latencies[service]
            if window_end - timedelta(days=6) <= day <= window_end
        ]
        assert count == len(window_values)
        assert_near_rank(window_values, median, 0.5, error=0.02)
        assert_near_rank(window_values, p95, 0.95, error=0.02)


def test_approx_latency_percentiles(spark, data, output):
    check_latency_percentiles(spark, data, output)


def test_daily_sketch_stays_small_and_accurate_at_high_volume(spark, tables, output):
    rows = [
        {
            "service_id": 1,
            "observed_at": datetime(2024, 3, 1 + n % 2),
            "requests": 1,
            "total_latency_ms": n * n % 99_991,
        }
        for n in range(60_000)
    ]
    check_latency_percentiles(spark, tables(system_metrics=rows), output)
    assert all(
        len(row.sketch) < 30_000
        for row in spark.read.parquet(f"{output}/daily_latency_sketches").collect()
    )


def test_approx_distinct_patients(spark, data):
    exact_counts_sql = f"""
        SELECT ['region_week', 'region', '', 'all'][grouping(region_name, week) + 1],
            region_name, week, count(DISTINCT patient_id)
        FROM (SELECT *, date_trunc('week', visit_datetime)::DATE AS week FROM {visit_sql.ALL_VISITS})
        LEFT JOIN hospitals USING (hospital_id)
        WHERE week IS NOT NULL AND patient_id IS NOT NULL AND (wait > 180 OR lwbs = 1)
        GROUP BY ROLLUP (region_name, week)"""
    expected = {row[:3]: row[3] for row in run_sql(exact_counts_sql, data)[1]}
    estimated = {
        row[:3]: row[3] for row in approx_distinct_patients(spark, data).collect()
    }
    assert estimated.keys() == expected.keys()
    assert all(
        math.isclose(estimated[key], count, abs_tol=max(0.05 * count, 3))
        for key, count in expected.items()
    )
