"""Check that trained models beat simple baselines on held-out data without target leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql.functions import col, expr

from signalwatch.plans.emergency import models
from signalwatch.plans.emergency import sql as visit_sql
from signalwatch.plans.emergency.scoring import WAIT, read_visits
from signalwatch.plans.services import sql as service_sql
from signalwatch.plans.services.baselines import learned_latency_limits
from signalwatch.plans.services.incidents import operational_advice
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import LWBS, generate_edge_case_tables


def query(sql: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def mean_squared_error(predicted, actual) -> float:
    return ((predicted - actual) ** 2).mean()


def test_lwbs_model_beats_base_rate_and_is_saved(spark, sample_dir, output):
    scores = models.lwbs_risk_model(spark, sample_dir, output)
    held_out = scores.toPandas()
    valid_visits_sql = f"""
        SELECT visit_id, lwbs, visit_datetime < '2024-03-04' AS past
        FROM {visit_sql.DISTINCT_VISITS} WHERE wait BETWEEN 0 AND 1440"""
    visits = query(valid_visits_sql, sample_dir).dropna()
    is_train = visits.past.astype(bool)
    assert sorted(held_out.visit_id) == sorted(visits.visit_id[~is_train])

    def log_loss(probability):
        return -np.log(
            np.where(held_out.lwbs_flag == 1, probability, 1 - probability)
        ).mean()

    assert log_loss(held_out.lwbs_probability) < 0.9 * log_loss(
        visits.lwbs[is_train].mean()
    )
    loaded_model = GeneralizedLinearRegressionModel.load(f"{output}/lwbs_risk_model")
    rescored = models.score_walkout_risk(read_visits(spark, sample_dir), loaded_model)
    assert scores.join(
        rescored, ["visit_id", "lwbs_probability"], "left_anti"
    ).isEmpty()


def test_lwbs_model_handles_no_positive_labels_or_no_training_data(spark, tables):
    rows = [
        row | {"patient_outcome": "Admitted"}
        for row in generate_edge_case_tables()["ed_visits"]
    ]
    risks = (
        models.lwbs_risk_model(spark, tables(ed_visits=rows))
        .toPandas()
        .lwbs_probability
    )
    assert len(risks) > 0
    assert risks.between(0, 0.001, inclusive="neither").all()

    held_out_rows = [row for row in rows if (row["visit_date"] or "") >= "2024-03-04"]
    untrained_scores = models.lwbs_risk_model(spark, tables(ed_visits=held_out_rows))
    assert {row.lwbs_probability for row in untrained_scores.collect()} == {None}


def test_lwbs_model_learns_synthetic_rule_from_edge_case_visits(spark, tables):
    rows = [
        row | {"patient_outcome": LWBS if (row[WAIT] or 0) > 200 else "Admitted"}
        for row in generate_edge_case_tables()["ed_visits"]
    ]
    held_out = models.lwbs_risk_model(spark, tables(ed_visits=rows)).toPandas()
    assert ((held_out.lwbs_probability > 0.5) == held_out.lwbs_flag).mean() > 0.97
    assert held_out.lwbs_probability.between(0, 1, inclusive="neither").all()


def test_demand_forecast_beats_mean_baseline(spark, sample_dir):
    forecast = models.visit_demand_forecast(spark, sample_dir).toPandas()
    arrivals_sql = f"""
        SELECT hospital_id, date_trunc('hour', visit_datetime) AS hour_start
        FROM {visit_sql.ATTRIBUTED_VISITS}"""
    visits = query(arrivals_sql, sample_dir)
    mean_rate = visits[visits.hour_start < "2024-03-25"].hospital_id.value_counts() / (
        84 * 24
    )
    actual = visits.value_counts().reindex(
        pd.MultiIndex.from_frame(forecast[list(visits)]), fill_value=0
    )
    assert forecast.hospital_id.value_counts().to_dict() == dict.fromkeys(
        mean_rate.index, 168
    )
    assert forecast.actual_visits.tolist() == actual.tolist()
    baseline = mean_squared_error(
        forecast.hospital_id.map(mean_rate), forecast.actual_visits
    )
    assert (
        mean_squared_error(forecast.forecast_visits, forecast.actual_visits)
        < 0.97 * baseline
    )


def test_demand_forecast_has_no_leakage_from_forecast_week(spark, odd_dir):
    visits = read_visits(spark, odd_dir)
    full_data_forecast = models.forecast_demand(visits).drop("actual_visits").collect()
    train_only_forecast = (
        models.forecast_demand(visits.where("visit_date < '2024-03-25'"))
        .drop("actual_visits")
        .collect()
    )
    assert_same_rows(full_data_forecast, train_only_forecast)
    assert all(0 <= row.forecast_visits < 100 for row in full_data_forecast)


def test_early_warning_beats_base_rate(spark, sample_dir):
    warnings = models.long_wait_early_warning(spark, sample_dir).toPandas()
    labels_sql = f"""
        SELECT hospital_id, visit_datetime::DATE AS visit_day, avg(wait) > 120 AS over_limit
        FROM {visit_sql.ATTRIBUTED_VISITS} WHERE wait IS NOT NULL GROUP BY ALL"""
    days = query(labels_sql, sample_dir)
    is_train = days.visit_day < date(2024, 3, 4)
    assert_same_rows(warnings[list(days)].to_numpy(), days[~is_train].to_numpy())
    baseline = mean_squared_error(days.over_limit[is_train].mean(), warnings.over_limit)
    assert (
        mean_squared_error(warnings.warning_probability, warnings.over_limit)
        < 0.92 * baseline
    )


def test_early_warning_has_no_same_day_leakage(spark, odd_dir):
    visits = read_visits(spark, odd_dir)
    delayed = visits.withColumn(
        WAIT, col(WAIT) + expr("if(visit_date >= '2024-03-18', 500, 0)")
    )
    original_predictions, delayed_predictions = (
        models.predict_long_waits(df)
        .where("visit_day <= '2024-03-18'")
        .drop("over_limit")
        .collect()
        for df in (visits, delayed)
    )
    assert_same_rows(delayed_predictions, original_predictions)
    assert all(0 <= row.warning_probability <= 1 for row in original_predictions)


def test_regime_clusters_are_compact_converged_and_ordered_by_wait(spark, sample_dir):
    days = models.operating_regimes(spark, sample_dir).toPandas()
    features = days.drop(columns=["hospital_id", "visit_day", "regime"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(days.regime).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.avg_wait_time.is_monotonic_increasing
    assert (distances.argmin(axis=1) == days.regime).mean() >= 0.98
    assert distances[np.arange(len(days)), days.regime].sum() <= 0.55 * scaled.size


def test_regimes_cover_edge_case_days_with_no_null_features(spark, odd_dir):
    daily_means_sql = f"""
        SELECT hospital_id, visit_datetime::DATE,
            avg(wait), avg(satisfaction), avg(lwbs), avg(nurse_ratio)
        FROM {visit_sql.ATTRIBUTED_VISITS} GROUP BY ALL"""
    days = models.operating_regimes(spark, odd_dir).collect()
    complete_days = [
        day for day in run_sql(daily_means_sql, odd_dir)[1] if None not in day
    ]
    assert_same_rows((day[:-1] for day in days), complete_days)
    assert {day.regime for day in days} == {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("waits", "regimes"),
    [
        ([5], [0]),
        ([9, 1, 9], [1, 0, 1]),
        ([1] * 24 + [2, 3, 900], [0] * 24 + [1, 2, 3]),
    ],
)
def test_regime_count_matches_distinct_feature_vectors(spark, tables, waits, regimes):
    base_row = {
        "hospital_id": 1,
        "patient_satisfaction": 3,
        "nurse_to_patient_ratio": 3,
        "patient_outcome": "Admitted",
    }
    rows = [
        base_row
        | {"visit_id": day, "visit_date": str(datetime(2024, 1, day)), WAIT: wait}
        for day, wait in enumerate(waits, 1)
    ]
    days = models.operating_regimes(spark, tables(ed_visits=rows)).orderBy("visit_day")
    assert [day.regime for day in days.collect()] == regimes


def test_learned_limits_fit_training_data_and_generalize(spark, sample_dir):
    latency_sql = f"""
        SELECT service_id, hour(observed_at) AS hour_of_day, latency,
            observed_at < '2024-03-18' AS past
        FROM {service_sql.ACTIVE_OBSERVATIONS} WHERE total_latency_ms >= 0"""
    df = query(latency_sql, sample_dir).merge(
        learned_latency_limits(spark, sample_dir).toPandas()
    )
    train, held_out = df[df.past], df[~df.past]
    medians = train.groupby("service_id").latency.median()

    def mae_relative_to_median(split):
        return (split.latency - split.expected_latency_ms).abs().mean() / (
            split.latency - split.service_id.map(medians)
        ).abs().mean()

    assert 0.4 <= (train.latency > train.expected_latency_ms).mean() <= 0.6
    assert 0.03 <= (train.latency > train.upper_limit_ms).mean() <= 0.08
    assert mae_relative_to_median(train) < 0.97
    assert mae_relative_to_median(held_out) < 1
    assert (
        train.groupby(["service_id", "hour_of_day"]).latency.transform("size")
        == train.training_rows
    ).all()


def test_learned_limits_cover_hours_without_observations(spark, odd_dir):
    limits = learned_latency_limits(spark, odd_dir).toPandas()
    assert set(limits.service_id.value_counts()) == {24}
    assert (limits.training_rows == 0).any()
    assert (
        np.isfinite(limits.upper_limit_ms)
        & (limits.expected_latency_ms <= limits.upper_limit_ms)
    ).all()


def test_advice_matches_likely_incident_cause(spark, tables):
    start = datetime(2024, 3, 4)
    # Service ID -> (high-latency hours, request count during those hours).
    incidents = {
        1: (range(10, 14), 100),
        2: (range(30, 34), 300),
        3: (range(50, 54), 100),
        4: (range(60, 61), 100),
    }
    incidents |= dict.fromkeys((5, 6, 7), (range(80, 84), 100))
    rows = []
    for service, (incident_hours, load) in incidents.items():
        for hour in range(96):
            requests, latency = (load, 90) if hour in incident_hours else (100, 20)
            counters = {
                "interval_seconds": 60,
                "requests": requests,
                "errors": 0,
                "total_latency_ms": requests * latency,
            }
            rows.append(
                {
                    "observation_id": len(rows),
                    "service_id": service,
                    "observed_at": start + timedelta(hours=hour),
                }
                | counters
            )
    deployments = [
        {
            "deployment_id": service,
            "service_id": service,
            "deployed_at": start + timedelta(hours=hour),
        }
        for service, hour in {1: 9, 3: 20, 4: 59, 5: 79}.items()
    ]
    advice = operational_advice(
        spark, tables(system_metrics=rows + rows[:50], deployments=deployments)
    )
    columns = (
        "service_id",
        "anomalous_rows",
        "simultaneous_incidents",
        "advice",
        "reason",
    )
    assert sorted(advice.select(*columns).collect()) == [
        (1, 4, 0, "ROLL_BACK", "began soon after a release"),
        (2, 4, 0, "SCALE_UP", "traffic was above its usual level"),
        (3, 4, 0, "INVESTIGATE", "no release or load explains it"),
        (4, 1, 0, "INVESTIGATE", "too few anomalies to act on"),
        *(
            (service, 4, 2, "INVESTIGATE", "many services were hit at once")
            for service in (5, 6, 7)
        ),
    ]


def test_advice_counts_each_anomaly_once(spark, odd_dir):
    anomaly_counts_sql = f"""
        SELECT service_id, count(*) FROM {service_sql.ACTIVE_OBSERVATIONS}
        WHERE {service_sql.IS_ANOMALOUS} GROUP BY service_id"""
    actual = (
        operational_advice(spark, odd_dir).groupBy("service_id").sum("anomalous_rows")
    )
    assert_same_rows(actual.collect(), run_sql(anomaly_counts_sql, odd_dir)[1])
