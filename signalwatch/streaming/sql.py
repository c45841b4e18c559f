"""DuckDB reference queries that compute each streaming job's final result from the input tables."""

from signalwatch.plans.emergency import sql as visits
from signalwatch.plans.exports import sql as exports
from signalwatch.plans.services import sql as services

_TIMELY_OBSERVATIONS = f"(FROM {services.ACTIVE_OBSERVATIONS} WHERE received_at <= observed_at + INTERVAL 2 HOUR)"
_TIMELY_VISITS = f"(FROM {visits.ATTRIBUTED_VISITS} WHERE recorded_at <= visit_datetime + INTERVAL 1 DAY)"
_SCORED_VISITS = f"""(
    FROM {visits.scored(_TIMELY_VISITS, visits.BY_HOSPITAL)} WHERE anomaly_count IS NOT NULL)"""

STREAM_FILE_ASSESSMENTS = f"""
SELECT file_id, {services.MEANS}, {services.STATE_EXPR} AS system_state
FROM {exports.VALID_METRIC_FILES}
LEFT JOIN {services.derive_signals_sql(exports.METRIC_RECORDS)} USING (file_id) GROUP BY file_id
"""

STREAM_SERVICE_ASSESSMENT = f"""
SELECT service_id, count(*) AS observation_count, max(observed_at) AS last_observed_at,
    {services.HEALTH_AGGREGATES}
FROM {services.DISTINCT_OBSERVATIONS} WHERE service_id IS NOT NULL AND requests > 0 GROUP BY service_id
"""

STREAM_HOURLY_HEALTH = f"""
SELECT service_id, date_trunc('hour', observed_at) AS hour_start, count(*) AS observation_count,
    {services.HEALTH_AGGREGATES}
FROM {_TIMELY_OBSERVATIONS} GROUP BY 1, 2
"""

STREAM_ANOMALY_ALERTS = f"""
SELECT observation_id, service_id, team_name, observed_at, error_rate, latency AS avg_latency_ms,
    {services.ANOMALY_REASONS}
FROM {services.DISTINCT_OBSERVATIONS} LEFT JOIN services USING (service_id)
WHERE requests > 0 AND {services.IS_ANOMALOUS}
"""

STREAM_INCIDENT_SESSIONS = f"""
SELECT service_id, min(observed_at) AS started_at, max(observed_at) AS last_seen_at,
    count(*) AS anomalous_rows, max(error_rate) AS peak_error_rate, max(latency) AS peak_latency_ms
FROM (
    SELECT *,
        sum(if(opens, 1, 0)) OVER (PARTITION BY service_id ORDER BY observed_at) AS incident
    FROM (
        SELECT *, observed_at > lag(observed_at) OVER (PARTITION BY service_id ORDER BY observed_at)
            + INTERVAL 60 MINUTE AS opens
        FROM {_TIMELY_OBSERVATIONS} WHERE {services.IS_ANOMALOUS}
    )
) GROUP BY service_id, incident
"""

STREAM_DRIFT_WATCH = f"""
WITH measured AS (FROM {services.ACTIVE_OBSERVATIONS} WHERE latency IS NOT NULL),
baseline AS (
    SELECT service_id, avg(latency) AS baseline_latency_ms
    FROM measured WHERE observed_at < '2024-03-18' GROUP BY service_id
)
SELECT service_id, observed_at::DATE AS observed_on, count(*) AS observation_count,
    baseline_latency_ms, avg(latency) AS current_latency_ms,
    abs(current_latency_ms - baseline_latency_ms) > 0.2 * abs(baseline_latency_ms) AS drifted
FROM measured LEFT JOIN baseline USING (service_id)
WHERE observed_at >= '2024-03-18' GROUP BY 1, 2, 4
"""

STREAM_SLIDING_WAIT = f"""
SELECT hospital_id, window_start, count(*) AS visit_count,
    {visits.guarded_mean_sql("wait")} AS avg_wait_time, {visits.guarded_mean_sql("lwbs")} AS lwbs_rate,
    avg_wait_time > 120 AS wait_time_anomaly, lwbs_rate > 0.08 AS lwbs_anomaly
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, visit_datetime) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM {_TIMELY_VISITS}
) GROUP BY 1, 2
"""

STREAM_ROLLING_MONITORING = f"""
SELECT visit_id, hospital_id, visit_datetime, {visits.MEAN_COLUMNS}, anomaly_count, system_state_row
FROM {_SCORED_VISITS}
"""

STREAM_STATE_CHANGES = f"""
SELECT visit_id, hospital_id, visit_datetime AS changed_at,
    lag(system_state_row, 1, 'STABLE') OVER ({visits.BY_HOSPITAL} ORDER BY place) AS previous_state,
    system_state_row AS new_state, anomaly_count
FROM {_SCORED_VISITS} QUALIFY previous_state <> new_state
"""

_RECENT_MEANS = f"""(
    SELECT hospital_id, max(visit_datetime) AS as_of, count(*) AS window_rows, {visits.rolling_means_sql()}
    FROM (
        FROM {visits.ATTRIBUTED_VISITS} QUALIFY row_number() OVER (
            {visits.BY_HOSPITAL} ORDER BY visit_datetime DESC, visit_id DESC) <= 50
    ) GROUP BY hospital_id)"""

STREAM_KPI_BOARD = f"""
SELECT hospital_id, as_of, window_rows, {visits.MEAN_COLUMNS}, anomaly_count,
    system_state_row AS current_state
FROM {visits.apply_rules_sql(_RECENT_MEANS)}
"""
