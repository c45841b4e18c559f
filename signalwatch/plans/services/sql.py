"""DuckDB reference queries for the service jobs over the input tables, named after each job."""

from signalwatch.plans.exports.sql import METRIC_RECORDS


def derive_signals_sql(source: str) -> str:
    """Return SQL that adds the three ratio signals to a table or subquery."""
    return f"""(
    SELECT *, errors::DOUBLE / requests AS error_rate,
        total_latency_ms::DOUBLE / requests AS latency,
        if(errors > 0, requests::DOUBLE / errors, NULL) AS requests_per_error
    FROM {source})"""


ALL_OBSERVATIONS = derive_signals_sql("system_metrics")
DISTINCT_OBSERVATIONS = derive_signals_sql("(SELECT DISTINCT * FROM system_metrics)")
ATTRIBUTED_OBSERVATIONS = f"(FROM {DISTINCT_OBSERVATIONS} WHERE service_id IS NOT NULL AND observed_at IS NOT NULL)"
ACTIVE_OBSERVATIONS = f"(FROM {ATTRIBUTED_OBSERVATIONS} WHERE requests > 0)"

IS_ANOMALOUS = "coalesce(error_rate > 0.05 OR latency > 40, false)"
ANOMALY_REASONS = """list_concat(
    if(error_rate > 0.05, ['error_rate'], []), if(latency > 40, ['latency'], [])) AS reasons"""
HEALTH_MEANS = "avg(error_rate) AS avg_error_rate, avg(latency) AS avg_latency_ms"
STATE_EXPR = """if(avg(error_rate) > 0.05 * if(count(error_rate) > 1, 1 + 1e-14, 1)
    OR avg(latency) > 40 * if(count(latency) > 1, 1 + 1e-14, 1), 'DEGRADED', 'STABLE')"""
HEALTH_AGGREGATES = f"{HEALTH_MEANS}, {STATE_EXPR} AS system_state"
MEANS = f"avg(requests) AS avg_requests, avg(errors) AS avg_errors, {HEALTH_MEANS}"
EXTENDED_MEANS = f"{MEANS}, avg(requests_per_error) AS avg_requests_per_error"
DRIFT_COLUMNS = """current_mean - baseline_mean AS difference,
    abs(current_mean - baseline_mean) > 0.2 * abs(baseline_mean) AS drifted"""

_SERVICE_WINDOW = "PARTITION BY service_id ORDER BY observed_at, observation_id"

SYSTEM_ASSESSMENT = f"""
SELECT {MEANS}, {STATE_EXPR} AS system_state FROM {derive_signals_sql(METRIC_RECORDS)} WHERE reject_reason IS NULL
"""

SYSTEM_ASSESSMENT_EXTENDED = f"""
SELECT {EXTENDED_MEANS}, {STATE_EXPR} AS system_state
FROM {derive_signals_sql(METRIC_RECORDS)} WHERE reject_reason IS NULL
"""

SYSTEM_SIGNALS = f"""
SELECT observation_id, error_rate, latency AS avg_latency_ms, requests_per_error,
    if(interval_seconds > 0, requests / interval_seconds, NULL) AS throughput
FROM {ALL_OBSERVATIONS}
"""

SYSTEM_ANOMALIES = f"""
SELECT observation_id, service_id, observed_at, error_rate, latency AS avg_latency_ms, {ANOMALY_REASONS}
FROM {ALL_OBSERVATIONS} WHERE {IS_ANOMALOUS}
"""

SERVICE_ASSESSMENT = f"""
SELECT service_id, count(*) AS observation_count, {EXTENDED_MEANS}, {STATE_EXPR} AS system_state
FROM {ALL_OBSERVATIONS} GROUP BY service_id
"""

SERVICE_ROLLING_SIGNALS = f"""
SELECT observation_id, service_id, observed_at,
    if(count(requests) OVER w >= 10, avg(requests) OVER w, NULL) AS rolling_avg_requests,
    if(count(errors) OVER w >= 10, avg(errors) OVER w, NULL) AS rolling_avg_errors,
    if(count(rate) OVER w >= 10, avg(rate) OVER w, NULL) AS rolling_avg_error_rate,
    if(count(ms) OVER w >= 10, avg(ms) OVER w, NULL) AS rolling_avg_latency_ms
FROM (
    SELECT *, if(requests > 0, error_rate, NULL) AS rate, if(requests > 0, latency, NULL) AS ms
    FROM {ATTRIBUTED_OBSERVATIONS}
)
WINDOW w AS ({_SERVICE_WINDOW} ROWS 49 PRECEDING)
"""

TEAM_HEALTH_ROLLUP = f"""
SELECT ['team_day', 'team', 'day', 'all'][grouping(team_name, observed_on) + 1] AS grain,
    team_name, observed_on, count(*) AS observation_count, {HEALTH_AGGREGATES}
FROM (SELECT *, observed_at::DATE AS observed_on FROM {ALL_OBSERVATIONS})
LEFT JOIN services USING (service_id)
WHERE observed_at IS NOT NULL AND requests > 0
GROUP BY CUBE (team_name, observed_on) HAVING count(*) > 0
"""

WORST_SERVICES_DAILY = f"""
SELECT observed_on,
    row_number() OVER (
        PARTITION BY observed_on ORDER BY anomalous_share DESC, anomalous_rows DESC, service_id
    ) AS day_rank,
    service_id, service_name, team_name, anomalous_rows, anomalous_share
FROM (
    SELECT service_id, observed_at::DATE AS observed_on,
        count(*) FILTER ({IS_ANOMALOUS}) AS anomalous_rows,
        anomalous_rows / count(*) AS anomalous_share
    FROM {ACTIVE_OBSERVATIONS} GROUP BY 1, 2
) LEFT JOIN services USING (service_id)
WHERE anomalous_rows > 0 QUALIFY day_rank <= 5
"""

SERVICE_LIMIT_BREACHES = f"""
FROM (
    SELECT observation_id, o.service_id, limit_id, error_rate, latency AS avg_latency_ms,
        coalesce(nullif(l.max_error_rate, 'nan'), 0.05) AS max_error_rate,
        coalesce(nullif(l.max_avg_latency_ms, 'nan'), 40) AS max_avg_latency_ms
    FROM {ACTIVE_OBSERVATIONS} o
    LEFT JOIN service_limits l ON l.service_id = o.service_id AND valid_from <= observed_at
    QUALIFY row_number() OVER (
        PARTITION BY observation_id ORDER BY valid_from DESC, limit_id DESC) = 1
)
WHERE error_rate > max_error_rate OR avg_latency_ms > max_avg_latency_ms
"""

THRESHOLD_SWEEP = f"""
WITH used AS (FROM {ALL_OBSERVATIONS} WHERE requests > 0),
pairs AS (
    SELECT error_limit_pct, unnest(range(25, 80, 5)) AS latency_limit_ms
    FROM range(1, 21) t(error_limit_pct)
)
SELECT error_limit_pct, latency_limit_ms, count(observation_id) AS anomalous_rows,
    anomalous_rows / nullif((SELECT count(*) FROM used), 0) AS anomalous_share,
    count(DISTINCT service_id) AS service_count
FROM pairs LEFT JOIN used ON error_rate > error_limit_pct / 100 OR latency > latency_limit_ms
GROUP BY 1, 2
"""

REQUEST_DROPS = f"""
SELECT observation_id, service_id, observed_at, requests / interval_seconds AS throughput,
    sum(requests) OVER w / sum(interval_seconds) OVER w AS baseline_throughput
FROM {ATTRIBUTED_OBSERVATIONS} WHERE requests >= 0 AND interval_seconds > 0
WINDOW w AS ({_SERVICE_WINDOW} ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w >= 10 AND throughput < baseline_throughput / 2
"""

LATENCY_CUSUM = f"""
WITH sums AS (
    SELECT *, row_number() OVER w AS place,
        sum(total_latency_ms - 40 * requests::HUGEINT) OVER w AS total
    FROM {ACTIVE_OBSERVATIONS} WHERE total_latency_ms >= 0 WINDOW w AS ({_SERVICE_WINDOW})
), levels AS (
    SELECT *, total - least(0, min(total) OVER ({_SERVICE_WINDOW})) AS level FROM sums
)
SELECT observation_id, service_id, try_cast(level AS BIGINT) AS cumulative_excess_ms,
    place - max(if(level = 0, place, 0)) OVER ({_SERVICE_WINDOW}) AS rows_in_excess
FROM levels
"""

REPORTING_GAPS = f"""
SELECT service_id, observed_at AS gap_start,
    lead(observed_at) OVER (PARTITION BY service_id ORDER BY observed_at) AS gap_end,
    date_diff('microsecond', gap_start, coalesce(gap_end, max(observed_at) OVER ())) / 1e6
        AS gap_seconds
FROM (SELECT DISTINCT service_id, observed_at FROM {ATTRIBUTED_OBSERVATIONS})
QUALIFY gap_seconds > 6 * 3600
"""

SERVICE_DRIFT = f"""
SELECT *, {DRIFT_COLUMNS}
FROM (
    SELECT service_id, metric, avg(amount) FILTER (observed_at < '2024-03-18') AS baseline_mean,
        avg(amount) FILTER (observed_at >= '2024-03-18') AS current_mean
    FROM (
        SELECT service_id, observed_at,
            unnest(['requests', 'errors', 'total_latency_ms']) AS metric,
            unnest([requests, errors, total_latency_ms]) AS amount
        FROM {ATTRIBUTED_OBSERVATIONS}
    ) GROUP BY ALL
)
"""

SERVICE_DEGRADED_PERIODS = f"""
WITH marked AS (
    SELECT *, {IS_ANOMALOUS} AS anomalous, row_number() OVER w AS place,
        sum((NOT {IS_ANOMALOUS})::INT) OVER w AS run, lead(observed_at) OVER w AS next_at
    FROM {ACTIVE_OBSERVATIONS} WINDOW w AS ({_SERVICE_WINDOW})
)
SELECT first(observation_id ORDER BY place) AS first_observation_id, service_id,
    min(observed_at) AS started_at, last(next_at ORDER BY place) AS recovered_at,
    date_diff('microsecond', started_at, recovered_at) / 1e6 AS recovery_seconds,
    count(*) AS observation_count,
    max(error_rate) AS peak_error_rate, max(latency) AS peak_latency_ms
FROM marked WHERE anomalous GROUP BY service_id, run
"""

DEPLOYMENT_IMPACT = f"""
WITH phases AS (
    SELECT deployment_id, service_id, unnest(['before', 'after']) AS phase,
        unnest([deployed_at - INTERVAL 24 HOUR, deployed_at]) AS opens_at
    FROM deployments WHERE deployed_at IS NOT NULL
), health AS (
    SELECT deployment_id, phase, p.service_id, count(observation_id) AS observation_count,
        {HEALTH_MEANS}, if(observation_count > 0, {STATE_EXPR}, NULL) AS system_state
    FROM phases p LEFT JOIN {ACTIVE_OBSERVATIONS} o ON o.service_id = p.service_id
        AND observed_at >= opens_at AND observed_at < opens_at + INTERVAL 24 HOUR
    GROUP BY 1, 2, 3
)
SELECT *, count(*) FILTER (phase || system_state IN ('beforeSTABLE', 'afterDEGRADED'))
    OVER (PARTITION BY deployment_id) = 2 AS turned_degraded
FROM health
"""

METRIC_QUALITY_REPORT = """
SELECT service_id, count(*) AS delivered_rows, count(DISTINCT observation_id) AS observation_count,
    count(DISTINCT observation_id) FILTER (
        observed_at IS NULL OR requests IS NULL OR errors IS NULL OR total_latency_ms IS NULL
    ) AS incomplete_count,
    count(DISTINCT observation_id) FILTER (
        requests < 0 OR errors < 0 OR total_latency_ms < 0 OR errors > requests
    ) AS impossible_count,
    count(DISTINCT observation_id) FILTER (requests = 0) AS idle_count,
    count(DISTINCT observation_id) FILTER (received_at > observed_at + INTERVAL 2 HOUR)
        AS late_count,
    max(date_diff('microsecond', observed_at, received_at)) / 1e6 AS max_delay_seconds
FROM system_metrics GROUP BY service_id
"""

APPROX_FAILING_INSTANCES = """
SELECT instance_name, try_cast(sum(errors) AS BIGINT) AS estimated_errors,
    try_cast(sum(sum(errors)) OVER () AS BIGINT) AS total_errors
FROM system_metrics WHERE instance_name IS NOT NULL AND errors > 0
GROUP BY instance_name QUALIFY sum(errors) * 200 >= sum(sum(errors)) OVER ()
"""

INCREMENTAL_DAILY_ASSESSMENT = f"""
SELECT service_id, observed_at::DATE AS observed_on, count(*) AS observation_count, {HEALTH_AGGREGATES}
FROM {ACTIVE_OBSERVATIONS} GROUP BY 1, 2
"""

_IS_VALID_OBSERVATION = """coalesce(service_id IS NOT NULL AND observed_at IS NOT NULL AND requests > 0, false)
    AND NOT coalesce(errors < 0 OR errors > requests OR total_latency_ms < 0, false)"""

SERVICE_MONITORING_RUN = f"""
SELECT service_id, observation_count, excluded_count, anomalous_rows, as_of, rolling_avg_error_rate,
    rolling_avg_latency_ms, coalesce(drifted_metrics, []) AS drifted_metrics,
    avg_error_rate, avg_latency_ms, system_state
FROM (
    SELECT service_id, count(*) FILTER ({_IS_VALID_OBSERVATION}) AS observation_count,
        count(*) - observation_count AS excluded_count,
        count(*) FILTER ({_IS_VALID_OBSERVATION} AND {IS_ANOMALOUS}) AS anomalous_rows
    FROM {DISTINCT_OBSERVATIONS} GROUP BY 1)
LEFT JOIN (
    WITH system_metrics AS (SELECT DISTINCT * FROM main.system_metrics WHERE {_IS_VALID_OBSERVATION})
    SELECT * EXCLUDE (observation_count), observed_at AS as_of
    FROM ({SERVICE_ROLLING_SIGNALS}) JOIN ({SERVICE_ASSESSMENT}) USING (service_id)
    LEFT JOIN (
        SELECT service_id, list(metric ORDER BY metric) AS drifted_metrics
        FROM ({SERVICE_DRIFT}) WHERE drifted GROUP BY 1) USING (service_id)
    QUALIFY row_number() OVER (
        PARTITION BY service_id ORDER BY observed_at DESC, observation_id DESC) = 1
) USING (service_id)
"""
