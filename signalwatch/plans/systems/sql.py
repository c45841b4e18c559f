"""DuckDB reference queries over the input tables for the site and platform jobs."""


def _metric_value(metric_column: str) -> str:
    first_amount = (
        f"list_filter(readings, lambda entry: entry.metric = {metric_column})[1].amount"
    )
    return f"if(isfinite({first_amount}), {first_amount}, NULL)"


def _breaches(value: str) -> str:
    return f"""coalesce(NOT isnan(threshold) AND (
        direction = 'above' AND {value} > threshold OR direction = 'below' AND {value} < threshold
    ), false)"""


_SIGNALS = f"""(
    SELECT *, CASE WHEN denominator IS NULL THEN {_metric_value("numerator")}
        WHEN {_metric_value("denominator")} > 0 THEN {_metric_value("numerator")} / {_metric_value("denominator")}
        END AS signal_value
    FROM (SELECT DISTINCT * FROM site_readings) JOIN signal_rules USING (system_kind))"""

RULE_DRIVEN_ANOMALIES = f"""
SELECT reading_id, rule_id, site_id, observed_at, signal_name, signal_value, threshold
FROM {_SIGNALS} WHERE {_breaches("signal_value")}
"""

RULE_DRIVEN_ASSESSMENT = f"""
SELECT *, if(bool_or(breached) OVER (PARTITION BY site_id), 'DEGRADED', 'STABLE') AS system_state
FROM (
    SELECT site_id, rule_id, count(signal_value) AS value_count, avg(signal_value) AS avg_signal,
        {_breaches("avg_signal")} AS breached
    FROM {_SIGNALS} GROUP BY site_id, rule_id, direction, threshold
)
"""

EVENT_HOURLY_ASSESSMENT = """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests,
    count(*) FILTER (event_type = 'error') AS errors,
    coalesce(sum(floor(value)) FILTER (value BETWEEN 0 AND 1e9), 0)::BIGINT AS total_latency_ms,
    errors / requests AS error_rate, total_latency_ms / requests AS avg_latency_ms,
    if(error_rate > 0.3 OR avg_latency_ms > 60, 'DEGRADED', 'STABLE') AS system_state
FROM events WHERE ts IS NOT NULL GROUP BY 1
"""

PLATFORM_ACTIVITY_TREND = """
WITH days AS (
    SELECT ts::DATE AS activity_date, count(*) AS event_count,
        count(DISTINCT user_id) AS active_users, avg((event_type = 'error')::INT) AS error_rate
    FROM events WHERE ts IS NOT NULL GROUP BY 1
)
SELECT * EXCLUDE (week_users), week_users / 7 AS baseline_users,
    CASE WHEN active_users * 700 > week_users * 102 THEN 'GROWING'
         WHEN active_users * 700 < week_users * 98 THEN 'DECLINING'
         WHEN week_users IS NOT NULL THEN 'STABLE' END AS trend
FROM (
    SELECT *, if(activity_date < (SELECT min(activity_date) FROM days) + 7, NULL, (
        SELECT coalesce(sum(active_users), 0) FROM days b
        WHERE d.activity_date - b.activity_date BETWEEN 1 AND 7
    )) AS week_users
    FROM days d
)
"""
