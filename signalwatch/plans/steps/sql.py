"""DuckDB reference queries over the input tables, named after the step-level jobs they match."""

from signalwatch.plans.emergency import sql as visits
from signalwatch.plans.emergency.sql import MONITORED, SCORED, MONITORED_ROUNDED
from signalwatch.plans.services import sql as services

_MONITORING_COLUMNS = (
    f"visit_datetime, {visits.MEAN_COLUMNS}, anomaly_count, system_state_row"
)

DERIVE_SIGNALS = (
    f"SELECT * RENAME (latency AS avg_latency_ms) FROM {services.ALL_OBSERVATIONS}"
)

RATIO_SIGNAL = f"SELECT observation_id, requests, error_rate, avg_latency_ms FROM ({DERIVE_SIGNALS})"

GUARDED_RATIO = f"SELECT observation_id, errors, requests_per_error FROM {services.ALL_OBSERVATIONS}"

FILTER_ANY_BREACH = f"""
SELECT * EXCLUDE (error_rate, latency, requests_per_error)
FROM {services.ALL_OBSERVATIONS} WHERE {services.IS_ANOMALOUS}
"""

GLOBAL_MEAN = f"""
SELECT count(*) AS observation_count, {services.EXTENDED_MEANS}
FROM {services.ALL_OBSERVATIONS} WHERE requests > 0
"""

BINARY_STATE = f"SELECT {services.HEALTH_AGGREGATES} FROM {services.ALL_OBSERVATIONS} WHERE requests > 0"

CSV_SINK_SUMMARY = f"""
SELECT count(*) AS observation_count, {services.EXTENDED_MEANS}, {services.STATE_EXPR} AS system_state
FROM {services.ALL_OBSERVATIONS}
"""

ROW_COUNTS = f"""
SELECT 'system_metrics' AS source_table, count(*) AS loaded_rows,
    count(*) FILTER ({services.IS_ANOMALOUS}) AS anomalous_rows
FROM {services.ALL_OBSERVATIONS}
UNION ALL SELECT 'ed_visits', count(*), count(*) FILTER (anomaly_count > 0) FROM {SCORED}
"""

PARSE_TIMESTAMP = (
    f"SELECT visit_id, visit_date, visit_datetime FROM {visits.ALL_VISITS}"
)

SORT_BY_TIME = f"SELECT place AS row_index, visit_datetime, visit_id FROM {SCORED}"

CATEGORY_FLAG = f"""
SELECT visit_id, patient_outcome, lwbs AS left_without_being_seen_flag FROM {visits.ALL_VISITS}
"""

THRESHOLD_FLAG = """
SELECT visit_id, total_wait_time_min, (total_wait_time_min > 180)::BIGINT AS high_wait_flag
FROM ed_visits
"""

ROLLING_MEAN = f"""
SELECT visit_id, rolling_avg_wait_time, rolling_avg_satisfaction, rolling_avg_nurse_patient_ratio
FROM {SCORED}
"""

ROLLING_STD = f"SELECT visit_id, rolling_std_wait_time FROM {SCORED}"

ROLLING_RATE = f"SELECT visit_id, rolling_left_without_being_seen_rate FROM {SCORED}"

UPPER_LIMIT_RULE = f"""
SELECT visit_id, rolling_avg_wait_time, wait_time_anomaly, rolling_left_without_being_seen_rate,
    lwbs_anomaly
FROM {SCORED}
"""

LOWER_LIMIT_RULE = f"""
SELECT visit_id, rolling_avg_satisfaction, satisfaction_anomaly, rolling_avg_nurse_patient_ratio,
    staffing_anomaly
FROM {SCORED}
"""

ANOMALY_COUNT = f"SELECT visit_id, {visits.FLAG_COLUMNS}, anomaly_count FROM {SCORED}"

ROW_STATE = f"SELECT visit_id, anomaly_count, system_state_row FROM {SCORED}"

FILTER_ANOMALOUS_ROWS = f"""
SELECT visit_id, {visits.MEAN_COLUMNS}, anomaly_count FROM {SCORED} WHERE anomaly_count > 0
"""

GLOBAL_MAX = f"SELECT max(anomaly_count) AS max_anomaly_count FROM {SCORED}"

OVERALL_STATE = f"""
SELECT max_anomaly_count, avg_anomaly_count, avg_rolling_wait_time,
    avg_rolling_nurse_patient_ratio, system_state
FROM ({visits.ED_ASSESSMENT})
"""

SELECT_COLUMNS = f"SELECT visit_id, {_MONITORING_COLUMNS} FROM {SCORED}"

DROP_INCOMPLETE_ROWS = f"SELECT visit_id, {_MONITORING_COLUMNS} FROM {MONITORED}"

CSV_SINK_SERIES = f"{DROP_INCOMPLETE_ROWS} ORDER BY place"

ROUND_SIGNALS = f"SELECT visit_id, {visits.MEAN_COLUMNS} FROM {MONITORED_ROUNDED}"

LATEST_ROW = (
    f"SELECT {_MONITORING_COLUMNS} FROM {MONITORED_ROUNDED} WHERE row_index = n - 1"
)

CURRENT_STATE = (
    f"SELECT anomaly_count, system_state_row AS current_state FROM ({LATEST_ROW})"
)

KPI_LABEL = f"""
SELECT visit_id, printf('%.1f min', rolling_avg_wait_time) AS wait_text,
    printf('%.2f', rolling_avg_satisfaction) AS satisfaction_text
FROM {MONITORED_ROUNDED}
"""

KPI_BAND_HIGH = f"SELECT visit_id, rolling_avg_wait_time, {visits.WAIT_BAND} AS band FROM {MONITORED_ROUNDED}"

KPI_BAND_LOW = f"""
SELECT visit_id, rolling_avg_satisfaction, {visits.SATISFACTION_BAND} AS band FROM {MONITORED_ROUNDED}
"""

ANOMALY_BAND = (
    f"SELECT visit_id, anomaly_count, {visits.COUNT_BAND} AS band FROM {MONITORED}"
)

STATE_BAND = f"SELECT visit_id, system_state_row, {visits.ROW_STATE_BAND} AS band FROM {MONITORED}"

SEVERITY_LEVEL = f"""
SELECT visit_id, anomaly_count, least(anomaly_count, 3) AS severity_level FROM {MONITORED}
"""

STRIDE_SAMPLE = f"""
SELECT row_index, visit_id, visit_datetime
FROM {MONITORED} WHERE row_index % greatest(n // 8, 1) = 0
"""

DATE_LABEL = f"""
SELECT visit_id, strftime(visit_datetime, '%Y-%m-%d') AS date_label FROM {visits.ALL_VISITS}
"""

WAIT_TIME_BIN = f"""
SELECT visit_id, total_wait_time_min, {visits.WAIT_BIN} AS wait_time_bin FROM {visits.ALL_VISITS}
"""

GROUPED_MEAN = f"SELECT * EXCLUDE (row_index) FROM ({visits.BINNED_RESPONSE})"

SORT_BY_BIN = f"""
SELECT row_number() OVER (ORDER BY wait_time_bin NULLS FIRST) - 1 AS row_index, wait_time_bin,
    count(*) AS visit_count
FROM ({WAIT_TIME_BIN}) GROUP BY wait_time_bin
"""
