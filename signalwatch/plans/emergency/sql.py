"""DuckDB reference queries for the emergency jobs. Each query is named after its job."""

from itertools import combinations

from signalwatch.plans.exports.sql import VISIT_RECORDS, parse_timestamp_sql
from signalwatch.plans.services.sql import DRIFT_COLUMNS


def prepare_visits_sql(source: str) -> str:
    """Build a subquery that adds ``visit_datetime`` and short aliases for the four signals."""
    return f"""(
    SELECT *, {parse_timestamp_sql("visit_date")} AS visit_datetime,
        total_wait_time_min AS wait, patient_satisfaction AS satisfaction,
        (patient_outcome = 'Left Without Being Seen')::BIGINT AS lwbs,
        nurse_to_patient_ratio AS nurse_ratio
    FROM {source})"""


def apply_rules_sql(source: str) -> str:
    """Build a subquery that derives rule flags, anomaly count and state from the rolling means."""
    return f"""(
    SELECT *, rolling_avg_wait_time > 120 AS wait_time_anomaly,
        rolling_avg_satisfaction < 2.5 AS satisfaction_anomaly,
        rolling_left_without_being_seen_rate > 0.08 AS lwbs_anomaly,
        rolling_avg_nurse_patient_ratio < 3 AS staffing_anomaly,
        wait_time_anomaly::BIGINT + satisfaction_anomaly::BIGINT + lwbs_anomaly::BIGINT
            + staffing_anomaly::BIGINT AS anomaly_count,
        CASE WHEN anomaly_count >= 3 THEN 'CRITICAL' WHEN anomaly_count >= 1 THEN 'WARNING'
             ELSE 'STABLE' END AS system_state_row
    FROM {source})"""


def guarded_mean_sql(signal: str, over: str = "") -> str:
    """Build an aggregate or window mean that is NULL with fewer than ten non-null values."""
    return f"if(count({signal}) {over} >= 10, sum({signal}) {over} / count({signal}) {over}, NULL)"


def rolling_means_sql(over: str = "") -> str:
    """Build the select list for the four rolling means, as aggregates or window expressions."""
    signals = ("wait", "satisfaction", "lwbs", "nurse_ratio")
    return ", ".join(
        f"{guarded_mean_sql(signal, over)} AS {name}"
        for signal, name in zip(signals, _MEAN_NAMES, strict=True)
    )


def scored(source: str, partition_by: str = "") -> str:
    """Build a subquery that scores prepared visits and adds a per-partition index, ``place``."""
    return apply_rules_sql(
        f"""(
    SELECT *, row_number() OVER w - 1 AS place, {rolling_means_sql("OVER w")},
        if(count(wait) OVER w >= 10, stddev_samp(wait) OVER w, NULL) AS rolling_std_wait_time
    FROM {source}
    WINDOW w AS ({partition_by} ORDER BY visit_datetime NULLS FIRST, visit_id ROWS 49 PRECEDING))"""
    )


def monitored_visits_sql(scored_visits: str, partition_by: str = "") -> str:
    """Build a subquery of the scored visits with a non-null timestamp and anomaly count.

    Adds the row index, the partition's row count and the next visit's timestamp.
    """
    return f"""(
    SELECT *, row_number() OVER w - 1 AS row_index, count(*) OVER ({partition_by}) AS n,
        lead(visit_datetime) OVER w AS next_time
    FROM {scored_visits} WHERE visit_datetime IS NOT NULL AND anomaly_count IS NOT NULL
    WINDOW w AS ({partition_by} ORDER BY place))"""


def round_mean_sql(value: str) -> str:
    """Build an expression that rounds a mean half-to-even to two decimals for display."""
    return f"round_even({value} * 100, 0) / 100"


_MEAN_NAMES = (
    "rolling_avg_wait_time",
    "rolling_avg_satisfaction",
    "rolling_left_without_being_seen_rate",
    "rolling_avg_nurse_patient_ratio",
)

BY_HOSPITAL = "PARTITION BY hospital_id"
MEAN_COLUMNS = ", ".join(_MEAN_NAMES)
ROUNDED_MEANS = ", ".join(f"{round_mean_sql(name)} AS {name}" for name in _MEAN_NAMES)
FLAG_COLUMNS = "wait_time_anomaly, satisfaction_anomaly, lwbs_anomaly, staffing_anomaly"

ALL_VISITS = prepare_visits_sql("ed_visits")
DISTINCT_VISITS = prepare_visits_sql("(SELECT DISTINCT * FROM ed_visits)")
ATTRIBUTED_VISITS = f"(FROM {DISTINCT_VISITS} WHERE hospital_id IS NOT NULL AND visit_datetime IS NOT NULL)"
SCORED = scored(ALL_VISITS)
MONITORED = monitored_visits_sql(SCORED)
MONITORED_ROUNDED = f"(SELECT * REPLACE ({ROUNDED_MEANS}) FROM {MONITORED})"

_SCORED_BY_HOSPITAL = scored(ALL_VISITS, BY_HOSPITAL)
_MONITORED_BY_HOSPITAL = monitored_visits_sql(_SCORED_BY_HOSPITAL, BY_HOSPITAL)

WAIT_BAND = """CASE WHEN rolling_avg_wait_time >= 138 THEN 'red'
    WHEN rolling_avg_wait_time >= 120 THEN 'orange' ELSE 'green' END"""
SATISFACTION_BAND = """CASE WHEN rolling_avg_satisfaction <= 2.52 THEN 'red'
    WHEN rolling_avg_satisfaction <= 2.8 THEN 'orange' ELSE 'green' END"""
COUNT_BAND = "['green', 'gold', 'orange', 'red', 'red'][anomaly_count + 1]"
ROW_STATE_BAND = """CASE system_state_row WHEN 'CRITICAL' THEN 'red' WHEN 'WARNING' THEN 'orange'
    ELSE 'green' END"""

_ASSESSMENT_AGGREGATES = """
    avg(wait) AS avg_total_wait_time, avg(satisfaction) AS avg_patient_satisfaction,
    avg(nurse_ratio) AS avg_nurse_patient_ratio, avg(lwbs) AS avg_left_without_being_seen_rate,
    avg((wait > 180)::INT) AS high_wait_rate,
    avg(rolling_avg_wait_time) AS avg_rolling_wait_time,
    avg(rolling_avg_satisfaction) AS avg_rolling_satisfaction,
    avg(rolling_left_without_being_seen_rate) AS avg_rolling_lwbs_rate,
    avg(rolling_avg_nurse_patient_ratio) AS avg_rolling_nurse_patient_ratio,
    max(anomaly_count) AS max_anomaly_count, avg(anomaly_count) AS avg_anomaly_count,
    CASE WHEN max_anomaly_count >= 2
           OR (avg_rolling_wait_time > 120 AND avg_rolling_nurse_patient_ratio < 3) THEN 'CRITICAL'
         WHEN avg_anomaly_count >= 1 THEN 'WARNING' ELSE 'STABLE' END AS system_state"""

ORDERED_VISIT_FLAGS = f"""
SELECT place AS row_index, visit_id, visit_datetime, lwbs AS left_without_being_seen_flag,
    (wait > 180)::BIGINT AS high_wait_flag
FROM {SCORED}
"""

ROLLING_SIGNALS = f"SELECT place AS row_index, visit_id, {MEAN_COLUMNS}, rolling_std_wait_time FROM {SCORED}"

SCORED_VISITS = f"""
SELECT place AS row_index, visit_id, {FLAG_COLUMNS}, anomaly_count, system_state_row FROM {SCORED}
"""

ANOMALOUS_VISITS = f"""
SELECT place AS row_index, visit_id, visit_datetime, anomaly_count,
    list_where(['wait_time', 'satisfaction', 'lwbs', 'staffing'], [{FLAG_COLUMNS}]) AS reasons
FROM {SCORED} WHERE anomaly_count > 0
"""

ED_ASSESSMENT = f"SELECT {_ASSESSMENT_AGGREGATES} FROM {SCORED}"

HOSPITAL_ASSESSMENT = f"SELECT hospital_id, {_ASSESSMENT_AGGREGATES} FROM {_SCORED_BY_HOSPITAL} GROUP BY 1"

ROLLING_MONITORING = f"SELECT visit_datetime, {MEAN_COLUMNS}, anomaly_count, system_state_row FROM {MONITORED_ROUNDED}"

HOSPITAL_ROLLING_MONITORING = f"""
SELECT hospital_id, row_index, visit_datetime, {ROUNDED_MEANS}, anomaly_count, system_state_row
FROM {_MONITORED_BY_HOSPITAL}
"""

KPI_SNAPSHOT = f"""
SELECT unnest(['Rolling Wait Time', 'Rolling Satisfaction', 'Current Anomaly Level',
               'System State']) AS title,
    unnest([printf('%.1f min', rolling_avg_wait_time), printf('%.2f', rolling_avg_satisfaction),
            anomaly_count::VARCHAR, system_state_row]) AS value_text,
    unnest(['Threshold: 120', 'Warn: 2.8 | Crit: 2.5', 'Combined active signals',
            'Current overall status']) AS subtitle,
    unnest([{WAIT_BAND}, {SATISFACTION_BAND}, {COUNT_BAND}, {ROW_STATE_BAND}]) AS band
FROM {MONITORED_ROUNDED} WHERE row_index = n - 1
"""

HOSPITAL_KPI_BOARD = f"""
SELECT hospital_id, hospital_name, visit_datetime AS as_of, rolling_avg_wait_time,
    rolling_avg_satisfaction, anomaly_count, {WAIT_BAND} AS wait_band,
    {SATISFACTION_BAND} AS satisfaction_band, system_state_row AS current_state
FROM (SELECT * REPLACE ({ROUNDED_MEANS}) FROM {_MONITORED_BY_HOSPITAL} WHERE row_index = n - 1)
LEFT JOIN hospitals USING (hospital_id)
"""

ALERT_TIMELINE = f"""
SELECT row_index, visit_datetime, least(anomaly_count, 3) AS severity_level,
    if(row_index % greatest(n // 8, 1) = 0, strftime(visit_datetime, '%Y-%m-%d'), NULL)
        AS tick_label
FROM {MONITORED}
"""

ALERT_SPANS = f"""
SELECT row_index, visit_datetime AS span_start, next_time AS span_end, rolling_avg_wait_time
FROM {MONITORED_ROUNDED} WHERE next_time IS NOT NULL AND rolling_avg_wait_time > 120
"""

TIERED_ALERT_SPANS = f"""
SELECT row_index, tier, visit_datetime AS span_start, next_time AS span_end,
    rolling_avg_satisfaction
FROM {MONITORED_ROUNDED}
JOIN (VALUES ('warning', 2.8), ('critical', 2.5)) t(tier, bound) ON rolling_avg_satisfaction < bound
WHERE next_time IS NOT NULL
"""

DASHBOARD_DOWNSAMPLE = f"""
SELECT 1000 * row_index // n AS point_no, count(*) AS row_count,
    min(visit_datetime) AS first_time, max(visit_datetime) AS last_time,
    min(rolling_avg_wait_time) AS min_rolling_wait, max(rolling_avg_wait_time) AS max_rolling_wait,
    min(rolling_avg_satisfaction) AS min_rolling_satisfaction,
    least(max(anomaly_count), 3) AS severity_level
FROM {MONITORED} GROUP BY 1
"""

WAIT_BIN = "wait - (wait % 10 + 10) % 10"

BINNED_RESPONSE = f"""
SELECT row_number() OVER (ORDER BY wait_time_bin NULLS FIRST) - 1 AS row_index, *
FROM (
    SELECT {WAIT_BIN} AS wait_time_bin, avg(satisfaction) AS avg_patient_satisfaction
    FROM {ALL_VISITS} GROUP BY 1
)
"""

ED_MONITORING_RUN = f"""
WITH exported AS (
    SELECT *, [file_id, record_no] AS visit_id FROM {VISIT_RECORDS} WHERE reject_reason IS NULL
), visits AS {scored(prepare_visits_sql("exported"))},
shown AS (SELECT * REPLACE ({ROUNDED_MEANS}) FROM {monitored_visits_sql("visits")}),
spans AS (FROM shown WHERE next_time IS NOT NULL)
SELECT *, (SELECT system_state FROM (SELECT {_ASSESSMENT_AGGREGATES} FROM visits)) AS system_state
FROM (
    SELECT 'ed_assessment' AS artifact, 1 AS row_count
    UNION ALL SELECT 'rolling_monitoring', count(*) FROM shown
    UNION ALL SELECT 'kpi_snapshot', 4 * least(count(*), 1) FROM shown
    UNION ALL SELECT 'alert_timeline', count(*) FROM shown
    UNION ALL SELECT 'alert_spans', count(*) FROM spans WHERE rolling_avg_wait_time > 120
    UNION ALL SELECT 'tiered_alert_spans', count(*) FILTER (rolling_avg_satisfaction < 2.8)
        + count(*) FILTER (rolling_avg_satisfaction < 2.5) FROM spans
    UNION ALL SELECT 'binned_response', count(*) FROM (SELECT DISTINCT {WAIT_BIN} FROM visits)
)
"""

_EPISODE_AGGREGATES = """min(visit_datetime) AS started_at, last(next_time ORDER BY place) AS ended_at,
    count(*) AS row_count, max(anomaly_count) AS max_anomaly_count,
    max(rolling_avg_wait_time) AS peak_rolling_wait"""

ALERT_EPISODES = f"""
SELECT row_number() OVER (ORDER BY run) AS episode_no, {_EPISODE_AGGREGATES}
FROM (SELECT *, sum((anomaly_count = 0)::INT) OVER (ORDER BY place) AS run FROM {MONITORED})
WHERE anomaly_count > 0 GROUP BY run
"""

HOSPITAL_ALERT_EPISODES = f"""
SELECT hospital_id, row_number() OVER ({BY_HOSPITAL} ORDER BY run) AS episode_no, {_EPISODE_AGGREGATES}
FROM (
    SELECT *, sum((anomaly_count = 0)::INT) OVER ({BY_HOSPITAL} ORDER BY place) AS run
    FROM {_MONITORED_BY_HOSPITAL}
)
WHERE anomaly_count > 0 GROUP BY hospital_id, run
"""

HOSPITAL_TIME_IN_STATE = f"""
SELECT hospital_id, system_state_row AS system_state, count(*) AS row_count,
    coalesce(sum(date_diff('second', visit_datetime, next_time)), 0)::BIGINT AS seconds_in_state,
    count(*) FILTER (previous IS DISTINCT FROM system_state_row) AS entry_count
FROM (
    SELECT *, lag(system_state_row) OVER ({BY_HOSPITAL} ORDER BY place) AS previous
    FROM {_MONITORED_BY_HOSPITAL}
) GROUP BY 1, 2
"""

RULE_COOCCURRENCE = f"""
SELECT {FLAG_COLUMNS}, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
    count(DISTINCT hospital_id) AS hospital_count
FROM {_SCORED_BY_HOSPITAL} WHERE anomaly_count IS NOT NULL GROUP BY {FLAG_COLUMNS}
"""

CROWDING_RESPONSE = f"""
SELECT minutes - (minutes % 10 + 10) % 10 AS rolling_wait_bin, staffing_anomaly,
    count(*) AS row_count, avg(lwbs) AS lwbs_rate, avg(satisfaction) AS avg_patient_satisfaction
FROM (SELECT *, floor(rolling_avg_wait_time)::BIGINT AS minutes FROM {_SCORED_BY_HOSPITAL})
WHERE visit_datetime IS NOT NULL AND minutes IS NOT NULL AND staffing_anomaly IS NOT NULL
GROUP BY 1, 2
"""

WINDOW_SIZE_SWEEP = " UNION ALL ".join(f"""
SELECT {size}::BIGINT AS window_size, count(mean) AS scored_rows,
    count(*) FILTER (mean > 120) AS alert_rows,
    count(*) FILTER (mean > 120 AND coalesce(previous, 0) <= 120) AS alert_starts,
    avg(mean) AS avg_rolling_wait_time, max(mean) AS peak_rolling_wait
FROM (
    SELECT mean, lag(mean) OVER (ORDER BY place) AS previous
    FROM (
        SELECT row_number() OVER w AS place, {guarded_mean_sql("wait", "OVER w")} AS mean
        FROM {ALL_VISITS}
        WINDOW w AS (ORDER BY visit_datetime NULLS FIRST, visit_id ROWS {size - 1} PRECEDING)
    )
)""" for size in (10, 50, 250, 1000, 10000))

WAIT_OUTLIERS = f"""
SELECT visit_id, hospital_id, total_wait_time_min, avg(wait) OVER w AS baseline_mean,
    stddev_samp(wait) OVER w AS baseline_std, (wait - baseline_mean) / baseline_std AS z_score
FROM {ATTRIBUTED_VISITS}
WINDOW w AS (
    {BY_HOSPITAL} ORDER BY visit_datetime, visit_id ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
QUALIFY count(wait) OVER w >= 10 AND min(wait) OVER w < max(wait) OVER w AND abs(z_score) > 3
"""

TRAILING_DAY_WAIT = f"""
SELECT DISTINCT hospital_id, visit_datetime, count(*) OVER w AS visit_count,
    {guarded_mean_sql("wait", "OVER w")} AS avg_wait_time,
    {guarded_mean_sql("lwbs", "OVER w")} AS lwbs_rate, avg_wait_time > 120 AS wait_time_anomaly
FROM {ATTRIBUTED_VISITS}
WINDOW w AS ({BY_HOSPITAL} ORDER BY visit_datetime RANGE INTERVAL 86399 SECOND PRECEDING)
"""

REGION_WEEKLY_REPORT = f"""
SELECT region_name, date_trunc('week', visit_datetime)::DATE AS week_start, count(*) AS visit_count,
    avg(wait) AS avg_total_wait_time, avg(satisfaction) AS avg_patient_satisfaction,
    avg(nurse_ratio) AS avg_nurse_patient_ratio, avg(lwbs) AS lwbs_rate,
    avg((wait > 180)::INT) AS high_wait_rate,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait,
    list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_wait
FROM {DISTINCT_VISITS} LEFT JOIN hospitals USING (hospital_id)
WHERE visit_datetime IS NOT NULL GROUP BY 1, 2
"""

PEAK_HOUR_PROFILE = f"""
SELECT *, if(avg_wait_time IS NULL, NULL,
    rank() OVER ({BY_HOSPITAL} ORDER BY avg_wait_time DESC NULLS LAST)) AS wait_rank
FROM (
    SELECT hospital_id, hour(visit_datetime) AS hour_of_day, count(*) AS visit_count,
        count(*) / sum(count(*)) OVER ({BY_HOSPITAL}) AS visit_share,
        sum(wait) / count(wait) AS avg_wait_time, avg(nurse_ratio) AS avg_nurse_patient_ratio,
        avg(lwbs) AS lwbs_rate
    FROM {ATTRIBUTED_VISITS} GROUP BY 1, 2
)
"""

HOSPITAL_WEEKLY_DRIFT = f"""
WITH weeks AS (
    SELECT hospital_id, date_trunc('week', visit_datetime)::DATE AS week_start, metric,
        sum(amount) AS total, count(amount) AS amounts
    FROM (
        SELECT *, unnest(['wait', 'satisfaction', 'nurse_ratio']) AS metric,
            unnest([wait, satisfaction, nurse_ratio]) AS amount
        FROM {ATTRIBUTED_VISITS}
    ) GROUP BY ALL
)
SELECT hospital_id, week_start, metric, sum(total) OVER w / sum(amounts) OVER w AS baseline_mean,
    total / amounts AS current_mean, {DRIFT_COLUMNS}
FROM weeks
WINDOW w AS ({BY_HOSPITAL}, metric ORDER BY week_start
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

WAIT_DISTRIBUTION_DRIFT = f"""
SELECT hospital_id, count(*) FILTER (early) AS baseline_count,
    count(*) FILTER (NOT early) AS current_count, max(abs(early_share - late_share)) AS ks_distance
FROM (
    SELECT hospital_id, early,
        sum(early::INT) OVER w / nullif(sum(early::INT) OVER h, 0) AS early_share,
        sum((NOT early)::INT) OVER w / nullif(sum((NOT early)::INT) OVER h, 0) AS late_share
    FROM (SELECT *, visit_datetime < '2024-03-01' AS early FROM {ATTRIBUTED_VISITS} WHERE wait IS NOT NULL)
    WINDOW h AS ({BY_HOSPITAL}), w AS ({BY_HOSPITAL} ORDER BY wait)
) GROUP BY hospital_id
"""

SIGNAL_CORRELATIONS = " UNION ALL ".join(
    f"""
SELECT hospital_id, '{a}' AS signal_a, '{b}' AS signal_b, count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (
    SELECT hospital_id, if({b} IS NULL, NULL, {a}) AS x, if({a} IS NULL, NULL, {b}) AS y
    FROM {DISTINCT_VISITS} WHERE hospital_id IS NOT NULL
) GROUP BY hospital_id"""
    for a, b in combinations(("wait", "satisfaction", "nurse_ratio", "lwbs"), 2)
)

VISIT_VALIDATION = f"""
SELECT visit_id, hospital_id, list_filter([
    if(hospital_id IS NULL, 'missing_hospital', NULL),
    if(visit_datetime IS NULL, 'bad_date', NULL),
    if(visit_datetime > recorded_at, 'future_date', NULL),
    if(wait < 0 OR wait > 1440, 'wait_range', NULL),
    if(satisfaction < 1 OR satisfaction > 5, 'satisfaction_range', NULL),
    if(nurse_ratio < 1, 'nurse_ratio_range', NULL),
    if(patient_outcome NOT IN ('Discharged', 'Admitted', 'Transferred', 'Left Without Being Seen'),
        'unknown_outcome', NULL)
], lambda reason: reason IS NOT NULL) AS reasons
FROM {DISTINCT_VISITS} WHERE len(reasons) > 0
"""

_VISIT_COLUMNS = """visit_id, hospital_id, visit_date, total_wait_time_min, patient_satisfaction,
    nurse_to_patient_ratio, patient_outcome"""

VISIT_CORRECTIONS_MERGE = f"""
SELECT DISTINCT {_VISIT_COLUMNS}, NULL::BIGINT AS correction_id
FROM ed_visits ANTI JOIN visit_corrections USING (visit_id)
UNION ALL
SELECT {_VISIT_COLUMNS}, correction_id FROM visit_corrections
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY corrected_at DESC, correction_id DESC) = 1
    AND change_kind <> 'void'
"""

MONITORING_RESTATEMENT = f"""
WITH corrected AS ({VISIT_CORRECTIONS_MERGE})
SELECT visit_id, o.system_state_row AS old_state, n.system_state_row AS new_state
FROM {scored(DISTINCT_VISITS, BY_HOSPITAL)} o
FULL JOIN {scored(prepare_visits_sql("corrected"), BY_HOSPITAL)} n USING (visit_id)
WHERE old_state IS DISTINCT FROM new_state
"""

INCREMENTAL_ROLLING_MONITORING = f"""
SELECT visit_id, hospital_id, visit_datetime, {MEAN_COLUMNS}, anomaly_count, system_state_row
FROM {scored(ATTRIBUTED_VISITS, BY_HOSPITAL)} WHERE anomaly_count IS NOT NULL
"""

CURATED_HOSPITAL_RUN = f"""
WITH merged AS (
    SELECT *, hospital_id IS NULL OR visit_datetime IS NULL OR coalesce(
        wait NOT BETWEEN 0 AND 1440 OR satisfaction NOT BETWEEN 1 AND 5 OR nurse_ratio < 1
        OR patient_outcome NOT IN (
            'Discharged', 'Admitted', 'Transferred', 'Left Without Being Seen'), false) AS faulty
    FROM {prepare_visits_sql(f"({VISIT_CORRECTIONS_MERGE})")})
SELECT hospital_id, clean_count, quarantined_count, corrected_count,
    coalesce(monitored_rows, 0) AS monitored_rows, coalesce(episode_count, 0) AS episode_count,
    avg_total_wait_time, avg_anomaly_count, system_state, as_of, current_state
FROM (
    SELECT hospital_id, count(*) FILTER (NOT faulty) AS clean_count,
        count(*) FILTER (faulty) AS quarantined_count, count(correction_id) AS corrected_count
    FROM merged GROUP BY 1)
LEFT JOIN (
    WITH ed_visits AS (SELECT {_VISIT_COLUMNS} FROM merged WHERE NOT faulty)
    FROM ({HOSPITAL_ASSESSMENT})
    LEFT JOIN (
        SELECT hospital_id, count(*) AS monitored_rows
        FROM ({HOSPITAL_ROLLING_MONITORING}) GROUP BY 1) USING (hospital_id)
    LEFT JOIN (
        SELECT hospital_id, count(*) AS episode_count
        FROM ({HOSPITAL_ALERT_EPISODES}) GROUP BY 1) USING (hospital_id)
    LEFT JOIN ({HOSPITAL_KPI_BOARD}) USING (hospital_id)
) USING (hospital_id)
"""

WAITING_ROOM_CENSUS = f"""
WITH stays AS (
    SELECT hospital_id, hour_start, greatest(visit_datetime, hour_start) AS entered,
        least(seen_at, hour_start + INTERVAL 1 HOUR) AS gone
    FROM (
        SELECT hospital_id, visit_datetime, visit_datetime + to_minutes(wait) AS seen_at,
            unnest(range(date_trunc('hour', visit_datetime), seen_at, INTERVAL 1 HOUR))
                AS hour_start
        FROM {ATTRIBUTED_VISITS} WHERE wait BETWEEN 1 AND 1440)),
levels AS (
    SELECT hospital_id, hour_start, moment, count(*) AS waiting
    FROM (SELECT DISTINCT hospital_id, hour_start, entered AS moment FROM stays)
    JOIN stays USING (hospital_id, hour_start)
    WHERE entered <= moment AND moment < gone GROUP BY ALL)
SELECT hospital_id, hour_start, max(if(moment = hour_start, waiting, 0)) AS waiting_at_start,
    max(waiting) AS peak_waiting, first(moment ORDER BY waiting DESC, moment) AS peak_at,
    avg_waiting
FROM levels JOIN (
    SELECT hospital_id, hour_start, sum(epoch(gone - entered)) / 3600 AS avg_waiting
    FROM stays GROUP BY ALL) USING (hospital_id, hour_start)
GROUP BY hospital_id, hour_start, avg_waiting
"""
