"""What the export jobs return, in DuckDB SQL over the input tables. Named after the jobs."""


def parse_timestamp_sql(
    text: str,
    pattern: str = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    layout: str = "%Y-%m-%d %H:%M:%S",
) -> str:
    """An expression for text that has exactly the layout and is a real time, else null."""
    time = f"try_strptime({text}, '{layout}')"
    return (
        f"if(regexp_full_match({text}, '{pattern}') AND year({time}) > 0, {time}, NULL)"
    )


def _parse_integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def _has_unique_column_sql(title: str) -> str:
    return f"len(list_filter(header, lambda name: name = '{title}')) = 1"


def _get_field_sql(title: str) -> str:
    return f"nullif(fields[list_position(header, '{title}')], '')"


def _records(table: str) -> str:
    """All records of a table of files with their fields, the header as record 0."""
    return rf"""(
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY record_no) AS header
    FROM (
        SELECT * EXCLUDE (line), list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
        FROM (
            SELECT * EXCLUDE (lines), unnest(lines) AS line,
                generate_subscripts(lines, 1) - 1 AS record_no
            FROM (
                SELECT * EXCLUDE (file_text), regexp_extract_all(
                    regexp_replace(file_text, '^\x{{FEFF}}', ''), '(?:[^"\r\n]|"[^"]*")+'
                ) AS lines
                FROM {table}
            )
        )
    ))"""


def _validate_records_sql(
    table: str, integers: dict[str, str], texts: dict[str, str]
) -> str:
    """Data records with their reject_reason and, if that is null, their values by name."""
    header_fits = " AND ".join(
        _has_unique_column_sql(title) for title in (integers | texts).values()
    )
    bad_number = " OR ".join(
        f"({_get_field_sql(title)} IS NOT NULL AND {_parse_integer_sql(_get_field_sql(title))} IS NULL)"
        for title in integers.values()
    )
    values = {
        name: _parse_integer_sql(_get_field_sql(title))
        for name, title in integers.items()
    }
    values |= {name: _get_field_sql(title) for name, title in texts.items()}
    accepted = ", ".join(
        f"if(reject_reason IS NULL, {value}, NULL) AS {name}"
        for name, value in values.items()
    )
    return f"""(
    SELECT *, {accepted}
    FROM (
        SELECT *, CASE WHEN NOT ({header_fits}) THEN 'bad_header'
                       WHEN len(fields) <> len(header) THEN 'field_count'
                       WHEN {bad_number} THEN 'bad_number' END AS reject_reason
        FROM {_records(table)} WHERE record_no > 0
    ))"""


_COUNTER_COLUMNS = ("requests", "errors", "total_latency_ms")

METRIC_RECORDS = _validate_records_sql(
    "metric_files", {name: name for name in _COUNTER_COLUMNS}, {}
)

VALID_METRIC_FILES = f"""(
    SELECT file_id FROM {_records("metric_files")}
    WHERE record_no = 0 AND {" AND ".join(map(_has_unique_column_sql, _COUNTER_COLUMNS))})"""

VISIT_RECORDS = _validate_records_sql(
    "visit_files",
    {
        "total_wait_time_min": "Total Wait Time (min)",
        "patient_satisfaction": "Patient Satisfaction",
        "nurse_to_patient_ratio": "Nurse-to-Patient Ratio",
    },
    {"visit_date": "Visit Date", "patient_outcome": "Patient Outcome"},
)

METRIC_CSV_INGEST = f"""
SELECT file_id, record_no, service_id, requests, errors, total_latency_ms, reject_reason
FROM {METRIC_RECORDS}
"""

VISIT_CSV_INGEST = f"""
SELECT file_id, record_no, hospital_id, {parse_timestamp_sql("visit_date")} AS visit_datetime,
    patient_outcome, total_wait_time_min, patient_satisfaction, nurse_to_patient_ratio,
    if(reject_reason IS NULL, {_get_field_sql("Notes")}, NULL) AS visit_note, reject_reason
FROM {VISIT_RECORDS}
"""

CSV_TYPE_INFERENCE = rf"""
WITH records AS (
    SELECT 'metric_files' AS source_table, file_id, record_no, header, fields
    FROM {_records("metric_files")}
    UNION ALL
    SELECT 'visit_files', file_id, record_no, header, fields FROM {_records("visit_files")}
), cells AS (
    SELECT source_table, file_id, record_no, generate_subscripts(header, 1) - 1 AS column_index,
        unnest(header) AS column_name, unnest(fields) AS field
    FROM records WHERE len(fields) = len(header)
), examined AS (
    SELECT *, record_no > 0 AND field <> '' AS filled FROM cells
)
SELECT source_table, file_id, column_index, column_name,
    CASE WHEN bool_and({_parse_integer_sql("field")} IS NOT NULL) FILTER (filled) THEN 'bigint'
         WHEN bool_and(regexp_full_match(field, '-?\d+(\.\d+)?([eE][+-]?\d+)?')) FILTER (filled)
         THEN 'double' ELSE 'string' END AS inferred_type,
    count(*) FILTER (filled) AS value_count,
    count(*) FILTER (record_no > 0 AND NOT filled) AS null_count
FROM examined GROUP BY ALL
"""

_DATE_LAYOUTS = (
    ("yyyy-MM-dd HH:mm:ss", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    ("yyyy-MM-dd''T''HH:mm:ss", r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"),
    ("dd/MM/yyyy HH:mm", r"\d\d/\d\d/\d{4} \d\d:\d\d", "%d/%m/%Y %H:%M"),
    ("MM/dd/yyyy HH:mm", r"\d\d/\d\d/\d{4} \d\d:\d\d", "%m/%d/%Y %H:%M"),
    ("yyyy-MM-dd", r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
)

_LAYOUT_PARSE_ATTEMPTS = " UNION ALL ".join(
    f"""SELECT file_id, record_no, {place} AS place, '{name}' AS layout, date_text,
        {parse_timestamp_sql("date_text", pattern, layout)} AS parsed FROM dates"""
    for place, (name, pattern, layout) in enumerate(_DATE_LAYOUTS)
)

_DATE_CTES = f"""WITH dates AS (
    SELECT file_id, record_no,
        if(record_no > 0, {_get_field_sql("Visit Date")}, NULL) AS date_text
    FROM {_records("visit_files")}
    WHERE {_has_unique_column_sql("Visit Date")} AND len(fields) = len(header))"""

DATE_LAYOUT_INFERENCE = f"""
{_DATE_CTES}
SELECT file_id, if(count(parsed) > 0, layout, NULL) AS date_layout, count(parsed) AS parsed_count,
    count(date_text) - count(parsed) AS failed_count,
    min(parsed) AS first_visit, max(parsed) AS last_visit
FROM ({_LAYOUT_PARSE_ATTEMPTS}) GROUP BY file_id, place, layout
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(parsed) DESC, place) = 1
"""

VISIT_DATE_RECOVERY = f"""
{_DATE_CTES}
SELECT file_id, record_no,
    strftime(max(parsed) FILTER (layout = date_layout), '%Y-%m-%d %H:%M:%S') AS visit_date,
    date_layout
FROM ({_LAYOUT_PARSE_ATTEMPTS}) JOIN ({DATE_LAYOUT_INFERENCE}) USING (file_id)
WHERE record_no > 0 GROUP BY file_id, record_no, date_layout
"""
