"""The input tables and their declared schemas.

Feeds have at-least-once delivery, and a redelivered row is an exact duplicate. Apart from IDs and
arrival times, any value may be null or implausible.
"""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, dict[str, str]] = {
    "ed_visits": {
        "visit_id": "bigint",
        "hospital_id": "bigint",
        "patient_id": "bigint",
        "visit_date": "string",
        "triage_level": "bigint",
        "total_wait_time_min": "bigint",
        "patient_satisfaction": "bigint",
        "nurse_to_patient_ratio": "bigint",
        "patient_outcome": "string",
        "visit_note": "string",
        "recorded_at": "timestamp_ntz",
    },
    "visit_corrections": {
        "correction_id": "bigint",
        "visit_id": "bigint",
        "change_kind": "string",
        "corrected_at": "timestamp_ntz",
        "hospital_id": "bigint",
        "visit_date": "string",
        "total_wait_time_min": "bigint",
        "patient_satisfaction": "bigint",
        "nurse_to_patient_ratio": "bigint",
        "patient_outcome": "string",
    },
    "visit_files": {
        "file_id": "bigint",
        "hospital_id": "bigint",
        "file_name": "string",
        "file_text": "string",
    },
    "hospitals": {
        "hospital_id": "bigint",
        "hospital_name": "string",
        "region_name": "string",
        "beds": "bigint",
    },
    "system_metrics": {
        "observation_id": "bigint",
        "service_id": "bigint",
        "instance_name": "string",
        "observed_at": "timestamp_ntz",
        "interval_seconds": "bigint",
        "requests": "bigint",
        "errors": "bigint",
        "total_latency_ms": "bigint",
        "received_at": "timestamp_ntz",
    },
    "metric_files": {
        "file_id": "bigint",
        "service_id": "bigint",
        "file_name": "string",
        "file_text": "string",
    },
    "services": {
        "service_id": "bigint",
        "service_name": "string",
        "team_name": "string",
    },
    "service_limits": {
        "limit_id": "bigint",
        "service_id": "bigint",
        "valid_from": "timestamp_ntz",
        "max_error_rate": "double",
        "max_avg_latency_ms": "double",
    },
    "deployments": {
        "deployment_id": "bigint",
        "service_id": "bigint",
        "deployed_at": "timestamp_ntz",
        "release_tag": "string",
    },
    "site_readings": {
        "reading_id": "bigint",
        "site_id": "bigint",
        "system_kind": "string",
        "observed_at": "timestamp_ntz",
        "readings": "array<struct<metric:string,amount:double>>",
    },
    "signal_rules": {
        "rule_id": "bigint",
        "system_kind": "string",
        "signal_name": "string",
        "numerator": "string",
        "denominator": "string",
        "direction": "string",
        "threshold": "double",
    },
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
}

_NARROWER_TYPES = {"bigint": ("tinyint", "smallint", "int"), "double": ("float",)}


class SchemaError(ValueError):
    """Raised when an input column is missing or does not have its declared type."""


def get_schema_ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and validate its schema, so a missing column is not read as nulls."""
    return enforce_schema(spark.read.parquet(table_path(data_dir, table)), table)


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate the schema and upcast narrower numeric columns to their declared types.

    Raises a ``SchemaError`` listing every column that is missing or has an incompatible type.
    """
    actual_types = dict(df.dtypes)
    casts = {}
    errors = []
    for name, expected_type in SCHEMAS[table].items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] in _NARROWER_TYPES.get(expected_type, ()):
            casts[name] = df[name].cast(expected_type)
        elif actual_types[name] != expected_type:
            errors.append(f"{name} is {actual_types[name]}, expected {expected_type}")
    if errors:
        raise SchemaError(f"{table} does not fit its schema: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df
