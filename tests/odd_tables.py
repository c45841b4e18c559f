"""Small input tables covering the feeds' known data quality issues and more extreme edge cases.

All data is synthetic, including the malformed CSV text. It is skewed towards one hospital and one
service, one visit and one observation are duplicated hundreds of times, and the timestamps span
the start of daylight saving time in the test session's time zone.
"""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from signalwatch.sources.tables import SCHEMAS, table_path

LWBS = "Left Without Being Seen"
HUGE_INT = 2**62

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<metric:string,amount:double>>": pa.list_(
        pa.struct({"metric": pa.string(), "amount": pa.float64()})
    ),
}

_BAD_DATES = [
    None,
    "",
    "n/a",
    "2024-02-30 10:15:00",
    "0000-01-01 00:00:00",
    "2024-03-12 24:00:00",
    "2024-03-12 10:00:60",
    " 2024-03-05 10:00:00",
    "2024-03-05 10:00:00\n",
    "2024-03-05T10:00:00",
    "2024-3-5 10:00:00",
    "05/03/2024 10:00",
]

_VISIT_HEADER = (
    "Visit Date,Total Wait Time (min),Patient Satisfaction,Nurse-to-Patient Ratio,"
    "Patient Outcome,Notes"
)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted values are null."""
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    rows_by_table = {
        "ed_visits": _with_duplicates(
            rng, [_random_visit(rng, row_id) for row_id in range(1200)]
        ),
        "visit_corrections": _with_duplicates(
            rng, [_random_correction(rng, row_id) for row_id in range(120)]
        ),
        "visit_files": _make_file_rows(_make_visit_exports(rng)),
        "hospitals": [
            (1, "A", "North", 9),
            (2, "A", "Öst", None),
            (3, "B", None, 5),
            (8, "C", "north", 1),
        ],
        "system_metrics": _with_duplicates(
            rng, [_random_observation(rng, row_id) for row_id in range(1200)]
        ),
        "metric_files": _make_file_rows(_make_metric_exports(rng)),
        "services": [
            (1, "api", "core"),
            (2, "api", None),
            (3, "mail", "core"),
            (8, "idle", "edge"),
        ],
        "service_limits": [_limit(rng, row_id) for row_id in range(25)],
        "deployments": [
            (row_id, rng.randint(1, 6), _maybe_null(rng, _random_time(rng)), "1.0")
            for row_id in range(30)
        ],
        "site_readings": _with_duplicates(
            rng, [_random_reading(rng, row_id) for row_id in range(200)]
        ),
        "signal_rules": [
            (1, "grid", "load", "demand", "generation", "above", 1.0),
            (2, "grid", "load", "demand", "generation", "below", 0.5),
            (3, "grid", "demand", "demand", None, "below", math.nan),
            (4, "factory", "demand", "demand", None, "ABOVE", 1.0),
            (5, "factory", "unreported", "queue", None, "above", 0.0),
            (6, "factory", "output", "generation", None, "below", 2.0),
            (7, "harbour", "ships", "ships", None, "above", 0.0),
        ],
        "events": [_random_event(rng) for _ in range(400)],
    }
    return {
        name: [
            dict(zip(SCHEMAS[name], row, strict=True)) for row in rows_by_table[name]
        ]
        for name in rows_by_table
    }


def _maybe_null(rng: random.Random, value: object, null_rate: float = 0.06) -> object:
    return None if rng.random() < null_rate else value


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    hot_key_rows = [next(row for row in rows if None not in row[:4])] * (len(rows) // 3)
    all_rows = rows + rng.sample(rows, len(rows) // 10) + hot_key_rows
    rng.shuffle(all_rows)
    return all_rows


def _random_time(rng: random.Random) -> datetime:
    """Pick a half-hour timestamp from a few days, to produce ties and exact boundary values."""
    day_offset = rng.choice([-40, -12, -3, 0, 3, 4, 9, 9, 10, 16, 17, 17, 24, 25])
    return datetime(2024, 3, 1) + timedelta(
        days=day_offset, minutes=30 * rng.randrange(48)
    )


def _random_source_id(rng: random.Random) -> int | None:
    return rng.choices([1, 2, 3, 4, 5, None], [50, 20, 12, 8, 0.5, 6])[0]


def _random_visit_values(rng: random.Random, visit_time: datetime) -> tuple:
    """Return date, wait, satisfaction, nurse ratio and outcome. Satisfaction is null on day 10."""
    wait = rng.choices(
        [rng.randint(0, 240), -5, 180, 1441, 10**6], [95, 2, 2, 1, 0.2]
    )[0]
    outcome = rng.choices(
        ["Discharged", LWBS, LWBS.lower(), " Admitted"], [85, 8, 4, 3]
    )[0]
    return (
        rng.choice(_BAD_DATES) if rng.random() < 0.08 else str(visit_time),
        _maybe_null(rng, wait),
        (
            None
            if visit_time.day == 10
            else _maybe_null(rng, rng.choice([0, 1, 2, 2, 3, 3, 4, 5]), 0.2)
        ),
        _maybe_null(rng, rng.randint(0, 6)),
        _maybe_null(rng, outcome),
    )


def _random_visit(rng: random.Random, visit_id: int) -> tuple:
    visit_time = _random_time(rng)
    visit_date, *measures = _random_visit_values(rng, visit_time)
    delay = timedelta(
        hours=rng.choices([1, 7, 24, 25, 300, -200], [50, 30, 10, 4, 4, 2])[0]
    )
    patient_id = _maybe_null(rng, rng.randrange(300))
    triage = _maybe_null(rng, rng.randint(0, 6))
    note = rng.choice([None, 'said "later",\nleft'])
    return (
        visit_id,
        _random_source_id(rng),
        patient_id,
        visit_date,
        triage,
        *measures,
        note,
        visit_time + delay,
    )


def _random_correction(rng: random.Random, correction_id: int) -> tuple:
    correction_type = rng.choice(["amend", "amend", "void", "VOID"])
    values = (
        (None,) * 6
        if correction_type == "void"
        else (_random_source_id(rng), *_random_visit_values(rng, _random_time(rng)))
    )
    return (
        correction_id,
        rng.randrange(1150, 1220),
        correction_type,
        datetime(2024, 4, rng.randint(1, 4)),
        *values,
    )


def _random_observation(rng: random.Random, observation_id: int) -> tuple:
    event_time = _random_time(rng) + timedelta(
        microseconds=rng.choice([0, 0, 0, 1, 250_000])
    )
    requests = rng.choices([100, 200, 50, 0, -7, HUGE_INT], [60, 20, 10, 5, 2, 0.5])[0]
    errors = rng.choice([0, 0, 1, 2, 3, 5, 5, 7, 11, -1, 300])
    latency = rng.choices(
        [rng.randint(1500, 4500), 4000, 0, -20, 10**7], [85, 8, 3, 2, 2]
    )[0]
    delay = timedelta(
        minutes=rng.choices([1, 70, 120, 121, 5000, -9000], [60, 20, 8, 4, 6, 2])[0]
    )
    instance = rng.choice(["web-1", "web-1", "WEB-1", f"web-{observation_id}"])
    values = (
        instance,
        event_time,
        rng.choice([60, 60, 60, 120, 0]),
        requests,
        errors,
        latency,
    )
    return (
        observation_id,
        _random_source_id(rng),
        *(_maybe_null(rng, value) for value in values),
        event_time + delay,
    )


def _limit(rng: random.Random, limit_id: int) -> tuple:
    valid_from = _random_time(rng).replace(hour=0, minute=0)
    limits = rng.choice([None, math.nan, 0.02, 0.1]), rng.choice([None, 30.0, math.inf])
    return limit_id, rng.randint(1, 3), valid_from, *limits


def _random_reading(rng: random.Random, reading_id: int) -> tuple:
    entries = [
        _maybe_null(
            rng,
            {
                "metric": rng.choice(
                    ["demand", "generation", "demand", "generation", "DEMAND", None]
                ),
                "amount": rng.choice(
                    [1.0, 2.0, 3.5, 7.0, 0.0, -1.0, None, math.nan, math.inf]
                ),
            },
        )
        for _ in range(rng.randrange(6))
    ]
    site_type = rng.choice(["grid", "grid", "factory", "Grid", None])
    return (
        reading_id,
        rng.randrange(12),
        site_type,
        _maybe_null(rng, _random_time(rng)),
        _maybe_null(rng, entries),
    )


def _random_event(rng: random.Random) -> tuple:
    value = rng.choice([0.5, 59.9, 60.0, 130.2, -0.5, 2e9, math.nan, math.inf])
    values = (
        _random_time(rng),
        rng.randrange(20),
        rng.choice(["view", "view", "error", "Error"]),
        value,
    )
    return rng.randrange(300), *(_maybe_null(rng, value) for value in values), None


def _make_file_rows(texts: list[str]) -> list[tuple]:
    return [
        (file_id, file_id % 3 or None, f"{file_id}.csv", text)
        for file_id, text in enumerate(texts)
    ]


def _make_metric_exports(rng: random.Random) -> list[str]:
    header = "requests,errors,total_latency_ms"
    body = "\n".join(
        f"{rng.randint(1, 300)},{rng.randrange(9)},{rng.randrange(9000)}"
        for _ in range(30)
    )
    return [
        f"{header}\n{body}\n",
        f"\N{BYTE ORDER MARK}\r\n{header}\r\n\r\n100,5,4000\r\n,,\r\n7,,-3",
        'errors,total_latency_ms,by,requests\n"1","20","a,""b""\nc","10"\n1,2,,\n',
        f'{header}\n1,2\n1,2,3,4\n{header}\n"1,000",1,1\n',
        f'{header}\n+1,1,1\n 1,1,1\n1e3,1,1\n1.0,1,1\n٣,1,1\n \n""\n',
        f'{header}\n9223372036854775807,-0,007\n9223372036854775808,1,1\n"1\n",1,1\n-,1,1\n',
        f"{header}\n1.5e-3,2.,3\n4,5,6E+2\n",
        f"{header},errors\n1,1,1,1\n",
        f"{header.upper()}\n1,1,1\n",
        "requests,errors\n1,1\n",
        header,
        "\n\n",
        "",
    ]


def _make_visit_exports(rng: random.Random) -> list[str]:
    def make_record() -> str:
        values = (
            *_random_visit_values(rng, _random_time(rng)),
            rng.choice([None, 'a,""b""\r\n\r\nü']),
        )
        return ",".join("" if value is None else f'"{value}"' for value in values)

    return [
        *(
            "\n".join([_VISIT_HEADER, *(make_record() for _ in range(120))])
            for _ in range(3)
        ),
        f"{_VISIT_HEADER},Notes\r\n2024-03-10 02:30:00,5,1,1,Admitted, first ,second\r\n"
        "x,y,1,1,,,\r\n",
        f"{_VISIT_HEADER}\n01/02/2024 10:00,1,1,1,,\n01/13/2024 10:00,1,1,1,,\n"
        "2024-01-05,1,1,1,,\n",
        f"{_VISIT_HEADER}\n01/02/2024 10:00,1,1,1,,\n2024-01-05T10:00:00,1,1,1\n,1,1,1,,\n",
        "Visit Date\n2024-03-10T02:30:00\n2024-02-30\n",
        "Visit Date,Visit Date\n2024-01-01,2024-01-01\n",
        _VISIT_HEADER,
        "",
    ]
