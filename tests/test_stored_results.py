"""Tests for stored tables and incremental jobs with repeated, reordered or interrupted loads."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from signalwatch.functions.times import epoch_seconds
from signalwatch.plans.emergency import sql as visit_sql
from signalwatch.plans.emergency.corrections import CorrectedVisitTable
from signalwatch.plans.emergency.stored_monitoring import RollingMonitoringJob
from signalwatch.plans.emergency.validation import validate_visits, visit_validation
from signalwatch.plans.exports import sql as export_sql
from signalwatch.plans.exports.ingest import MetricIngest
from signalwatch.plans.incremental import split_by_arrival
from signalwatch.plans.services import sql as service_sql
from signalwatch.plans.services.daily import DailyAssessmentJob
from signalwatch.plans.services.signals import read_observations
from signalwatch.sources.csv_files import read_file_table
from signalwatch.sources.stored import StoredTable, TimeRangeFilter
from signalwatch.sources.tables import SchemaError, read_table
from tests.comparison import assert_matches_sql, assert_same_rows


def interrupt_last_load(table: StoredTable) -> None:
    """Simulate a job that fails after writing its data files but before committing the load."""
    (success_marker,) = Path(table.path).glob(
        f"span=1/load={table.load_count() - 1}/_SUCCESS"
    )
    success_marker.unlink()


def read_last_load(table: StoredTable) -> DataFrame:
    return table.history().where(col("load") == table.load_count() - 1)


def visit_ids(visits: DataFrame) -> list[int]:
    return sorted(row.visit_id for row in visits.collect())


def test_table_upserts_loads_atomically(spark, output):
    schema = "key long, value string"
    table = StoredTable(spark, output, schema, key=["key"])
    assert table.read().collect() == []

    table.commit(spark.createDataFrame([(1, "a"), (None, "a")], schema))
    table.commit(spark.createDataFrame([(1, "stopped"), (9, "stopped")], schema))
    interrupt_last_load(table)
    assert_same_rows(table.read().collect(), [(1, "a"), (None, "a")])

    table.commit(spark.createDataFrame([(None, "b"), (2, "b")], schema))
    assert_same_rows(table.read().collect(), [(1, "a"), (None, "b"), (2, "b")])


def test_auto_compaction_preserves_reader_snapshots(spark, output):
    table = StoredTable(spark, output, "key long, id long", key=["key"], order="id")
    for load in range(18):
        table.commit(
            spark.range(load, load + 1, numPartitions=1).selectExpr(
                "id % 3 AS key", "id"
            )
        )
        if load == 4:
            snapshot_df = table.read()
    assert (table.load_count(), len(table.folders()), table.history().count()) == (
        18,
        4,
        8,
    )
    assert_same_rows(table.read().collect(), [(0, 15), (1, 16), (2, 17)])
    assert_same_rows(snapshot_df.collect(), [(0, 3), (1, 4), (2, 2)])


def test_time_ranges_cover_all_rows_and_skip_largest_gaps(spark):
    day = 86_400
    seconds_df = spark.createDataFrame(
        [(5,), (day,), (90 * day,), (None,)], "second long"
    )
    assert TimeRangeFilter.covering(seconds_df, "second").ranges == (
        (5, day),
        (90 * day, 90 * day),
    )
    sparse_df = spark.range(-3_000, 3_000).select((col("id") * 3 * day).alias("second"))
    time_filter = TimeRangeFilter.covering(sparse_df, "second")
    assert len(time_filter.ranges) <= 16
    assert sparse_df.where(~time_filter.touch("second", margin=1)).isEmpty()


def test_split_by_arrival_balances_row_counts_despite_outliers(spark):
    typical_times = [
        datetime(2024, 1, 1) + timedelta(minutes=minute) for minute in range(398)
    ]
    rows = [
        (time,) for time in (datetime(1970, 1, 1), datetime(9999, 1, 1), *typical_times)
    ]
    loads = split_by_arrival(
        spark.createDataFrame(rows, "time timestamp_ntz"), "time", 4
    )
    assert [load.count() for load in loads] == [100] * 4


def test_ingest_loads_each_file_once_after_partial_commit(spark, odd_dir, output):
    files = read_file_table(spark, odd_dir, "metric_files")
    ingest = MetricIngest(spark, output)
    ingest.load(files.where("file_id < 4"))
    ingest.load(files.where("file_id < 7"))
    interrupt_last_load(ingest.accepted)
    ingest.load(files)
    ingest.load(files)
    assert_matches_sql(ingest.outcomes(), export_sql.METRIC_CSV_INGEST, odd_dir)
    assert ('"1,000",1,1', "bad_number") in ingest.quarantine.read().select(
        "record_text", "reject_reason"
    ).collect()


def test_every_visit_is_either_clean_or_quarantined(spark, odd_dir, output):
    visit_validation(spark, odd_dir, output)
    clean_df, quarantined_df = (
        spark.read.parquet(f"{output}/{name}_visits")
        for name in ("clean", "quarantined")
    )
    assert_same_rows(
        clean_df.union(quarantined_df.drop("reasons")).collect(),
        read_table(spark, odd_dir, "ed_visits").distinct().collect(),
    )


def test_validation_reports_missing_and_mistyped_columns(spark, odd_dir):
    invalid_df = (
        read_table(spark, odd_dir, "ed_visits")
        .drop("recorded_at")
        .withColumn("patient_satisfaction", lit("3"))
    )
    with pytest.raises(
        SchemaError,
        match="patient_satisfaction is string, expected bigint; recorded_at is missing",
    ):
        validate_visits(invalid_df)


def test_validation_upcasts_narrower_numeric_types(spark, odd_dir):
    visits = read_table(spark, odd_dir, "ed_visits")
    clean_df, _ = validate_visits(
        visits.withColumn("triage_level", col("triage_level").cast("int"))
    )
    assert clean_df.dtypes == visits.dtypes


def test_corrections_can_arrive_out_of_order_and_before_their_visits(
    spark, odd_dir, output
):
    visits, corrections = (
        read_table(spark, odd_dir, name) for name in ("ed_visits", "visit_corrections")
    )
    store = CorrectedVisitTable(spark, output)
    store.merge(corrections.where("corrected_at >= '2024-04-03'"))
    store.add_visits(visits)
    for remainder in range(0, 14, 2):
        store.merge(corrections.where(f"correction_id % 14 = {remainder}"))
    assert len(store.table.folders()) == 2
    store.merge(corrections)
    stored_row_count = store.table.history().count()
    store.merge(corrections)
    store.add_visits(visits)
    assert store.table.history().count() == stored_row_count
    assert_matches_sql(store.current(), visit_sql.VISIT_CORRECTIONS_MERGE, odd_dir)


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        (
            DailyAssessmentJob,
            "system_metrics",
            service_sql.INCREMENTAL_DAILY_ASSESSMENT,
        ),
        (RollingMonitoringJob, "ed_visits", visit_sql.INCREMENTAL_ROLLING_MONITORING),
    ],
    ids=["daily", "monitoring"],
)
def test_loads_tolerate_arbitrary_splits_retries_and_interruptions(
    spark, odd_dir, output, block_rows, job_type, table, sql
):
    block_rows(150)
    job = job_type(spark, output)
    source = read_table(spark, odd_dir, table)

    def get_rows_until(cutoff: str) -> DataFrame:
        """Return rows that arrived by the cutoff, omitting some that tie with or precede them."""
        return source.where(f"{job.arrival} <= '{cutoff}' AND {job.row_id} % 41 != 0")

    for cutoff in (
        "2024-03-04 12:00",
        "2024-03-10 09:00",
        "2024-03-10 09:00",
        "2024-03-01",
    ):
        job.load(get_rows_until(cutoff))
    job.load(get_rows_until("2024-03-20"))
    interrupt_last_load(job.ledger)
    job.load(get_rows_until("2024-03-18 10:00"))
    assert job.table.load_count() == 3
    assert_matches_sql(job_type(spark, output).catch_up(source, loads=2), sql, odd_dir)


def test_compaction_limits_folder_count_and_reread_rows(spark, tables, output):
    times = [datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(1801)]
    measures = dict(
        total_wait_time_min=9, patient_satisfaction=3, nurse_to_patient_ratio=3
    )
    data_dir = tables(
        ed_visits=[
            dict(
                measures,
                visit_id=n,
                hospital_id=1,
                visit_date=str(time),
                recorded_at=time,
            )
            | {"patient_outcome": "Admitted"}
            for n, time in enumerate(times)
        ]
    )
    job = RollingMonitoringJob(spark, output)
    source = read_table(spark, data_dir, "ed_visits")
    assert visit_ids(job.catch_up(source.where("visit_id < 1800"), loads=9)) == [
        *range(9, 1800)
    ]
    assert [len(table.folders()) for table in (job.ledger, job.windows, job.table)] == [
        2,
        2,
        2,
    ]
    latest_df = job.usable(source.where("visit_id = 1800"))
    reread_df = job.stored_around(
        latest_df.withColumn("second", epoch_seconds("visit_datetime"))
    )
    # Each folder ends with one window of visits whose time ranges were open-ended at write time.
    assert visit_ids(reread_df) == [*range(1600 - 49, 1600), *range(1800 - 49, 1800)]


def test_late_observation_rewrites_only_its_own_day(spark, tables, output):
    rows = [
        {
            "observation_id": observation_id,
            "service_id": 1,
            "requests": 10,
            "errors": errors,
            "observed_at": datetime(2024, 3, day),
            "received_at": datetime(2024, 3, received),
        }
        for observation_id, (day, received, errors) in enumerate(
            [(1, 1, 0), (2, 2, 0), (1, 9, 2)]
        )
    ]
    job = DailyAssessmentJob(spark, output)
    job.catch_up(read_observations(spark, tables(system_metrics=rows)), loads=2)
    rewritten_df = read_last_load(job.table)
    assert rewritten_df.select(
        "observed_on", "avg_error_rate", "system_state"
    ).collect() == [(date(2024, 3, 1), 0.1, "DEGRADED")]


def test_late_visit_recomputes_fifty_affected_windows_and_can_delete_a_row(
    spark, tables, output
):
    def make_visit(
        visit_id: int, minute: int, satisfaction: int | None, recorded_day: int
    ) -> dict:
        return {
            "visit_id": visit_id,
            "hospital_id": 1,
            "visit_date": str(datetime(2024, 1, 1) + timedelta(minutes=minute)),
            "total_wait_time_min": 10,
            "patient_satisfaction": satisfaction,
            "nurse_to_patient_ratio": 3,
            "patient_outcome": "Admitted",
            "recorded_at": datetime(2024, 1, recorded_day),
        }

    rows = [make_visit(n, 2 * n, 3 if n < 100 else None, 2) for n in range(600)]
    data_dir = tables(ed_visits=[*rows, make_visit(999, 2 * 120 - 1, None, 9)])
    job = RollingMonitoringJob(spark, output)
    source = read_table(spark, data_dir, "ed_visits")
    job.load(source.where("visit_id < 999"))
    assert visit_ids(job.result()) == [*range(9, 140)]

    late_df = job.usable(source.where("visit_id = 999"))
    reread_df = job.stored_around(
        late_df.withColumn("second", epoch_seconds("visit_datetime"))
    )
    assert visit_ids(reread_df) == [*range(120 - 49, 120 + 49)]
    job.load(source)
    assert visit_ids(job.result()) == [*range(9, 139), 999]
    assert visit_ids(read_last_load(job.table)) == [*range(120, 169), 999]
