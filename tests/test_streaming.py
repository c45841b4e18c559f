"""Tests that streaming jobs match batch results across micro-batch splits, replays and crashes."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, udf

from signalwatch.functions.times import epoch_seconds
from signalwatch.operators import blocks
from signalwatch.plans.incremental import SECOND_COLUMN
from signalwatch.plans.services.signals import read_observations
from signalwatch.sources.stored import StoredTable
from signalwatch.sources.tables import read_table, table_path
from signalwatch.streaming import emergency, services, sql
from signalwatch.streaming.feeds import read_feed, replay_feed
from signalwatch.streaming.job import StreamJob
from signalwatch.tuning import run_concurrently
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import generate_edge_case_tables


class Feed:
    """A file stream source that tests fill with a job's input rows, indexed in arrival order."""

    def __init__(self, job: StreamJob, data_dir: str):
        self.job = job
        self.rows = pq.read_table(table_path(data_dir, job.source)).sort_by(job.arrival)
        self.folder = Path(job.path("feed"))
        self.folder.mkdir(parents=True)
        self.stream = read_feed(job.spark, str(self.folder), job.source)

    def deliver(self, indices: Iterable[int]) -> None:
        """Write the rows at the given indices to a new file and run the job to process them."""
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(self.rows.take(list(indices)), self.folder / file_name)
        self.job.run_available(self.stream)

    def crash_in_last_batch(self, before_writing: bool) -> None:
        """Simulate a crash by undoing the latest micro-batch's commit, so the job reruns it."""
        commits_dir = Path(self.job.path("checkpoint"), "commits")
        batch_id = max(
            int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
        )
        for commit_file in commits_dir.glob(f"*{batch_id}*"):
            commit_file.unlink()
        if before_writing and self.job.ledger.load_count():
            Path(self.job.ledger.folders()[-1], "_SUCCESS").unlink()


def survive_overlapping_deliveries_and_crashes(
    job: StreamJob, expected: str, data_dir: str
) -> None:
    """Check the result after overlaps and crashes, with some rows delayed or only replayed."""
    feed = Feed(job, data_dir)
    quarter = len(feed.rows) // 4
    on_time_indices = [index for index in range(len(feed.rows)) if index % 23 > 1]
    feed.deliver(on_time_indices[:quarter])
    feed.deliver(on_time_indices[quarter // 2 : 3 * quarter])
    feed.crash_in_last_batch(before_writing=True)
    feed.deliver(on_time_indices[2 * quarter :])
    feed.crash_in_last_batch(before_writing=False)
    feed.deliver([*range(0, len(feed.rows), 23), *on_time_indices[:quarter]])
    replay_dir = Path(job.path("rest"))
    replay_dir.mkdir()
    replay_rows = feed.rows.take([*range(1, len(feed.rows), 23), *on_time_indices[-3:]])
    pq.write_table(replay_rows, table_path(str(replay_dir), job.source))
    assert_matches_sql(job.replay(str(replay_dir), deliveries=1), expected, data_dir)


def check_streaming_jobs(
    spark, jobs: list[tuple[StreamJob, str]], data_dir: str
) -> None:
    run_concurrently(
        spark,
        (
            partial(survive_overlapping_deliveries_and_crashes, *job, data_dir)
            for job in jobs
        ),
    )


def test_service_jobs_tolerate_duplicates_and_crashes(spark, odd_dir, output):
    drift_job = services.DriftDetectionStream(spark, output)
    drift_job.store_baseline(read_observations(spark, odd_dir))
    alert_job = services.AnomalyAlertStream(
        spark, output, services=read_table(spark, odd_dir, "services")
    )
    jobs = [
        (services.FileAssessmentStream(spark, output), sql.STREAM_FILE_ASSESSMENTS),
        (
            services.ServiceAssessmentStream(spark, output),
            sql.STREAM_SERVICE_ASSESSMENT,
        ),
        (services.HourlyHealthStream(spark, output), sql.STREAM_HOURLY_HEALTH),
        (services.IncidentSessionStream(spark, output), sql.STREAM_INCIDENT_SESSIONS),
        (alert_job, sql.STREAM_ANOMALY_ALERTS),
        (drift_job, sql.STREAM_DRIFT_WATCH),
    ]
    check_streaming_jobs(spark, jobs, odd_dir)


def test_visit_jobs_tolerate_duplicates_and_crashes(spark, odd_dir, output):
    jobs = [
        (emergency.SlidingWaitStream(spark, output), sql.STREAM_SLIDING_WAIT),
        (
            emergency.RollingMonitoringStream(spark, output),
            sql.STREAM_ROLLING_MONITORING,
        ),
        (emergency.StateChangeStream(spark, output), sql.STREAM_STATE_CHANGES),
        (emergency.KpiBoardStream(spark, output), sql.STREAM_KPI_BOARD),
    ]
    check_streaming_jobs(spark, jobs, odd_dir)


def make_slow_observations(*minute_offsets: tuple[int, int]) -> list[dict]:
    """Build high-latency observations for one service from (observed, received) minute offsets."""
    start = datetime(2024, 3, 4)
    return [
        {
            "observation_id": observation_id,
            "service_id": 1,
            "requests": 1,
            "total_latency_ms": 99,
            "observed_at": start + timedelta(minutes=observed),
            "received_at": start + timedelta(minutes=received),
        }
        for observation_id, (observed, received) in enumerate(minute_offsets)
    ]


def test_future_event_time_does_not_make_other_rows_late(spark, tables, output):
    job = services.HourlyHealthStream(spark, output)
    feed = Feed(
        job,
        tables(
            system_metrics=make_slow_observations(
                (99_999, 0), (1, 1), (2, 122), (3, 124)
            )
        ),
    )
    for index in range(4):
        feed.deliver([index])
    assert sorted(row.observation_count for row in job.result().collect()) == [1, 2]
    assert [row.observation_id for row in job.late_rows.read().collect()] == [3]


def test_keeps_rows_from_clock_reset_to_epoch(spark, tables, output):
    rows = make_slow_observations((0, 0), (0, 0))
    epoch = datetime(1970, 1, 1)
    rows[0] |= {"observed_at": epoch - timedelta(milliseconds=1), "received_at": epoch}
    hours = (
        services.HourlyHealthStream(spark, output)
        .replay(tables(system_metrics=rows))
        .collect()
    )
    assert {row.hour_start for row in hours} == {
        datetime(1969, 12, 31, 23),
        datetime(2024, 3, 4),
    }


def test_delayed_file_updates_only_its_own_hour(spark, tables, output):
    job = services.HourlyHealthStream(spark, output)
    hourly_offsets = [(60 * hour, 60 * hour) for hour in range(100)]
    feed = Feed(
        job, tables(system_metrics=make_slow_observations((0, 0), *hourly_offsets))
    )
    feed.deliver(range(1, 101))
    feed.deliver([0, 1])
    assert job.result().count() == 100
    updated_df = (
        job.table.history().where("load = 1").select("hour_start", "observation_count")
    )
    assert updated_df.collect() == [(datetime(2024, 3, 4), 2)]


def test_replay_emits_equal_sized_batches_in_arrival_order(spark, tables, output):
    rows = make_slow_observations(*((minute, minute) for minute in range(400)))
    rows[0]["received_at"], rows[-1]["received_at"] = datetime(1970, 1, 1), datetime(
        9999, 1, 1
    )
    observations = read_observations(spark, tables(system_metrics=rows[::-1]))
    feed = replay_feed(observations, "system_metrics", ["received_at"], output, 8)
    batches = []

    def record_batch(batch_df, _batch_id: int) -> None:
        batches.append(sorted(row.observation_id for row in batch_df.collect()))

    writer = feed.writeStream.foreachBatch(record_batch).option(
        "checkpointLocation", f"{output}-progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert batches == [list(range(start, start + 50)) for start in range(0, 400, 50)]


def test_replay_of_larger_table_increases_batch_size_not_batch_count(
    spark, output, monkeypatch
):
    monkeypatch.setattr("signalwatch.streaming.feeds._MAX_FILE_ROWS", 10)
    row_count = 90 * spark.sparkContext.defaultParallelism
    batches = []
    feed = replay_feed(
        spark.range(row_count).toDF("visit_id"), "ed_visits", ["visit_id"], output
    )

    def record_batch(batch_df, _batch_id: int) -> None:
        batches.append(sorted(row.visit_id for row in batch_df.collect()))

    writer = feed.writeStream.foreachBatch(record_batch).option(
        "checkpointLocation", f"{output}-progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batches) == 6
    assert [visit_id for batch in batches for visit_id in batch] == list(
        range(row_count)
    )


def test_out_of_order_anomaly_merges_two_incidents(spark, tables, output):
    job = services.IncidentSessionStream(spark, output)
    feed = Feed(
        job,
        tables(
            system_metrics=make_slow_observations(
                (0, 0), (120, 120), (60, 150), (181, 181)
            )
        ),
    )
    feed.deliver([0, 1])
    assert job.result().count() == 2
    feed.deliver([2])
    feed.deliver([3])
    incidents = job.result().select("started_at", "anomalous_rows").collect()
    assert_same_rows(
        incidents, [(datetime(2024, 3, 4), 3), (datetime(2024, 3, 4, 3, 1), 1)]
    )


def test_idle_hospital_keeps_state_across_batches(spark, tables, output):
    # Hospital 1 is in WARNING only because of its first wait, which is about to leave the window.
    timeline = [
        (1, 1, 7000),
        *[(1, 1, 0)] * 49,
        (2, 5, 0),
        (2, 6, 0),
        (2, 7, 0),
        (1, 8, 0),
    ]
    rows = [
        {
            "visit_id": visit_id,
            "hospital_id": hospital_id,
            "visit_date": str(datetime(2024, 1, day)),
            "total_wait_time_min": wait,
            "patient_satisfaction": 3,
            "nurse_to_patient_ratio": 3,
            "patient_outcome": "Admitted",
            "recorded_at": datetime(2024, 1, day),
        }
        for visit_id, (hospital_id, day, wait) in enumerate(timeline)
    ]
    changes = emergency.StateChangeStream(spark, output).replay(
        tables(ed_visits=rows), deliveries=5
    )
    states = changes.select("visit_id", "previous_state", "new_state").collect()
    assert_same_rows(states, [(9, "STABLE", "WARNING"), (53, "WARNING", "STABLE")])


def test_replay_resumes_with_different_batch_boundaries_and_new_rows(
    spark, tables, odd_dir, output
):
    rows = generate_edge_case_tables()["system_metrics"]
    earlier_rows = [
        row for row in rows if row["received_at"] < datetime(2024, 3, 10, 12)
    ]
    job = services.ServiceAssessmentStream(spark, output)
    job.replay(tables(system_metrics=earlier_rows))
    assert_matches_sql(
        job.replay(odd_dir, deliveries=5), sql.STREAM_SERVICE_ASSESSMENT, odd_dir
    )


def test_files_can_be_replayed_in_multiple_batches(spark, odd_dir, output):
    assessments = services.FileAssessmentStream(spark, output).replay(
        odd_dir, deliveries=5
    )
    assert_matches_sql(assessments, sql.STREAM_FILE_ASSESSMENTS, odd_dir)


def test_ordered_job_resumes_after_replay_without_duplicate_output(
    spark, tables, sample_dir, output
):
    visits = pq.read_table(table_path(sample_dir, "ed_visits")).sort_by("recorded_at")
    job = emergency.StateChangeStream(spark, output)
    job.replay(tables(ed_visits=visits[: len(visits) // 2].to_pylist()), deliveries=1)
    assert_matches_sql(job.replay(sample_dir), sql.STREAM_STATE_CHANGES, sample_dir)
    job.close()
    assert_matches_sql(
        job.visible(job.table.history()), sql.STREAM_STATE_CHANGES, sample_dir
    )


def make_hourly_visits(count: int) -> list[dict]:
    """Build one hospital's hourly visits, recorded without delay. Every other 100 has long waits."""
    times = [datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(count)]
    return [
        {
            "visit_id": visit_id,
            "hospital_id": 1,
            "visit_date": str(time),
            "total_wait_time_min": 300 * (visit_id // 100 % 2),
            "patient_satisfaction": 3,
            "nurse_to_patient_ratio": 3,
            "patient_outcome": "Admitted",
            "recorded_at": time,
        }
        for visit_id, time in enumerate(times)
    ]


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (emergency.RollingMonitoringStream, sql.STREAM_ROLLING_MONITORING),
        (emergency.StateChangeStream, sql.STREAM_STATE_CHANGES),
    ],
    ids=["monitoring", "changes"],
)
def test_single_version_visits_skip_deduplication(
    spark, tables, output, monkeypatch, job_type, expected
):
    row_counts = []
    original_newest = StoredTable.newest

    def spy_newest(table: StoredTable, df):
        row_counts.append(df.count())
        return original_newest(table, df)

    monkeypatch.setattr(StoredTable, "newest", spy_newest)
    data_dir = tables(ed_visits=make_hourly_visits(1_000))
    assert_matches_sql(job_type(spark, output).replay(data_dir), expected, data_dir)
    assert sum(row_counts) < 200


def test_reread_visit_count_does_not_grow_across_loads(spark, tables, output):
    data_dir = tables(ed_visits=make_hourly_visits(800))
    visits = read_table(spark, data_dir, "ed_visits")
    job = emergency.StateChangeStream(spark, output)
    reread_counts = []
    for start in range(0, 800, 200):
        batch_df = visits.where(col("visit_id").between(start, start + 199))
        new_df = job.usable(batch_df).withColumn(
            SECOND_COLUMN, epoch_seconds("visit_datetime")
        )
        reread_counts.append(job.stored_around(new_df).count())
        job.load(batch_df)
    assert reread_counts == [0, 49, 49, 49]
    assert_matches_sql(job.final_result(), sql.STREAM_STATE_CHANGES, data_dir)


def test_large_hospital_visits_are_shuffled_into_blocks_once(
    spark, tables, output, block_rows, monkeypatch
):
    shuffled_count = spark.sparkContext.accumulator(0)
    original_lend = blocks._lend

    @udf("boolean")
    def count_original_rows(is_overlap):
        shuffled_count.add(int(not is_overlap))
        return is_overlap

    def spy_lend(*args):
        return original_lend(*args).withColumn(
            blocks.BORROWED, count_original_rows(blocks.BORROWED)
        )

    monkeypatch.setattr(blocks, "_lend", spy_lend)
    block_rows(150)
    data_dir = tables(ed_visits=make_hourly_visits(600))
    job = emergency.StateChangeStream(spark, output)
    job.load(read_table(spark, data_dir, "ed_visits"))
    assert shuffled_count.value == 600
    assert_matches_sql(job.final_result(), sql.STREAM_STATE_CHANGES, data_dir)


def test_drift_detection_requires_baseline(spark, odd_dir, output):
    with pytest.raises(RuntimeError, match="store_baseline"):
        services.DriftDetectionStream(spark, output).replay(odd_dir)
