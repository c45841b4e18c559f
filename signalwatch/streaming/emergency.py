"""Streaming jobs that monitor emergency departments. Redelivered visits are deduplicated."""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from signalwatch.functions.states import STABLE
from signalwatch.functions.times import epoch_seconds, from_epoch_seconds
from signalwatch.functions.totals import (
    mean_with_min_count,
    merged_mean,
    partial_mean_aggregates,
)
from signalwatch.operators.positions import LastKnownValue
from signalwatch.operators.rolling import get_latest_rows
from signalwatch.operators.series import Series
from signalwatch.plans.emergency.scoring import (
    HOSPITAL_KEY,
    LWBS,
    ROLLING_MEANS,
    SCORING_INPUTS,
    VISIT_ORDER,
    WAIT,
    with_anomaly_flags,
)
from signalwatch.plans.emergency.stored_monitoring import (
    UNBOUNDED_REACH,
    SCORED_SCHEMA,
    RollingScoreJob,
    IncrementalVisitJob,
)
from signalwatch.plans.incremental import SECOND_COLUMN, IncrementalAggregationJob
from signalwatch.sources.stored import StoredTable
from signalwatch.streaming.job import StreamJob
from signalwatch.tuning import broadcast_if_small, materialize_lookup_table
from signalwatch.workspace import resolve_output_folder

# By default, a visit is late if it is recorded more than this long after its event time.
MAX_RECORDING_DELAY = timedelta(hours=24)


class VisitStream(IncrementalVisitJob, StreamJob):
    """Base class for streaming jobs on the visit feed."""

    source = "ed_visits"


@dataclass(kw_only=True)
class TimelyVisitStream(VisitStream):
    """Base class for jobs on visits recorded within ``max_delay``, regardless of delivery time."""

    max_delay: timedelta = MAX_RECORDING_DELAY

    def usable(self, raw_df: DataFrame) -> DataFrame:
        delay = col(self.arrival) - col("visit_datetime")
        return super().usable(raw_df).where(delay <= lit(self.max_delay))


@dataclass(kw_only=True)
class SlidingWaitStream(TimelyVisitStream, IncrementalAggregationJob):
    """Maintains each hospital's mean wait time and LWBS rate over sliding windows."""

    name = "sliding_waits"
    schema = """
        hospital_id bigint, window_start timestamp_ntz, visit_count bigint, avg_wait_time double,
        lwbs_rate double, wait_time_anomaly boolean, lwbs_anomaly boolean
    """
    bookkeeping = f"""
        {WAIT}_sum double, {WAIT}_count bigint, {LWBS}_sum double, {LWBS}_count bigint,
        {SECOND_COLUMN} bigint
    """
    key = (*HOSPITAL_KEY, "window_start")

    length: str = "24 hours"
    slide: str = "6 hours"

    def totals(self, new_df: DataFrame) -> DataFrame:
        """Compute partial aggregates per hospital and sliding window.

        Windowing needs instants, so visit times are treated as UTC to keep the result independent
        of the session time zone.
        """
        event_time = timestamp_seconds(epoch_seconds("visit_datetime"))
        return (
            new_df.groupBy(*HOSPITAL_KEY, F.window(event_time, self.length, self.slide))
            .agg(
                count("*").alias("visit_count"),
                *partial_mean_aggregates(WAIT),
                *partial_mean_aggregates(LWBS),
            )
            .withColumn(SECOND_COLUMN, unix_seconds("window.start"))
            .withColumn("window_start", from_epoch_seconds(SECOND_COLUMN))
            .drop("window")
        )

    def merged(self) -> list[Column]:
        def guarded_mean(measure: str) -> Column:
            has_min_values = F.sum(f"{measure}_count") >= self.policy.window.min_values
            return when(has_min_values, merged_mean(measure))

        sum_cols = (
            "visit_count",
            f"{WAIT}_sum",
            f"{WAIT}_count",
            f"{LWBS}_sum",
            f"{LWBS}_count",
        )
        return [
            *(F.sum(name).alias(name) for name in sum_cols),
            guarded_mean(WAIT).alias("avg_wait_time"),
            guarded_mean(LWBS).alias("lwbs_rate"),
            (guarded_mean(WAIT) > self.policy.max_wait).alias("wait_time_anomaly"),
            (guarded_mean(LWBS) > self.policy.max_lwbs_rate).alias("lwbs_anomaly"),
        ]


@dataclass(kw_only=True)
class OrderedScoringStream(TimelyVisitStream, RollingScoreJob):
    """Publishes each on-time visit once, in event-time order, despite out-of-order arrival.

    A visit is published once the watermark passes it, meaning that no earlier on-time visit can
    still arrive if the feed is in arrival order to within ``disorder``. A visit delivered even
    later is not dropped: the published rows it affects are rewritten or marked as withdrawn.
    """

    bookkeeping = "withdrawn boolean, revision boolean"
    key = ("visit_id",)

    disorder: timedelta = timedelta(hours=1)

    @abstractmethod
    def published(self, visits_df: DataFrame) -> DataFrame:
        """Map scored visits to output rows, marking those with no output as ``withdrawn``."""

    @cached_property
    def clock(self) -> StoredTable:
        """The watermark of each load: the epoch second before which visits are finalized."""
        return self.stored("clock", "settled_before bigint")

    def result(self) -> DataFrame:
        """Return the latest version of each published row, excluding withdrawn rows.

        Only visits with a ``revision`` have multiple versions, so the others need no shuffle.
        """
        history_df = self.table.history()
        revised_ids_df = history_df.where("revision IS NOT FALSE").select("visit_id")
        revised_ids_df = broadcast_if_small(revised_ids_df, revised_ids_df.count())
        latest_df = self.table.newest(
            history_df.join(revised_ids_df, "visit_id", "left_semi")
        )
        unrevised_df = history_df.join(revised_ids_df, "visit_id", "left_anti").drop(
            "load"
        )
        return self.visible(unrevised_df.union(latest_df).where("NOT withdrawn"))

    def final_result(self) -> DataFrame:
        pending_df = self.published(
            self.windows.read(col(SECOND_COLUMN) >= self._settled_before())
        )
        return self.result().union(self.visible(pending_df.where("NOT withdrawn")))

    def close(self) -> None:
        """Flush pending visits at the end of the feed. Any later visits are not buffered."""
        self._publish(
            self.windows.commit(self.windows.read().limit(0)), UNBOUNDED_REACH
        )
        self.ledger.commit(self.ledger.read().limit(0))

    def take(self, new_df: DataFrame) -> None:
        latest_arrival = new_df.agg(F.max(self.arrival_second())).first()[0]
        watermark_delay = int((self.max_delay + self.disorder).total_seconds())
        self._publish(self.rescore(new_df), latest_arrival - watermark_delay)

    def _publish(self, rescored_df: DataFrame, watermark: int) -> None:
        prev_watermark = self._settled_before()
        watermark = max(prev_watermark, watermark)
        event_time = col(SECOND_COLUMN)
        is_ready = (event_time >= prev_watermark) & (event_time < watermark)
        # Rescored visits are already the latest versions, so only their IDs are shuffled.
        ready_df = rescored_df.where(is_ready).drop("load")
        buffered_df = self.windows.read(is_ready).join(
            ready_df, "visit_id", "left_anti"
        )
        inserts_df = self.published(ready_df.unionByName(buffered_df)).where(
            "NOT withdrawn"
        )
        revisions_df = self.published(
            rescored_df.where(col("revised") & (event_time < prev_watermark))
        )
        output_df = inserts_df.union(revisions_df.drop("load"))
        self.table.commit(output_df.withColumn("revision", event_time < prev_watermark))
        self.clock.commit(self.spark.sql(f"SELECT {watermark}L AS settled_before"))

    def _settled_before(self) -> int:
        if not self.clock.load_count():
            return -UNBOUNDED_REACH
        return self.clock.read().agg(F.max("settled_before")).first()[0]


class RollingMonitoringStream(OrderedScoringStream):
    """Appends each visit that can be scored to a monitoring table."""

    name = "live_monitoring"
    schema = SCORED_SCHEMA

    def published(self, visits_df: DataFrame) -> DataFrame:
        return visits_df.withColumn("withdrawn", isnull("anomaly_count"))


class StateChangeStream(OrderedScoringStream):
    """Appends a notification for each hospital state transition. The initial state is STABLE."""

    name = "state_changes"
    schema = """
        visit_id bigint, hospital_id bigint, changed_at timestamp_ntz,
        previous_state string, new_state string, anomaly_count bigint
    """
    windows_schema = f"{RollingScoreJob.windows_schema}, previous_state string"

    def published(self, visits_df: DataFrame) -> DataFrame:
        is_unchanged = coalesce(_row_state() == col("previous_state"), lit(True))
        return visits_df.withColumn("withdrawn", is_unchanged).withColumnsRenamed(
            {"visit_datetime": "changed_at", "system_state_row": "new_state"}
        )

    def stored_around(self, new_df: DataFrame) -> DataFrame:
        """Return the stored visits needed to rescore the new ones.

        A state carries forward across any number of visits with a null anomaly count, so all later
        visits are read. ``since`` is the epoch second of the hospital's earliest new visit. Every
        load leaves row versions with an unbounded ``reach_until``; those more than one window
        before ``since`` are filtered out so that they are not shuffled again.
        """
        starts_df = new_df.groupBy(*HOSPITAL_KEY).agg(
            F.min(SECOND_COLUMN).alias("since")
        )
        stored_df = self.windows.history()
        if not self.windows.load_count():
            return stored_df.join(starts_df, "hospital_id").drop("load")
        starts_df = materialize_lookup_table(starts_df)
        event_time = col(SECOND_COLUMN)
        stored_df = stored_df.where(
            col("reach_until") >= starts_df.agg(F.min("since")).first()[0]
        )
        candidates_df = stored_df.join(starts_df, "hospital_id").where(
            "reach_until >= since"
        )
        window_start = when(event_time < col("since"), col("reach_from")).otherwise(
            -UNBOUNDED_REACH
        )
        cutoffs_df = materialize_lookup_table(
            candidates_df.groupBy(*HOSPITAL_KEY).agg(F.max(window_start).alias("edge"))
        )
        versions_df = candidates_df.join(cutoffs_df, "hospital_id").where(
            event_time >= col("edge")
        )
        return self.windows.newest(versions_df.drop("edge"))

    def score(self, series: Series) -> Series:
        precedes_new_visits = coalesce(
            col(SECOND_COLUMN) < col("stored.since"), lit(False)
        )
        stored_state = when(precedes_new_visits, col("stored.previous_state"))
        previous_state = coalesce(stored_state, "last_known", lit(STABLE))
        is_revised = col("revised") | (previous_state != col("stored.previous_state"))
        return (
            super()
            .score(series)
            .transform(
                lambda df: df.withColumn("known", coalesce(_row_state(), stored_state))
            )
            .with_functions(last_known=LastKnownValue("known"))
            .transform(lambda df: df.withColumn("previous_state", previous_state))
            .transform(lambda df: df.withColumn("revised", is_revised))
        )


def _row_state() -> Column:
    """Return the visit's state, or null if it has no anomaly count."""
    return when(isnotnull("anomaly_count"), col("system_state_row"))


class KpiBoardStream(VisitStream):
    """Maintains each hospital's signals and state over its latest visits, including late arrivals.

    Those visits are stored in the hospital's row, so the next micro-batch needs no other state to
    update it.
    """

    name = "live_board"
    schema = """
        hospital_id bigint, as_of timestamp_ntz, window_rows bigint,
        rolling_avg_wait_time double, rolling_avg_satisfaction double,
        rolling_left_without_being_seen_rate double, rolling_avg_nurse_patient_ratio double,
        anomaly_count bigint, current_state string
    """
    bookkeeping = """
        visits array<struct<
            visit_id: bigint, hospital_id: bigint, visit_datetime: timestamp_ntz,
            total_wait_time_min: bigint, patient_satisfaction: bigint,
            left_without_being_seen_flag: int, nurse_to_patient_ratio: bigint
        >>
    """
    key = HOSPITAL_KEY

    def take(self, new_df: DataFrame) -> None:
        window = self.policy.window
        stored_df = self.table.read().select(
            inline("visits"), lit(False).alias("is_new")
        )
        candidates_df = stored_df.union(new_df.select(*SCORING_INPUTS, lit(True)))
        board_df = (
            get_latest_rows(candidates_df, VISIT_ORDER, HOSPITAL_KEY, window.size)
            .groupBy(*HOSPITAL_KEY)
            .agg(
                F.max("visit_datetime").alias("as_of"),
                count("*").alias("window_rows"),
                *(
                    mean_with_min_count(measure, window.min_values).alias(name)
                    for name, measure in ROLLING_MEANS.items()
                ),
                collect_list(struct(*SCORING_INPUTS)).alias("visits"),
                bool_or("is_new").alias("changed"),
            )
            .where("changed")
        )
        scored_df = with_anomaly_flags(board_df, self.policy)
        self.table.commit(
            scored_df.withColumnRenamed("system_state_row", "current_state")
        )


def stream_sliding_wait(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each hospital's wait time and LWBS rate in 24-hour windows sliding every six hours."""
    return SlidingWaitStream(spark, resolve_output_folder(spark, output)).replay(
        data_dir
    )


def stream_rolling_monitoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each hospital's visits over a rolling 50-visit window as they are recorded."""
    return RollingMonitoringStream(spark, resolve_output_folder(spark, output)).replay(
        data_dir
    )


def stream_state_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Notify only when a hospital transitions between STABLE, WARNING and CRITICAL."""
    return StateChangeStream(spark, resolve_output_folder(spark, output)).replay(
        data_dir
    )


def stream_kpi_board(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live KPI board over each hospital's last 50 visits."""
    return KpiBoardStream(spark, resolve_output_folder(spark, output)).replay(data_dir)
