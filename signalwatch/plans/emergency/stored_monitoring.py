"""Incrementally maintain the persisted monitoring tables for all hospitals."""

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    struct,
    when,
)

from signalwatch.functions.times import epoch_seconds
from signalwatch.operators.positions import cumulative_frame
from signalwatch.operators.series import Series
from signalwatch.plans.emergency.scoring import (
    DEFAULT_POLICY,
    HOSPITAL_KEY,
    ROLLING_MEANS,
    SCORING_INPUTS,
    VISIT_ORDER,
    VisitPolicy,
    filter_attributed_visits,
    prepare_visits,
    score_series,
)
from signalwatch.plans.incremental import SECOND_COLUMN, IncrementalJob
from signalwatch.sources.stored import StoredTable, TimeRangeFilter, to_epoch_day
from signalwatch.sources.tables import read_table
from signalwatch.tuning import cached, materialize_lookup_table
from signalwatch.workspace import resolve_output_folder

SCORED_SCHEMA = """
    visit_id bigint, hospital_id bigint, visit_datetime timestamp_ntz,
    rolling_avg_wait_time double, rolling_avg_satisfaction double,
    rolling_left_without_being_seen_rate double, rolling_avg_nurse_patient_ratio double,
    anomaly_count bigint, system_state_row string
"""

# Sentinel for an open-ended range, in epoch seconds. Larger than any real timestamp.
UNBOUNDED_REACH = 2**62

_SCORE_COLUMNS = (*ROLLING_MEANS, "anomaly_count", "system_state_row")


@dataclass(kw_only=True)
class IncrementalVisitJob(IncrementalJob):
    """Base class for incremental jobs over visits with a non-null hospital ID and timestamp."""

    row_id = "visit_id"
    arrival = "recorded_at"

    policy: VisitPolicy = DEFAULT_POLICY

    def usable(self, raw_df: DataFrame) -> DataFrame:
        visits = filter_attributed_visits(prepare_visits(raw_df, self.policy))
        return visits.select(*SCORING_INPUTS, self.arrival)


class RollingScoreJob(IncrementalVisitJob):
    """Incremental job that keeps rolling scores correct even when visits arrive out of order.

    Each stored visit records a dependency range, ``reach_from`` to ``reach_until``: the timestamps
    of the visits one window before and after it. A load reads only the visits whose range contains
    a new visit, about two windows of rows per new visit. Later loads can only narrow a range, so a
    stale range is still safe to filter on.
    """

    windows_schema: ClassVar[str] = f"""{SCORED_SCHEMA},
        total_wait_time_min bigint, patient_satisfaction bigint, left_without_being_seen_flag int,
        nurse_to_patient_ratio bigint, {SECOND_COLUMN} bigint, reach_from bigint, reach_until bigint,
        revised boolean
    """

    @cached_property
    def windows(self) -> StoredTable:
        """State table of each visit's inputs, scores and dependency range.

        Includes visits with a null anomaly count.
        """
        return self.stored("windows", self.windows_schema, ("visit_id",), "reach_until")

    def rescore(self, new_visits: DataFrame) -> DataFrame:
        """Rescore the affected visits, commit them to ``windows`` and return the committed rows.

        Rows with recomputed scores are flagged as ``revised``.
        """
        new_visits = new_visits.select(
            *SCORING_INPUTS, epoch_seconds("visit_datetime").alias(SECOND_COLUMN)
        )
        stored_visits = self.stored_around(new_visits).select(
            *new_visits.columns, struct("*").alias("stored")
        )
        visits = new_visits.unionByName(stored_visits, allowMissingColumns=True)
        with cached(
            visits.withColumn("is_new", isnull("stored").cast("int"))
        ) as visits:
            lookback = self.policy.window.lookback
            series = Series.arrange(
                visits, VISIT_ORDER, HOSPITAL_KEY, lookback=lookback
            )
            with series.caching() as series:
                return self.windows.commit(
                    self.score(series).rows().where("revised OR completed")
                )

    def stored_around(self, new_visits: DataFrame) -> DataFrame:
        """Return the stored visits that share a rolling window with a new visit."""
        if not self.windows.load_count():
            return self.windows.read()
        daily_ranges = materialize_lookup_table(
            new_visits.groupBy(
                col("hospital_id").alias("hospital"), to_epoch_day(SECOND_COLUMN)
            ).agg(
                F.min(SECOND_COLUMN).alias("first"), F.max(SECOND_COLUMN).alias("last")
            )
        )
        overlaps = expr(
            "hospital_id = hospital AND reach_from <= last AND reach_until >= first"
        )
        time_filter = TimeRangeFilter.covering(new_visits, SECOND_COLUMN).touch(
            "reach_from", "reach_until"
        )
        versions = (
            self.windows.history()
            .where(time_filter)
            .join(daily_ranges, overlaps, "left_semi")
        )
        return self.windows.newest(versions)

    def score(self, series: Series) -> Series:
        """Rescore visits whose window contains a new visit; others keep their ``stored`` scores.

        A stale version of a distant visit may also be read if its range was open-ended. A range is
        therefore marked ``completed`` only near a new visit, where the latest version is
        guaranteed to be read.
        """
        offset = max(series.lookback, 1)
        lookahead = series.window.rowsBetween(Window.unboundedPreceding, offset)
        has_new_ahead = F.sum("is_new").over(lookahead) > F.sum("is_new").over(
            cumulative_frame(series.window)
        )
        scored = score_series(
            series,
            self.policy,
            revised=self.policy.window.total(series, "is_new") > 0,
            completed=has_new_ahead & (col("stored.reach_until") == UNBOUNDED_REACH),
            reach_from=greatest("stored.reach_from", self._neighbour(series, -offset)),
            reach_until=least("stored.reach_until", self._neighbour(series, offset)),
        )
        scores = {
            name: when(col("revised"), col(name)).otherwise(col("stored")[name])
            for name in _SCORE_COLUMNS
        }
        return scored.transform(lambda df: df.withColumns(scores))

    @staticmethod
    def _neighbour(series: Series, offset: int) -> Column:
        return lead(
            SECOND_COLUMN, offset, UNBOUNDED_REACH if offset > 0 else -UNBOUNDED_REACH
        ).over(series.window)


class RollingMonitoringJob(RollingScoreJob):
    """Maintain the unrounded rolling means and state of every scorable visit, per hospital.

    Each load upserts only the rows whose window contains a new visit. An update can also set a
    row's anomaly count to null, which excludes it from the result.
    """

    name = "stored_monitoring"
    schema = SCORED_SCHEMA
    key = ("visit_id",)

    def take(self, new_visits: DataFrame) -> None:
        self.table.commit(self.rescore(new_visits).where("revised"))

    def result(self) -> DataFrame:
        return self.table.read().where(isnotnull("anomaly_count"))


def incremental_rolling_monitoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored monitoring tables in three incremental loads, split by ``recorded_at``."""
    job = RollingMonitoringJob(spark, resolve_output_folder(spark, output))
    return job.catch_up(read_table(spark, data_dir, "ed_visits"))
