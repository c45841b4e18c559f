"""Visit corrections: amendments, late additions and voids.

The latest correction per visit applies, ordered by ``corrected_at`` and then ``correction_id``.
A void deletes the visit; any other kind upserts the full record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, zeroifnull

from signalwatch.functions.states import severity_state
from signalwatch.operators.rolling import get_latest_rows
from signalwatch.plans.emergency.scoring import (
    DEFAULT_POLICY,
    HOSPITAL_KEY,
    NURSE_RATIO,
    SATISFACTION,
    SCORING_INPUTS,
    WAIT,
    VisitPolicy,
    prepare_visits,
    score_visits,
)
from signalwatch.plans.incremental import split_by_arrival
from signalwatch.sources.stored import StoredTable
from signalwatch.sources.tables import read_table, get_schema_ddl
from signalwatch.workspace import checkpoint, resolve_output_folder

_VISIT_COLUMNS = (
    "visit_id",
    "hospital_id",
    "visit_date",
    WAIT,
    SATISFACTION,
    NURSE_RATIO,
    "patient_outcome",
)
_CORRECTION_ORDER = ("corrected_at", "correction_id")


def _is_void() -> Column:
    return col("change_kind").eqNullSafe("void")


def apply_corrections(raw_visits: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest correction to each visit and include its ``correction_id``."""
    latest_corrections = get_latest_rows(
        corrections, _CORRECTION_ORDER, ["visit_id"], 1
    )
    uncorrected = raw_visits.join(
        corrections.select("visit_id").distinct(), "visit_id", "left_anti"
    )
    corrected = latest_corrections.where(~_is_void()).select(
        *_VISIT_COLUMNS, "correction_id"
    )
    return corrected.unionByName(
        uncorrected.select(*_VISIT_COLUMNS), allowMissingColumns=True
    )


class CorrectedVisitTable:
    """A stored visit table into which visits and corrections can be merged in any order.

    Each row records the correction that produced it, and voided visits are kept as tombstones, so
    stale corrections that arrive out of order can be ignored. A merge writes only the visits that
    it changes.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.table = StoredTable(
            spark,
            f"{output}/corrected_visits",
            get_schema_ddl("visit_corrections"),
            key=["visit_id"],
        )

    def add_visits(self, raw_visits: DataFrame) -> None:
        """Insert the visits that have no stored record or correction yet."""
        stored = self.table.history()
        new_visits = (
            raw_visits.select(*_VISIT_COLUMNS)
            .distinct()
            .join(stored, "visit_id", "left_anti")
        )
        self.table.commit(new_visits.to(stored.schema))

    def merge(self, corrections: DataFrame) -> None:
        """Upsert each visit's latest correction if it is newer than the stored version."""
        applied = (
            self.table.history()
            .where(isnotnull("correction_id"))
            .join(corrections, "visit_id", "left_semi")
        )
        candidates = corrections.unionByName(applied, allowMissingColumns=True)
        latest_corrections = get_latest_rows(
            candidates, [*_CORRECTION_ORDER, "load"], ["visit_id"], 1
        )
        self.table.commit(latest_corrections.where(isnull("load")))

    def current(self) -> DataFrame:
        """Return the current non-voided visits, with a ``correction_id`` for corrected ones."""
        history = self.table.history()
        corrected = self.table.newest(history.where(isnotnull("correction_id")))
        uncorrected = history.where(isnull("correction_id")).join(
            corrected, "visit_id", "left_anti"
        )
        current_visits = corrected.where(~_is_void()).unionByName(
            uncorrected.drop("load")
        )
        return current_visits.select(*_VISIT_COLUMNS, "correction_id")


def find_restated_visits(
    raw_visits: DataFrame, corrections: DataFrame, policy: VisitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the visits whose state changes once corrections are applied.

    The old or new state is null if the visit does not exist in that version. A correction affects
    every rolling window that contains the visit, so adjacent visits can change state too.
    """
    old_visits = raw_visits.select(*_VISIT_COLUMNS, lit(False).alias("corrected"))
    new_visits = apply_corrections(raw_visits, corrections).select(
        *_VISIT_COLUMNS, lit(True)
    )
    combined = checkpoint(
        prepare_visits(old_visits.union(new_visits)).select(
            *SCORING_INPUTS, "corrected"
        )
    )
    scored = score_visits(combined, [*HOSPITAL_KEY, "corrected"], policy, distinct=True)

    def state_for(corrected: bool) -> Column:
        anomaly_count = F.max(
            when(col("corrected") == corrected, zeroifnull("anomaly_count"))
        )
        return when(anomaly_count.isNotNull(), severity_state(anomaly_count))

    return (
        scored.rows()
        .groupBy("visit_id")
        .agg(
            state_for(corrected=False).alias("old_state"),
            state_for(corrected=True).alias("new_state"),
        )
        .where("old_state IS DISTINCT FROM new_state")
    )


def visit_corrections_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the visits, merge the corrections in two batches and return the resulting table."""
    visit_table = CorrectedVisitTable(spark, resolve_output_folder(spark, output))
    visit_table.add_visits(read_table(spark, data_dir, "ed_visits"))
    for batch in split_by_arrival(
        read_table(spark, data_dir, "visit_corrections"), "corrected_at", 2
    ):
        visit_table.merge(batch)
    return visit_table.current()


def monitoring_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past visits whose reported state changes once corrections are applied."""
    return find_restated_visits(
        read_table(spark, data_dir, "ed_visits"),
        read_table(spark, data_dir, "visit_corrections"),
    )
