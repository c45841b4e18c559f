"""Base classes for jobs that update stored tables incrementally, one batch at a time.

Each job keeps a ledger of processed IDs and processes only the rows that are not in it. Batches may
therefore overlap, arrive out of order or be replayed, and late rows are never dropped. A
redelivered row keeps its arrival time, so only that time range of the ledger has to be scanned.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, zeroifnull
from pyspark.sql.types import StructType

from signalwatch.functions.times import epoch_seconds, time_literal
from signalwatch.sources.stored import StoredTable, TimeRangeFilter
from signalwatch.tuning import broadcast_if_small, cached

# The column used to sort and look up stored rows: their timestamp in Unix epoch seconds.
SECOND_COLUMN = "second"


def split_by_arrival(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split rows by arrival time into at most ``num_batches`` batches of roughly equal size."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        df.agg(percentile_approx(arrival_column, quantiles)).first()[0]
        if quantiles
        else None
    )
    arrival_time = col(arrival_column)
    after_cutoffs = [
        arrival_time.isNotNull() & (arrival_time > time_literal(cutoff))
        for cutoff in sorted(set(cutoffs or ()))
    ]
    bounds = [lit(True), *after_cutoffs, lit(False)]
    return [
        df.where(after_start & ~after_end)
        for after_start, after_end in pairwise(bounds)
    ]


@dataclass
class IncrementalJob(ABC):
    """Maintains the table ``name`` under ``output`` from rows with an ID and an arrival time.

    The table is keyed by ``key``. It has the public columns in ``schema`` and the internal columns
    in ``bookkeeping``, which are hidden from readers.
    """

    name: ClassVar[str]
    schema: ClassVar[str]
    bookkeeping: ClassVar[str] = ""
    key: ClassVar[tuple[str, ...]] = ()
    row_id: ClassVar[str]
    arrival: ClassVar[str]

    spark: SparkSession
    output: str

    @abstractmethod
    def usable(self, batch: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs, including the ID and arrival time."""

    @abstractmethod
    def take(self, new_rows: DataFrame) -> None:
        """Process cached, deduplicated ``new_rows``, committing once to each job table."""

    @cached_property
    def ledger(self) -> StoredTable:
        """The table of processed IDs. Committing to it makes the batch visible in all tables."""
        schema = f"{self.row_id} bigint, {SECOND_COLUMN} bigint"
        return StoredTable(self.spark, self.path("ledger"), schema, order=SECOND_COLUMN)

    @cached_property
    def table(self) -> StoredTable:
        """The target table that the job maintains."""
        schema = ", ".join(filter(None, [self.schema, self.bookkeeping]))
        sort_column = (
            SECOND_COLUMN if SECOND_COLUMN in StructType.fromDDL(schema).names else None
        )
        return self.stored("table", schema, self.key, sort_column)

    def stored(
        self,
        table_name: str,
        schema: str,
        key: tuple[str, ...] = (),
        sort_column: str | None = None,
    ) -> StoredTable:
        """Return a table whose commits take effect together with the ledger's."""
        return StoredTable(
            self.spark, self.path(table_name), schema, key, sort_column, self.ledger
        )

    def path(self, table_name: str) -> str:
        """Return a path namespaced by job name, so that jobs can share an output folder."""
        return f"{self.output}/{self.name}/{table_name}"

    def arrival_second(self) -> Column:
        """Return the ledger sort key: arrival time in epoch seconds, stable across redeliveries."""
        return zeroifnull(epoch_seconds(self.arrival))

    def result(self) -> DataFrame:
        """Read the target table without its internal columns."""
        return self.visible(self.table.read())

    def visible(self, df: DataFrame) -> DataFrame:
        """Select the public columns defined in ``schema``."""
        return df.select(*StructType.fromDDL(self.schema).names)

    def load(self, batch: DataFrame) -> None:
        """Load the unprocessed rows of a batch. Nothing is written if there are none."""
        self.load_usable(self.usable(batch))

    def load_usable(self, usable_rows: DataFrame) -> None:
        """Load rows already prepared by ``usable``. Rows sharing an ID must be exact duplicates."""
        with cached(usable_rows.distinct()) as distinct_rows:
            if not self.ledger.load_count():
                self._commit(distinct_rows)
                return
            time_filter = TimeRangeFilter.covering(
                distinct_rows, self.arrival_second()
            ).touch(SECOND_COLUMN)
            processed_ids = self.ledger.read(time_filter)
            processed_ids = broadcast_if_small(processed_ids, processed_ids.count())
            with cached(
                distinct_rows.join(processed_ids, self.row_id, "left_anti")
            ) as new_rows:
                self._commit(new_rows)

    def catch_up(self, source: DataFrame, loads: int = 3) -> DataFrame:
        """Load the whole source in up to ``loads`` batches by arrival time; return the result."""
        for batch in split_by_arrival(source, self.arrival, loads):
            self.load(batch)
        return self.result()

    def _commit(self, new_rows: DataFrame) -> None:
        if not new_rows.isEmpty():
            self.take(new_rows)
            self.ledger.commit(
                new_rows.withColumn(SECOND_COLUMN, self.arrival_second())
            )


class IncrementalAggregationJob(IncrementalJob):
    """Merges each batch's partial aggregates into the table without rereading earlier input.

    Only the keys in the batch are upserted. If the aggregates include ``SECOND_COLUMN``, which must
    be determined by the key, only stored rows in the matching time ranges are read.
    """

    @abstractmethod
    def totals(self, new_rows: DataFrame) -> DataFrame:
        """Compute the partial aggregates of the new rows per key."""

    @abstractmethod
    def merged(self) -> list[Column]:
        """Return expressions that merge a key's partial aggregates and derive its metrics."""

    def finish(self, merged_totals: DataFrame) -> DataFrame:
        """Add any stored columns that are not aggregates."""
        return merged_totals

    def take(self, new_rows: DataFrame) -> None:
        batch_totals = self.totals(new_rows)
        time_columns = [SECOND_COLUMN] if SECOND_COLUMN in batch_totals.columns else []
        all_totals = batch_totals.withColumn("is_new", lit(True))
        if self.table.load_count():
            time_filter = (
                TimeRangeFilter.covering(batch_totals, SECOND_COLUMN).touch(
                    SECOND_COLUMN
                )
                if time_columns
                else None
            )
            all_totals = all_totals.union(
                self.table.read(time_filter).select(*batch_totals.columns, lit(False))
            )
        has_new_rows = F.max("is_new").alias("touched")
        merged_totals = all_totals.groupBy(*self.key, *time_columns).agg(
            *self.merged(), has_new_rows
        )
        self.table.commit(self.finish(merged_totals.where("touched")))
