"""Ordered series of any length, with exact window functions distributed across tasks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, struct

from signalwatch.functions import ColumnOrName
from signalwatch.operators.blocks import (
    BLOCK,
    BORROWED,
    COPY_NO,
    partition_into_blocks,
    compute_series_stats,
)
from signalwatch.tuning import broadcast_if_small, cached


class SeriesFunction(ABC):
    """A window function whose frame is not limited to a fixed number of rows.

    It is computed within each block, then combined with the carry from the other blocks.
    """

    # Whether ``block_summary`` is just a row count, which can be computed without a shuffle.
    only_counts_rows = False

    # Whether ``prepare`` re-sorts the rows, in which case other functions should run first.
    sorts_rows = False

    def prepare(self, series: Series, df: DataFrame) -> DataFrame:
        """Add any temporary columns that the other steps need. They are dropped afterwards."""
        return df

    @abstractmethod
    def within_block(self, series: Series) -> Column:
        """Return a window expression that treats the row's block as the whole series."""

    @abstractmethod
    def block_summary(self, series: Series, local: Column) -> Column:
        """Return an aggregate over one block. ``local`` holds the result of ``within_block``."""

    @abstractmethod
    def across_blocks(self, summary: Column, block_window: WindowSpec) -> Column:
        """Return a window expression over block summaries that computes each block's carry."""

    @abstractmethod
    def combine(self, local: Column, carry: Column) -> Column:
        """Return the final value. ``carry`` is null when no other block contributes."""


@dataclass(frozen=True, eq=False)
class Series:
    """Ordered rows forming a single series or one series per key. Create with ``Series.arrange``.

    ``unshuffled`` holds the pre-shuffle rows of a split series and is cleared once rows are
    filtered out.
    """

    arranged: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    block_count: int
    lookback: int = 0
    unshuffled: DataFrame | None = None
    caches: ExitStack | None = None

    @classmethod
    def arrange(
        cls,
        df: DataFrame,
        order: Sequence[str],
        keys: Sequence[str] = (),
        *,
        lookback: int = 0,
        distinct: bool = False,
    ) -> Series:
        """Order each key's rows, ascending with nulls first, and split long series into blocks.

        Rows with equal ``keys`` and ``order`` values must be exact duplicates, so ``order``
        normally ends with an ID column. Set ``distinct`` to deduplicate them. ``lookback`` is the
        number of preceding rows available to ``with_trailing``.

        This eagerly counts the input, and samples it if it needs splitting. Cache or materialize
        the input first if it is expensive to compute.
        """
        stats = compute_series_stats(df, keys, lookback)
        if stats.longest <= stats.block_rows:
            partitioned = df.repartition(stats.tasks, *keys)
            series = cls.of_bounded(partitioned, order, keys, lookback=lookback)
        else:
            blocks = partition_into_blocks(
                df, [*keys, *order], stats, lookback, keep_copies=not distinct
            )
            tie_breakers = (COPY_NO,) if COPY_NO in blocks.placed.columns else ()
            order = (*order, *tie_breakers)
            series = cls(
                blocks.shuffled,
                tuple(keys),
                order,
                blocks.count,
                lookback,
                blocks.placed,
            )
        return series._without_copies() if distinct else series

    @classmethod
    def of_bounded(
        cls,
        df: DataFrame,
        order: Sequence[str],
        keys: Sequence[str] = (),
        *,
        lookback: int = 0,
    ) -> Series:
        """Create series known to be short. Skips the size check, so no Spark job is triggered."""
        single_block = df.withColumns({BLOCK: lit(0), BORROWED: lit(False)})
        return cls(single_block, tuple(keys), tuple(order), 0, lookback)

    @property
    def is_split(self) -> bool:
        """Whether the rows were split into blocks rather than only partitioned by key."""
        return self.block_count > 0

    @cached_property
    def window(self) -> WindowSpec:
        """The window spec partitioned by key and block, and sorted by the order columns."""
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)

    @cached_property
    def own_rows(self) -> DataFrame:
        """The rows with their block ID, excluding overlap rows copied from other blocks."""
        if BORROWED not in self.arranged.columns:
            return self.arranged
        return self.arranged.where(~col(BORROWED)).drop(BORROWED)

    @contextmanager
    def caching(self) -> Iterator[Series]:
        """Yield a copy of the series for which ``with_functions`` caches the rows it reads twice.

        Spark does not reuse shuffles of cached data, so a series built on cached input would
        otherwise be shuffled again for each use.
        """
        with ExitStack() as caches:
            yield replace(self, caches=caches)

    def rows(self) -> DataFrame:
        """Return the rows as a DataFrame, without overlap rows or internal columns."""
        return self.own_rows.drop(BLOCK, COPY_NO)

    def sorted_rows(self) -> DataFrame:
        """Return sorted rows for writing. Blocks are contiguous, so they need no extra shuffle."""
        if not self.is_split:
            return self.rows().orderBy(*self.keys, *self.order)
        sorted_df = self.own_rows.sortWithinPartitions(*self.keys, BLOCK, *self.order)
        return sorted_df.drop(BLOCK, COPY_NO)

    def last_rows(self) -> DataFrame:
        """Return the last row of each series."""
        is_last = lead(lit(False), default=True).over(self.window)
        last_block = F.max(BLOCK).over(Window.partitionBy(*self.keys))
        return (
            self.own_rows.withColumn("_is_last", is_last)
            .where("_is_last")
            .withColumn("_is_last", col(BLOCK) == last_block)
            .where("_is_last")
            .drop("_is_last", BLOCK, COPY_NO)
        )

    def select(self, *columns: ColumnOrName) -> DataFrame:
        """Return the given columns as a DataFrame, without overlap rows."""
        return self.own_rows.select(*columns)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a transformation that adds or modifies columns. It must preserve every row."""
        return replace(self, arranged=func(self.own_rows), lookback=0)

    def where(self, condition: Column) -> Series:
        """Filter the series to the rows that meet the condition."""
        return replace(
            self, arranged=self.own_rows.where(condition), lookback=0, unshuffled=None
        )

    def with_trailing(self, columns: Mapping[str, Column]) -> Series:
        """Add expressions over ``window`` that look back no more than ``lookback`` rows."""
        return replace(
            self, arranged=self.arranged.withColumns(dict(columns)), lookback=0
        )

    def with_functions(self, **functions: SeriesFunction) -> Series:
        """Add one column per function. Functions passed together share one block aggregation."""
        df = self.own_rows
        for sorts_rows in sorted(
            {function.sorts_rows for function in functions.values()}
        ):
            group = {
                name: f for name, f in functions.items() if f.sorts_rows == sorts_rows
            }
            for function in group.values():
                df = function.prepare(self, df)
            df = df.withColumns(
                {name: f.within_block(self) for name, f in group.items()}
            )
        temp_cols = set(df.columns) - set(self.own_rows.columns) - set(functions)

        carry_cols = dict.fromkeys(functions, lit(None))
        if self.is_split:
            if self.caches:
                df = self.caches.enter_context(cached(df))
                # Materialize the cache now, or both sides of the join would start computing it.
                df.count()
            df = self._join_carry(df, functions)
            carry_cols = {name: col("_carry")[name] for name in functions}
        result_cols = {
            name: f.combine(col(name), carry_cols[name])
            for name, f in functions.items()
        }
        return replace(
            self,
            arranged=df.withColumns(result_cols).drop("_carry", *temp_cols),
            lookback=0,
        )

    def _join_carry(
        self, df: DataFrame, functions: Mapping[str, SeriesFunction]
    ) -> DataFrame:
        """Join each row to the carry from the other blocks of its series.

        Only the first and last series of a block can span other blocks, so the broadcast table
        has at most two rows per block, regardless of the number of rows and keys.
        """
        block_keys = [*self.keys, BLOCK]
        series_window = Window.partitionBy(*self.keys)
        block_window = series_window.orderBy(BLOCK)
        only_counts = all(function.only_counts_rows for function in functions.values())
        source_df = (
            self.unshuffled if only_counts and self.unshuffled is not None else df
        )
        summaries, carry_cols = [], []
        for name, function in functions.items():
            summaries.append(function.block_summary(self, col(name)).alias(name))
            carry_cols.append(
                function.across_blocks(col(name), block_window).alias(name)
            )
        carry_df = (
            source_df.groupBy(*block_keys)
            .agg(*summaries)
            .select(
                *block_keys,
                *carry_cols,
                count("*").over(series_window).alias("_blocks"),
            )
            .where("_blocks > 1")
            .select(struct(*block_keys, *functions).alias("_carry"))
        )
        same_block = col(BLOCK) == col("_carry")[BLOCK]
        same_series = [col(key).eqNullSafe(col("_carry")[key]) for key in self.keys]
        carry_df = broadcast_if_small(carry_df, 2 * self.block_count)
        return df.join(carry_df, [same_block, *same_series], "left")

    def _without_copies(self) -> Series:
        """Deduplicate rows. Duplicates are adjacent after sorting, so no shuffle is needed."""
        sort_key = struct(*self.order)
        is_duplicate = lag(sort_key).over(self.window).eqNullSafe(sort_key)
        deduplicated = self.arranged.withColumn("_is_copy", is_duplicate).where(
            "NOT _is_copy"
        )
        return replace(self, arranged=deduplicated.drop("_is_copy"), unshuffled=None)
