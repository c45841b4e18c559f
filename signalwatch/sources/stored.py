"""Parquet tables that are appended to in atomic loads, and time range filters for data skipping."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit
from pyspark.sql.types import StructType

from signalwatch.functions import ColumnOrName, as_column

# Number of partitions with the same span that are compacted into one, up to a span of 8**7 loads.
_COMPACTION_FACTOR = 8
_COMPACTION_SPANS = [_COMPACTION_FACTOR**level for level in reversed(range(8))]

_SECONDS_PER_DAY = 86_400
_MAX_COLLECTED_DAYS = 1_000
_MAX_TIME_RANGES = 16


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table partitioned as ``span=<number of loads>/load=<last load ID>``.

    A load is committed once Spark has written its ``_SUCCESS`` marker and the ``ledger``, if there
    is one, has at least as many loads. A job that fails midway therefore leaves all of its tables
    unchanged. If a ``key`` is set, it must be unique within a load, and rows supersede those with
    the same key in earlier loads, so an upsert writes only changed rows. Concurrent writers are
    not supported.

    Compaction is automatic, so the number of partitions to read and the write amplification grow
    only logarithmically with the number of loads. Compacted partitions are sorted by ``order`` to
    enable data skipping on that column. Partitions are found without directory listings and are
    never deleted: any not returned by ``folders`` can be removed once active readers finish.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    order: str | None = None
    ledger: StoredTable | None = None

    def load_count(self) -> int:
        """Return the number of committed loads. Load IDs start at 0."""
        return sum(span for span, _ in self._parts())

    def folders(self) -> list[str]:
        """Return the paths of the table's active partitions."""
        return [self._folder(*partition) for partition in self._parts()]

    def commit(self, df: DataFrame) -> DataFrame:
        """Write the rows as the next load and read them back with the schema of ``history``."""
        partition = (1, sum(span for span, _ in self._compact()))
        self._write(df, *partition)
        return self._read([partition])

    def read(self, condition: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered.

        ``condition`` is applied before deduplication, so if it matches any version of a row, it
        must also match the latest version.
        """
        partitions = self._parts()
        df = (
            self._read(partitions)
            if condition is None
            else self._read(partitions).where(condition)
        )
        return self.newest(df) if len(partitions) > 1 else df.drop("load")

    def history(self) -> DataFrame:
        """Return all row versions with their ``load``. Superseded ones remain until compaction."""
        return self._read(self._parts())

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows from ``history``, keeping the latest version of each key."""
        if self.key:
            last_load = F.max("load").over(Window.partitionBy(*self.key))
            df = df.withColumn("_last_load", last_load).where("load = _last_load")
        return df.drop("load", "_last_load")

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folder(self, span: int, load_id: int) -> str:
        return f"{self.path}/span={span}/load={load_id}"

    def _parts(self) -> list[tuple[int, int]]:
        """Return the fewest committed partitions covering all loads, as ordered (span, load ID)."""
        max_loads = self.ledger.load_count() if self.ledger else float("inf")
        fs, hadoop_path = get_file_system(self.spark, self.path)
        partitions, covered_loads = [], 0
        for span in _COMPACTION_SPANS:
            while covered_loads + span <= max_loads and fs.exists(
                hadoop_path(f"{self._folder(span, covered_loads + span - 1)}/_SUCCESS")
            ):
                covered_loads += span
                partitions.append((span, covered_loads - 1))
        return partitions

    def _compact(self) -> list[tuple[int, int]]:
        while True:
            partitions = self._parts()
            span_counts = Counter(
                span for span, _ in partitions if span < _COMPACTION_SPANS[0]
            )
            to_compact = [
                p for p in partitions if span_counts[p[0]] >= _COMPACTION_FACTOR
            ][:_COMPACTION_FACTOR]
            if not to_compact:
                return partitions
            latest_df = self.newest(self._read(to_compact))
            span, load_id = to_compact[-1]
            compacted_df = (
                latest_df.orderBy(self.order)
                if self.order
                else latest_df.hint("rebalance")
            )
            self._write(compacted_df, span * _COMPACTION_FACTOR, load_id)

    def _read(self, partitions: list[tuple[int, int]]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, load bigint")
        if not partitions:
            return reader.parquet().limit(0)
        paths = (self._folder(*partition) for partition in partitions)
        return reader.option("basePath", self.path).parquet(*paths).drop("span")

    def _write(self, df: DataFrame, span: int, load_id: int) -> None:
        writer = df.select(*self._columns).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(span, load_id), mode="overwrite")


@dataclass(frozen=True)
class TimeRangeFilter:
    """A small set of epoch-second ranges covering a DataFrame, used to find nearby stored rows.

    Parquet predicate pushdown works on integers, but not on ``timestamp_ntz`` columns.
    """

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, df: DataFrame, seconds_col: ColumnOrName) -> TimeRangeFilter:
        """Build a filter that covers the rows of ``df``.

        Only the latest days are collected. If that limit is hit, the first range has no lower bound.
        """
        seconds_col = as_column(seconds_col)
        daily_df = df.groupBy(to_epoch_day(seconds_col).alias("day")).agg(
            F.min(seconds_col), F.max(seconds_col)
        )
        latest_days = (
            daily_df.dropna().orderBy(desc("day")).limit(_MAX_COLLECTED_DAYS).collect()
        )
        if not latest_days:
            return cls(())
        day_ranges = [(first, last) for _, first, last in reversed(latest_days)]
        gaps = [(before[1], after[0]) for before, after in pairwise(day_ranges)]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
            : _MAX_TIME_RANGES - 1
        ]
        excluded_gaps = [
            gap for gap in widest_gaps if gap[1] - gap[0] > _SECONDS_PER_DAY
        ]
        start = day_ranges[0][0] if len(day_ranges) < _MAX_COLLECTED_DAYS else -(2**63)
        bounds = sorted(
            [
                start,
                day_ranges[-1][1],
                *(bound for gap in excluded_gaps for bound in gap),
            ]
        )
        return cls(tuple(zip(bounds[::2], bounds[1::2], strict=True)))

    def touch(
        self, start_col: str, end_col: str | None = None, margin: int = 0
    ) -> Column:
        """Return a predicate for times or intervals within ``margin`` seconds of any range."""
        conditions = (
            (col(end_col or start_col) >= max(start - margin, -(2**63)))
            & (col(start_col) <= end + margin)
            for start, end in self.ranges
        )
        return reduce(operator.or_, conditions, lit(False))


def to_epoch_day(seconds_col: ColumnOrName) -> Column:
    """Convert epoch seconds to days since the epoch."""
    return floor(as_column(seconds_col) / _SECONDS_PER_DAY)


def get_file_system(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` for a path, along with the Hadoop ``Path`` class."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
    return hadoop_path(path).getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
