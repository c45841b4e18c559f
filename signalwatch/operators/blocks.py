"""Range-partition ordered rows into consecutive blocks of similar size.

A window partitioned by key sends each key to one task, and an unpartitioned window sends all rows
to one task. To avoid that skew, rows are split on the full sort key (series keys, then ordering
columns), so a boundary can fall within a large series, a frequent timestamp or a hot key's
duplicates.

Boundaries are sampled from actual rows, so there are at least n rows between a boundary and the
sampled row n positions before it. Replicating that overlap into the next block completes all of
its trailing windows in a single shuffle. Sampling affects only how balanced the blocks are, never
the contents of a window. Boundaries are embedded in the plan as literals, so a retried task
assigns every row to the same block.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    from_json,
    get,
    least,
    lit,
    sequence,
    shiftleft,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from signalwatch.tuning import broadcast_if_small, row_index_in_partition

BLOCK = "_block"
BORROWED = "_borrowed"
COPY_NO = "_copy_no"

# Session config that overrides the rows per block, otherwise derived from input and cluster size.
BLOCK_ROWS_SETTING = "spark.signalwatch.blockRows"

_PREFERRED_MAX_BLOCK_ROWS = 2_000_000
_SAMPLES_PER_BLOCK = 1_000
_SAMPLES_PER_TASK = 1_000_000
_SAMPLE_SEED = 17
_LOSSLESS_JSON = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SeriesStats:
    """Row counts and target block size for a set of series."""

    total: int
    longest: int
    block_rows: int

    @property
    def tasks(self) -> int:
        """The number of tasks needed at ``block_rows`` rows per task."""
        return max(math.ceil(self.total / self.block_rows), 1)


@dataclass(frozen=True)
class PartitionedBlocks:
    """Rows tagged with a ``BLOCK`` id and, if hot keys had to be salted, a ``COPY_NO``.

    ``placed`` contains each row once, before the block shuffle. ``shuffled`` holds block i in
    partition i, plus an overlap of at least ``lookback`` distinct preceding rows flagged as
    ``BORROWED``.
    """

    placed: DataFrame
    shuffled: DataFrame
    count: int


@dataclass(frozen=True)
class _BlockBoundaries:
    """JSON-encoded sort keys: block starts, overlap starts, and hot keys that fill a whole block."""

    block_starts: list[str]
    borrow_starts: list[str]
    piles: list[str]


def compute_series_stats(
    rows: DataFrame, keys: Sequence[str], lookback: int
) -> SeriesStats:
    """Compute the total row count and the longest series length, and choose a block size."""
    if keys:
        lengths_df = rows.groupBy(*keys).agg(F.count("*").alias("_length"))
        total, longest = lengths_df.agg(F.sum("_length"), F.max("_length")).first()
    else:
        total = longest = rows.count()
    return SeriesStats(
        total or 0,
        longest or 0,
        _choose_block_size(rows.sparkSession, total or 0, lookback),
    )


def partition_into_blocks(
    rows: DataFrame,
    sort_key: list[str],
    stats: SeriesStats,
    lookback: int,
    keep_copies: bool,
) -> PartitionedBlocks:
    """Range-partition the rows by sort key. Sampling the boundaries triggers a Spark job."""
    cuts = _sample_boundaries(rows, sort_key, stats, lookback)
    if cuts.piles:
        rows = _salt_hot_keys(rows, sort_key, cuts.piles, stats, keep_copies)
        sort_key = [*sort_key, COPY_NO]
        cuts = _sample_boundaries(rows, sort_key, stats, lookback)

    assigned_df = _with_block_id(rows, sort_key, cuts)
    with_overlap_df = (
        _lend(assigned_df, sort_key, cuts)
        if lookback
        else assigned_df.withColumn(BORROWED, lit(False))
    )
    num_blocks = len(cuts.block_starts) + 1
    return PartitionedBlocks(
        assigned_df, with_overlap_df.repartitionById(num_blocks, BLOCK), num_blocks
    )


def _samples_per_block(lookback: int) -> int:
    """Return a sample size that keeps blocks balanced and their overlap relatively small."""
    return _SAMPLES_PER_BLOCK + 2 * lookback


def _choose_block_size(spark: SparkSession, total: int, lookback: int) -> int:
    """Choose a block size that gives one block per core, capped so that blocks sort in memory."""
    if configured_size := spark.conf.get(BLOCK_ROWS_SETTING, None):
        target_size = int(configured_size)
    else:
        rows_per_core = math.ceil(total / spark.sparkContext.defaultParallelism)
        target_size = max(
            min(rows_per_core, _PREFERRED_MAX_BLOCK_ROWS), _samples_per_block(lookback)
        )
    return max(target_size, lookback + 1)


def _sample_boundaries(
    rows: DataFrame, sort_key: list[str], stats: SeriesStats, lookback: int
) -> _BlockBoundaries:
    """Find boundaries by sorting a sample on the cluster, collecting at most three rows per block."""
    samples_per_block = min(_samples_per_block(lookback), stats.block_rows)
    fraction = samples_per_block / stats.block_rows
    boundary_rows = (
        rows.select(*sort_key)
        .sample(fraction=fraction, seed=_SAMPLE_SEED)
        .groupBy(*sort_key)
        .agg((F.count("*") > samples_per_block).alias("_is_pile"))
        .repartitionByRange(
            math.ceil(stats.total * fraction / _SAMPLES_PER_TASK), *sort_key
        )
        .sortWithinPartitions(*sort_key)
        .withColumn(
            "_before_cut",
            samples_per_block - 1 - row_index_in_partition() % samples_per_block,
        )
        .where(col("_before_cut").isin(0, lookback) | col("_is_pile"))
        .select(to_json(struct(*sort_key), _LOSSLESS_JSON), "_before_cut", "_is_pile")
        .collect()
    )
    block_starts = []
    overlap_starts = []
    overlap_start = None
    for key, distance_to_boundary, _ in boundary_rows:
        if distance_to_boundary == lookback:
            overlap_start = key
        if distance_to_boundary == 0:
            block_starts.append(key)
            overlap_starts.append(overlap_start)
    return _BlockBoundaries(
        block_starts,
        overlap_starts,
        [key for key, _, is_hot_key in boundary_rows if is_hot_key],
    )


def _key_array(rows: DataFrame, sort_key: list[str], json_keys: list[str]) -> Column:
    schema = ArrayType(rows.select(*sort_key).schema)
    return from_json(lit(f"[{','.join(json_keys)}]"), schema, _LOSSLESS_JSON)


def _with_block_id(
    rows: DataFrame, sort_key: list[str], cuts: _BlockBoundaries
) -> DataFrame:
    """Add the block id (the number of boundaries at or before the row) using binary search.

    Each projection resolves one bit of the id and embeds only the boundaries needed for that bit.
    """
    key, block_id = struct(*sort_key), col(BLOCK)
    assigned_df = rows.withColumn(BLOCK, lit(0))
    for bit in reversed(range(len(cuts.block_starts).bit_length())):
        pivots = _key_array(
            rows, sort_key, cuts.block_starts[2**bit - 1 :: 2 ** (bit + 1)]
        )
        bit_value = when(get(pivots, block_id) <= key, 1).otherwise(0)
        assigned_df = assigned_df.withColumn(BLOCK, shiftleft(block_id, 1) + bit_value)
    return assigned_df


def _lend(rows: DataFrame, sort_key: list[str], cuts: _BlockBoundaries) -> DataFrame:
    """Replicate the trailing rows of each block into the next block as overlap."""
    block_id = col(BLOCK)
    is_overlap = struct(*sort_key) >= get(
        _key_array(rows, sort_key, cuts.borrow_starts), block_id
    )
    replica_flags = when(is_overlap, lit([False, True])).otherwise(lit([False]))
    return rows.withColumn(BORROWED, explode(replica_flags)).withColumn(
        BLOCK, block_id + col(BORROWED).cast("int")
    )


def _salt_hot_keys(
    rows: DataFrame,
    sort_key: list[str],
    hot_keys: list[str],
    stats: SeriesStats,
    keep_copies: bool,
) -> DataFrame:
    """Count each hot key's duplicates before shuffling, then regenerate them in salted batches.

    Each hot key fills a block, so the number of keys to broadcast is bounded by the block count.
    """
    hot_key = explode(_key_array(rows, sort_key, hot_keys)).alias("_pile")
    hot_keys_df = broadcast_if_small(
        rows.sparkSession.range(1).select(hot_key), len(hot_keys)
    )
    is_hot_key = struct(*sort_key) == col("_pile")
    non_key_aggs = [
        first(name).alias(name) for name in rows.columns if name not in sort_key
    ]
    max_salt = col("_copies") - 1 if keep_copies else lit(0)
    batch_starts = sequence(lit(0), max_salt, lit(stats.block_rows))
    batch_end = least(col("_batch_start") + (stats.block_rows - 1), max_salt)
    salted_df = (
        rows.join(hot_keys_df, is_hot_key, "left_semi")
        .groupBy(*sort_key)
        .agg(F.count("*").alias("_copies"), *non_key_aggs)
        .withColumn("_batch_start", explode(batch_starts))
        .repartition(stats.tasks, *sort_key, "_batch_start")
        .withColumn(COPY_NO, explode(sequence("_batch_start", batch_end)))
    )
    unsalted_df = rows.join(hot_keys_df, is_hot_key, "left_anti").withColumn(
        COPY_NO, lit(0)
    )
    return unsalted_df.union(salted_df.select(*unsalted_df.columns))
