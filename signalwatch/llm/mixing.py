"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of shuffled documents that repeats once exhausted. A document's virtual
finish time is its source's cumulative word count, including that document, divided by the source's
target. Merging the queues by finish time produces a stream in which every prefix has the target
mix. The stream is then truncated at the word budget.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from signalwatch.llm.corpus import lookup_rows_by_key, whole_text
from signalwatch.llm.staging import materialize, materialize_lookup, estimate_task_count
from signalwatch.operators.positions import RowIndex
from signalwatch.operators.series import Series

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_RANGES = 1024
_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix, keyed by a ``document`` struct of id, source and text hash.

    ``sizes`` holds each document's word count, and ``targets`` each source's size and target.
    ``stream`` has one row per sampled occurrence of a document, with its ``epoch``, its
    ``finish_time`` and ``words_before``, its word offset in the training order.
    """

    sizes: DataFrame
    targets: DataFrame
    stream: DataFrame

    def words_taken(self) -> DataFrame:
        """Return each document's size, source size and target, and words sampled (``taken``)."""
        sampled_words = self.stream.groupBy("document").agg(
            F.sum("size").alias("taken")
        )
        return _with_targets(
            self.sizes.join(sampled_words, "document", "left"), self.targets
        ).select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def take(self, documents: DataFrame) -> DataFrame:
        """Return the sampled document rows unchanged, once per occurrence in the stream."""
        sampled_keys = self.stream.select("document").hint("shuffle_hash")
        return lookup_rows_by_key(documents, _document_struct(), sampled_keys)


def plan_mix(
    documents: DataFrame,
    weights: Weights = (5, 2, 1),
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget of ``budget_share`` times the corpus word count across ``source`` values.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a
    list assigned round-robin to the sources in code point order, nulls last. Each target is capped
    at ``max_epochs`` times the source size, and the excess is redistributed by weight. If every
    source reaches its cap, the mix stays below the budget.

    Documents are never split, whatever their length, and the stream ends at the document that
    brings it closest to the sum of the targets. A source can therefore fall short by about one of
    its documents, which the other sources make up proportionally. Ties in finish time are broken
    by document key, so a given seed produces the same mix regardless of partitioning.

    Null and empty texts have no words and are never sampled. Null is a valid id or source, and
    rows with the same id, source and text are treated as one document. Other columns are ignored
    regardless of name, and empty input produces an empty mix.
    """
    if not weights or budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs weights, a budget of 0 or more and at least one epoch"
        )
    word_count = regexp_count(whole_text(), lit(_WORD_PATTERN)).cast("long")
    sizes = documents.select(
        _document_struct().alias("document"), word_count.alias("size")
    ).distinct()
    tasks = estimate_task_count(documents.count())
    sizes = materialize(sizes.coalesce(tasks))
    sources = sizes.groupBy("document.source").agg(F.sum("size").alias("source_size"))
    weighted = materialize(
        _with_weights(sources.coalesce(tasks), weights).coalesce(tasks)
    )
    targets = materialize_lookup(_allocate_budget(weighted, budget_share, max_epochs))
    return MixPlan(
        sizes, targets, _build_fair_schedule(sizes, targets, max_epochs, seed)
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``weight``.

    There may be as many sources as documents, so they are never moved to a single partition.
    """
    source = col("source")
    if isinstance(weights, Mapping):
        weight_cases = [
            when(source.eqNullSafe(name), float(weights[name])) for name in weights
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    materialized = materialize(sources.withColumn("unnamed", source.isNull()))
    indexed = Series.arrange(materialized, ["unnamed", "source"]).with_functions(
        turn=RowIndex()
    )
    weight_index = (col("turn") % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return indexed.select(*sources.columns, weight.alias("weight"))


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling to a common level of words per unit weight.

    Expects one row per source. Each iteration redistributes the excess from capped sources to the
    rest, raising the level until no more sources reach their cap. Only one row of integer totals
    per distinct weight is collected to the driver.
    """
    weight = greatest("weight", lit(0.0))
    cap = when(weight > 0, col("source_size") * max_epochs).otherwise(0)

    def compute_next_level(level: float) -> float:
        is_capped = cap <= weight * level
        totals = sources.groupBy(weight.alias("weight")).agg(
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("given"),
            count_if(~is_capped).alias("open"),
        )
        rows = totals.coalesce(1).collect()
        remaining_words = budget_share * sum(row.words for row in rows) - sum(
            row.given for row in rows
        )
        remaining_weight = math.fsum(row.weight * row.open for row in rows)
        return remaining_words / remaining_weight if remaining_weight else level

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    target = least(cap.cast("double"), weight * level)
    return sources.select("source", "source_size", target.alias("target"))


def _build_fair_schedule(
    sizes: DataFrame, targets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    num_ranges = _range_count(sizes)
    shuffle_key = xxhash64(lit(seed), "document")
    queued = sizes.where(col("size") > 0).withColumns(
        {
            "queue": struct("document.source"),
            "draw": shuffle_key,
            "range": pmod(shuffle_key, lit(num_ranges)),
        }
    )
    cumulative_words = (
        col("epoch") * col("source_size") + col("words_before") + col("size")
    )
    with_finish_times = materialize(
        _with_targets(
            _with_word_offsets(queued, ["queue"], ["draw", "document"]), targets
        )
        .where(col("target") > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .select(
            "document",
            "size",
            "epoch",
            (cumulative_words / col("target")).alias("finish_time"),
        )
        .coalesce(estimate_task_count(sizes.count() * max_epochs))
    )
    # Words are uniform over virtual time until sources are exhausted, so range boundaries need no
    # sampling. Ranges widen at later times, where only sources with small targets remain.
    with_ranges = with_finish_times.withColumn(
        "range", floor(log2(col("finish_time") + 1) * num_ranges)
    )
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    return (
        _with_word_offsets(with_ranges, [], ["finish_time", "document"])
        .where(2 * col("words_before") + col("size") <= round(2 * budget))
        .drop("range")
    )


def _document_struct() -> Column:
    return struct("doc_id", "source", xxhash64(whole_text()).alias("text_hash"))


def _with_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    return df.join(targets, col("document.source").eqNullSafe(col("source")))


def _range_count(df: DataFrame) -> int:
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(_MIN_RANGES, _RANGES_PER_PARTITION * partitions)


def _with_word_offsets(
    df: DataFrame, keys: list[str], order_cols: list[str]
) -> DataFrame:
    """Add ``words_before``, the exclusive prefix sum of ``size`` per key.

    Rows are ordered by ``range`` and then ``order_cols``. Each range is sorted independently, and
    only the range totals are accumulated per key.
    """

    def sum_preceding(partition_by: list[str], order_by: list[str]) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    range_keys = [*keys, "range"]
    range_offsets = (
        df.groupBy(*range_keys)
        .agg(F.sum("size").alias("size"))
        .select(*range_keys, sum_preceding(keys, ["range"]).alias("range_start"))
    )
    words_before = col("range_start") + sum_preceding(range_keys, order_cols)
    return df.join(range_offsets.hint("merge"), range_keys).select(
        *df.columns, words_before.alias("words_before")
    )
