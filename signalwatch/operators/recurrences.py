"""Series functions defined by row-to-row recurrences, expressed as window sums."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    first,
    lag,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from signalwatch.operators.blocks import BLOCK
from signalwatch.operators.positions import (
    preceding_frame,
    cumulative_frame,
    unbounded_frame,
)
from signalwatch.operators.series import Series, SeriesFunction

# Maximum ratio between weights within one moving-average segment, chosen to fit in a double.
_WEIGHT_RANGE = 1e200


def _running_sum_point(total: Column, row_count: Column) -> Column:
    """Build a running-sum point that sorts by lowest total, breaking ties by latest row."""
    return struct(total.alias("total"), (-row_count).alias("minus_rows"))


@dataclass(frozen=True)
class CumulativeExcess(SeriesFunction):
    """A one-sided CUSUM: a running sum floored at 0.

    Produces a struct of the ``level`` and the number of consecutive ``rows`` for which it has been
    positive. The level is the plain running sum minus its running minimum, and that minimum marks
    where the level was last 0.
    """

    column: str

    def within_block(self, series: Series) -> Column:
        frame = cumulative_frame(series.window)
        total = F.sum(self.column).over(frame)
        row_count = count("*").over(frame)
        min_point = F.min(_running_sum_point(total, row_count)).over(frame)
        return struct(
            total.alias("total"), row_count.alias("rows"), min_point.alias("lowest")
        )

    def block_summary(self, series: Series, local: Column) -> Column:
        return max_by(local, local["rows"])

    def across_blocks(self, summary: Column, block_window: WindowSpec) -> Column:
        """Return the minimum point of all preceding blocks, relative to the start of this block."""
        total, row_count = (
            zeroifnull(F.sum(summary[name]).over(preceding_frame(block_window)))
            for name in ("total", "rows")
        )
        block_min_point = _running_sum_point(
            total + summary["lowest"]["total"],
            row_count - summary["lowest"]["minus_rows"],
        )
        min_point = least(
            F.min(block_min_point).over(preceding_frame(block_window)), self._start()
        )
        return _running_sum_point(
            min_point["total"] - total, -min_point["minus_rows"] - row_count
        )

    def combine(self, local: Column, carry: Column) -> Column:
        min_point = least(local["lowest"], coalesce(carry, self._start()))
        return struct(
            (local["total"] - min_point["total"]).alias("level"),
            (local["rows"] + min_point["minus_rows"]).alias("rows"),
        )

    @staticmethod
    def _start() -> Column:
        return _running_sum_point(lit(0), lit(0))


@dataclass(frozen=True)
class ExponentialMovingAverage(SeriesFunction):
    """The exponentially weighted moving average (EMA) of a non-null column.

    The average is initialised to the first value, and each later value has weight 2 / (span + 1).

    Dividing values by their decay factor turns the recurrence into a plain running sum. The scaled
    values grow exponentially, so to avoid overflow the sum restarts in segments (``stretch`` in the
    code), each seeded with the previous segment's final value. Older contributions have decayed
    far below double precision by then.
    """

    sorts_rows = True

    column: str
    span: int = 50

    def __post_init__(self) -> None:
        if self.span < 2:
            raise ValueError(f"span must be at least 2, not {self.span}")

    def prepare(self, series: Series, df: DataFrame) -> DataFrame:
        """Add each row's position within its block and the EMA over its own segment."""
        block_frame = unbounded_frame(series.window)
        position = struct(
            count("*").over(preceding_frame(series.window)).alias("index"),
            count("*").over(block_frame).alias("rows"),
            first(self.column).over(block_frame).cast("double").alias("first"),
        )
        segment_window = Window.partitionBy(
            *series.keys, BLOCK, self._helper("stretch")
        )
        decay = self._decay_over(self._step)
        segment_ema = (
            F.sum(self._entering / decay).over(
                cumulative_frame(segment_window.orderBy(*series.order))
            )
            * decay
        )
        return (
            df.withColumn(self._helper("place"), position)
            .withColumn(self._helper("stretch"), self._index - self._step)
            .withColumn(self._helper("own"), segment_ema)
        )

    def within_block(self, series: Series) -> Column:
        """Compute the block-local EMA, assuming it was 0 before the block."""
        segment_ema = col(self._helper("own"))
        segment_end_ema = when(self._step == self._stretch_rows - 1, segment_ema)
        # Reuse the sort order from ``prepare``; each extra sort would buffer the block again.
        frame = preceding_frame(
            series.window.orderBy(self._helper("stretch"), *series.order)
        )
        previous_segment_ema = zeroifnull(
            last(segment_end_ema, ignorenulls=True).over(frame)
        )
        return struct(
            (self._index + 1).alias("rows"),
            (
                segment_ema + previous_segment_ema * self._decay_over(self._step + 1)
            ).alias("average"),
            self._place["first"].alias("first"),
        )

    def block_summary(self, series: Series, local: Column) -> Column:
        """Compute the block-local EMA at the last row, using weights that need no segmenting."""
        contribution = self._entering * self._decay_over(
            self._place["rows"] - self._index - 1
        )
        return struct(
            count("*").alias("rows"),
            F.sum(contribution).alias("average"),
            F.max(self._place["first"]).alias("first"),
        )

    def across_blocks(self, summary: Column, block_window: WindowSpec) -> Column:
        """Return the EMA at the end of the previous block. Weights underflow to 0 after two segments."""
        first_value = first(summary["first"]).over(cumulative_frame(block_window))
        row_offset_window = block_window.orderBy(
            F.sum(summary["rows"]).over(cumulative_frame(block_window))
        )
        recent_summaries = collect_list(summary).over(
            row_offset_window.rangeBetween(-2 * self._stretch_rows, 0)
        )
        block_end_ema = aggregate(recent_summaries, first_value, self._advance)
        return coalesce(lag(block_end_ema).over(block_window), first_value)

    def combine(self, local: Column, carry: Column) -> Column:
        return self._advance(coalesce(carry, local["first"]), local)

    def _helper(self, name: str) -> str:
        return f"_{self.column}_{self.span}_{name}"

    @property
    def _place(self) -> Column:
        return col(self._helper("place"))

    @property
    def _index(self) -> Column:
        return self._place["index"]

    @property
    def _step(self) -> Column:
        """The row's index within its segment."""
        return self._index % self._stretch_rows

    @property
    def _entering(self) -> Column:
        return col(self.column) * (1 - self._decay)

    @property
    def _decay(self) -> float:
        return 1 - 2 / (self.span + 1)

    @property
    def _stretch_rows(self) -> int:
        return int(math.log(_WEIGHT_RANGE) / -math.log(self._decay))

    def _decay_over(self, row_count: Column) -> Column:
        return exp(row_count * math.log(self._decay))

    def _advance(self, average: Column, summary: Column) -> Column:
        return average * self._decay_over(summary["rows"]) + summary["average"]
