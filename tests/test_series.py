"""Check partitioned series against sequential reference implementations across block sizes."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from signalwatch.operators.blocks import BLOCK, compute_series_stats
from signalwatch.operators.positions import (
    LastKnownValue,
    NextValue,
    RowIndex,
    SeriesLength,
)
from signalwatch.operators.recurrences import CumulativeExcess, ExponentialMovingAverage
from signalwatch.operators.rolling import RollingWindow
from signalwatch.operators.runs import find_runs
from signalwatch.operators.series import Series
from signalwatch.workspace import checkpoint
from tests.comparison import assert_same_rows

SCHEMA = "key string, time timestamp_ntz, id long, value long"
BLOCK_SIZES = [9, 70, 100_000]


def random_rows(
    seed: int, count: int = 300, values=(None, -40, -3, 0, 1, 2, 7, 25)
) -> list[tuple]:
    """Generate rows with skewed keys, null keys and timestamps, ties and many duplicates."""
    rng = random.Random(seed)
    times = [
        None,
        *(
            datetime(2024, 3, 10, 2) + timedelta(microseconds=step)
            for step in range(12)
        ),
    ]
    keys = ['"large"'] * 8 + ["Ö", "Z", "", None]
    rows = [
        (rng.choice(keys), rng.choice(times), row_id, rng.choice(values))
        for row_id in range(count)
    ]
    rows += [
        ("single", None, count, 1),
        *rng.sample(rows, count // 10),
        *[rows[0]] * (count // 3),
    ]
    rng.shuffle(rows)
    return rows


def group_by_series(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(
        rows, key=lambda row: [(field is not None, field) for field in row[:3]]
    )
    return [list(series) for _, series in groupby(sorted_rows, key=lambda row: row[0])]


def arrange(spark, rows: list[tuple], kind: str = "long", **options) -> Series:
    df = spark.createDataFrame(rows, SCHEMA).withColumn(
        "value", col("value").cast(kind)
    )
    return Series.arrange(checkpoint(df), ["time", "id"], ["key"], **options)


@pytest.mark.parametrize("kind", ["long", "short", "double"])
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    seed=st.integers(0, 1000),
    size=st.integers(2, 40),
    rows_per_block=st.integers(15, 200),
    include_current=st.booleans(),
    distinct=st.booleans(),
)
def test_rolling_statistics(
    spark, block_rows, kind, seed, size, rows_per_block, include_current, distinct
):
    block_rows(rows_per_block)
    rows = random_rows(seed)
    window = RollingWindow(size, max(2, size // 3), include_current)
    series = arrange(spark, rows, kind, lookback=window.lookback, distinct=distinct)
    aggregates = {
        name: getattr(window, name)(series, "value") for name in ("count", "mean")
    }
    actual = (
        window.with_std(series, "value", "std")
        .with_trailing(aggregates)
        .with_functions(index=RowIndex())
        .select("id", "index", *aggregates, "std")
    )

    expected = []
    for group in group_by_series(list(set(rows)) if distinct else rows):
        for index, row in enumerate(group):
            end = index + include_current
            values = [
                value
                for *_, value in group[max(end - size, 0) : end]
                if value is not None
            ]
            has_min_values = len(values) >= window.min_values
            stats = (
                f(values) if has_min_values else None
                for f in (len, statistics.fmean, statistics.stdev)
            )
            expected.append((row[2], index, *stats))
    assert_same_rows(actual.collect(), expected)


def test_rolling_mean_avoids_overflow_and_precision_loss_on_extreme_values(spark):
    values = [2**63 - 1, 2**63 - 1, -(2**63), 1, 2, 4]
    window = RollingWindow(2, 1)
    series = arrange(
        spark,
        [("a", None, *pair) for pair in enumerate(values)],
        lookback=window.lookback,
    )
    means = (
        series.with_trailing({"mean": window.mean(series, "value")})
        .sorted_rows()
        .collect()
    )
    assert [row.mean for row in means] == [2.0**63, 2.0**63, -0.5, -(2.0**62), 1.5, 3.0]


@pytest.mark.parametrize("size", [3, 1000])
def test_rolling_std_is_numerically_stable_across_magnitudes(spark, size):
    hi = 2**63 - 1
    values = [
        hi,
        hi - 1,
        hi - 3,
        -hi,
        -hi + 1,
        -hi,
        65_535,
        65_536,
        65_537,
        -1,
        0,
        1,
        1,
        1,
    ]
    window = RollingWindow(size, 2)
    series = arrange(
        spark,
        [("a", None, *pair) for pair in enumerate(values)],
        lookback=window.lookback,
    )
    actual = [
        row.std
        for row in window.with_std(series, "value", "std").sorted_rows().collect()
    ]
    expected = [
        statistics.stdev(values[:end][-size:]) for end in range(2, len(values) + 1)
    ]
    assert actual[1:] == pytest.approx(expected, rel=1e-14, abs=0)


def test_configured_block_size_is_respected_for_large_block_counts(spark, block_rows):
    block_rows(10)
    assert compute_series_stats(spark.range(5_000_000), [], 0).tasks == 500_000


def test_rolling_window_raises_on_insufficient_lookback(spark):
    with pytest.raises(ValueError, match="lookback of 49"):
        RollingWindow().mean(arrange(spark, random_rows(0), lookback=10), "value")


@pytest.mark.parametrize("rows_per_block", BLOCK_SIZES)
def test_positional_functions_after_filter_empties_blocks(
    spark, block_rows, rows_per_block
):
    block_rows(rows_per_block)
    rows = random_rows(1, values=(None, None, None, None, 1, 2))
    filtered = [
        row for row in rows if row[1] is None or row[1].microsecond not in (3, 4, 5)
    ]
    series = arrange(spark, rows).where(col("id").isin([row[2] for row in filtered]))
    functions = {
        "index": RowIndex(),
        "length": SeriesLength(),
        "next": NextValue("value"),
        "known": LastKnownValue("value"),
    }

    expected = []
    for group in group_by_series(filtered):
        values = [value for *_, value in group]
        for index, row in enumerate(group):
            last_known = next(
                (value for value in reversed(values[:index]) if value is not None), None
            )
            expected.append(
                (row[2], index, len(group), [*values, None][index + 1], last_known)
            )
    assert_same_rows(
        series.with_functions(**functions).select("id", *functions).collect(), expected
    )
    assert_same_rows(
        series.last_rows().collect(), [group[-1] for group in group_by_series(filtered)]
    )


@pytest.mark.parametrize("rows_per_block", BLOCK_SIZES)
def test_sorted_rows(spark, block_rows, rows_per_block):
    block_rows(rows_per_block)
    rows = random_rows(2)
    expected = [row for group in group_by_series(rows) for row in group]
    assert [
        tuple(row) for row in arrange(spark, rows, lookback=3).sorted_rows().collect()
    ] == expected


@pytest.mark.parametrize("rows_per_block", BLOCK_SIZES)
@pytest.mark.parametrize(
    "values", [(None, 0, 1, 2), (0, *range(1, 60))], ids=["short", "long"]
)
def test_find_runs(spark, block_rows, rows_per_block, values):
    block_rows(rows_per_block)
    rows = random_rows(3, values=values)
    runs = find_runs(arrange(spark, rows), col("value") > 0, "time", {"peak": "value"})

    expected = []
    for group in group_by_series(rows):
        segments = [
            list(segment) for _, segment in groupby(group, key=lambda row: bool(row[3]))
        ]
        end_times = [segment[0][1] for segment in segments[1:]] + [None]
        for segment, end_time in zip(segments, end_times, strict=True):
            if segment[0][3]:
                expected.append(
                    (
                        *segment[0][:3],
                        end_time,
                        len(segment),
                        max(row[3] for row in segment),
                    )
                )
    assert_same_rows(runs.rows().collect(), expected)


@pytest.mark.parametrize("rows_per_block", BLOCK_SIZES)
def test_cumulative_excess(spark, block_rows, rows_per_block):
    block_rows(rows_per_block)
    rows = random_rows(4, values=(-9, -2, -1, 0, 1, 2, 3, 5))
    actual = (
        arrange(spark, rows)
        .with_functions(cusum=CumulativeExcess("value"))
        .select("id", "cusum.*")
    )

    expected = []
    for group in group_by_series(rows):
        cusum = run_length = 0
        for *_, row_id, value in group:
            cusum = max(0, cusum + value)
            run_length = run_length + 1 if cusum else 0
            expected.append((row_id, cusum, run_length))
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize(
    ("span", "count", "rows_per_block"),
    [(50, 300, 9), (2, 3000, 100_000), (2, 3000, 700)],
)
def test_exponential_moving_average(spark, block_rows, span, count, rows_per_block):
    block_rows(rows_per_block)
    rows = random_rows(5, count, values=(-5, 0, 30, 200, 10**12))
    alpha = 2 / (span + 1)
    actual = arrange(spark, rows).with_functions(
        average=ExponentialMovingAverage("value", span), index=RowIndex()
    )

    expected = []
    for group in group_by_series(rows):
        average = group[0][3]
        for index, (*_, row_id, value) in enumerate(group):
            average = alpha * value + (1 - alpha) * average
            expected.append((row_id, index, average))
    assert_same_rows(actual.select("id", "index", "average").collect(), expected)


@pytest.mark.parametrize("crowded", [["key"], ["key", "time"], ["key", "time", "id"]])
def test_blocks_stay_balanced_under_data_skew(spark, block_rows, crowded):
    block_rows(10_000)
    row_id = col("id")
    df = spark.range(120_000).withColumns({"key": row_id % 50, "time": row_id % 977})
    df = df.withColumns(
        {name: when(row_id % 3 == 0, 7).otherwise(col(name)) for name in crowded}
    )
    series = Series.arrange(df, ["time", "id"], ["key"], lookback=49)
    block_sizes = [size for _, size in series.arranged.groupBy(BLOCK).count().collect()]
    assert max(block_sizes) < 12_500
    assert sum(block_sizes) < 130_000
    assert series.rows().count() == 120_000
