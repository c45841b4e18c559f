"""Test column expressions on edge cases."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import struct

from signalwatch.functions import rules, signals, states, times
from signalwatch.functions.rules import Rule


@pytest.fixture
def apply(spark):
    """Evaluate an expression on columns a, b and c, given as lists of the same data type."""

    def evaluate(expression, data_type, *columns):
        schema = ", ".join(f"{name} {data_type}" for name in "abc"[: len(columns)])
        df = spark.createDataFrame(list(zip(*columns, strict=True)), schema)
        return [value for (value,) in df.select(expression).collect()]

    return evaluate


def test_ieee_divide_returns_inf_or_nan_for_zero_denominator(apply):
    actual = apply(
        signals.ieee_divide("a", "b"),
        "long",
        [1, 2, -2, 0, None, 1],
        [4, 0, 0, 0, 0, None],
    )
    assert actual == pytest.approx(
        [0.25, math.inf, -math.inf, math.nan, None, None], nan_ok=True
    )


def test_divide_if_positive_returns_null_for_non_positive_denominator(apply):
    assert apply(
        signals.divide_if_positive("a", "b"), "long", [6, 6, 6], [4, 0, -1]
    ) == [1.5, None, None]


def test_flags_compare_exactly_and_propagate_nulls(apply):
    assert apply(
        signals.category_flag("a", "Left"), "string", ["Left", "left", "Left ", None]
    ) == [1, 0, 0, None]
    assert apply(signals.threshold_flag("a", 180), "long", [180, 181, None]) == [
        0,
        1,
        None,
    ]


def test_floor_bin_handles_negatives_and_values_beyond_double_precision(apply):
    waits = [-5, 0, 9, 10, None, 2**63 - 1]
    assert apply(signals.floor_bin("a", 10), "long", waits) == [
        -10,
        0,
        0,
        10,
        None,
        2**63 - 8,
    ]
    assert apply(signals.floor_bin("a", 10), "double", [-0.02, 119.99]) == [-10, 110]


def test_rounding_is_half_even_on_the_scaled_double(apply):
    assert apply(
        signals.round_half_even("a"), "double", [2.125, 2.375, 1.225, None]
    ) == [2.12, 2.38, 1.23, None]


def test_nan_is_non_null_but_not_finite(apply):
    values = [1.0, math.nan, -math.inf, None]
    assert apply(signals.all_not_null("a"), "double", values) == [
        True,
        True,
        True,
        False,
    ]
    assert apply(signals.finite_or_null("a"), "double", values) == [
        1.0,
        None,
        None,
        None,
    ]


def test_rules_use_strict_inequality_and_treat_nan_as_largest(apply):
    values = [2.9, 3.0, 3.1, math.nan, None]
    assert apply(Rule("r", "a", "above", 3).breached(), "double", values) == [
        False,
        False,
        True,
        True,
        None,
    ]
    assert apply(Rule("r", "a", "below", 3).breached(), "double", values) == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_rule_rejects_unknown_direction():
    with pytest.raises(ValueError, match="direction"):
        Rule("r", "a", "over", 3)


def test_null_signal_makes_count_null_without_masking_other_breaches(apply):
    rule_set = (Rule("first", "a", "above", 0), Rule("second", "b", "above", 0))
    columns = ([1, 0, None, None], [1, 0, 1, 0])
    assert apply(rules.any_breached(rule_set), "long", *columns) == [
        True,
        False,
        True,
        None,
    ]
    assert apply(
        rules.count_breaches(rule.breached() for rule in rule_set), "long", *columns
    ) == [2, 0, None, None]
    assert apply(rules.breach_reasons(rule_set), "long", *columns) == [
        ["first", "second"],
        [],
        ["second"],
        [],
    ]


def test_drift_is_relative_to_baseline_magnitude(apply):
    actual = apply(
        rules.drifted("a", "b", 0.25),
        "double",
        [8.0, 8.0, -8.0, 0.0, None],
        [10.0, 5.9, -9.0, 0.0, 1.0],
    )
    assert actual == [False, True, False, False, None]


def test_anomaly_count_maps_to_state_severity_and_colour(apply):
    counts = [None, 0, 1, 2, 3, 4]
    state = states.severity_state("a")
    assert apply(state, "long", counts) == [
        "STABLE",
        "STABLE",
        "WARNING",
        "WARNING",
        "CRITICAL",
        "CRITICAL",
    ]
    assert apply(states.capped_severity("a"), "long", counts) == [None, 0, 1, 2, 3, 3]
    assert apply(states.severity_colour("a"), "long", counts) == [
        "green",
        "green",
        "gold",
        "orange",
        "red",
        "red",
    ]
    assert apply(states.state_colour(state), "long", [0, 2, 3]) == [
        "green",
        "orange",
        "red",
    ]


def test_colour_band_thresholds_are_inclusive(apply):
    expected = ["green", "orange", "orange", "red"]
    assert (
        apply(
            states.ceiling_colour("a", 120.0), "double", [119.99, 120.0, 137.99, 138.0]
        )
        == expected
    )
    assert (
        apply(states.floor_colour("a", 2.8), "double", [2.81, 2.8, 2.53, 2.52])
        == expected
    )


def test_format_card_value_matches_python_rounding(apply):
    values = [hundredths / 100 for hundredths in range(-300, 3000)] + [
        81.25,
        1234567.75,
    ]
    assert apply(states.format_card_value("a", 1, "min"), "double", values) == [
        f"{value:.1f} min" for value in values
    ]


def test_parse_time_returns_null_for_malformed_or_invalid_timestamps(apply):
    invalid = [
        "2024-02-30 10:00:00",
        "2024-01-02 24:00:00",
        "2024-01-02 03:04:60",
        "2024-1-2 03:04:05",
    ]
    invalid += [
        " 2024-01-02 03:04:05",
        "2024-01-02 03:04:05\n",
        "2024-01-02 03:04:5Z",
        "2024-01-02",
        "",
        None,
    ]
    assert apply(times.parse_time("a"), "string", invalid) == [None] * len(invalid)
    assert apply(times.parse_time("a"), "string", ["2024-02-29 03:04:05"]) == [
        datetime(2024, 2, 29, 3, 4, 5)
    ]


def test_parse_time_with_custom_format(apply):
    texts = ["13.01.2024 10:30", "01.13.2024 10:30", "13x01x2024 10:30"]
    assert apply(times.parse_time("a", "dd.MM.yyyy HH:mm"), "string", texts) == [
        datetime(2024, 1, 13, 10, 30),
        None,
        None,
    ]
    with pytest.raises(ValueError, match="layout"):
        times.parse_time("a", "d/M/yy")


@pytest.mark.parametrize(
    "layout",
    [
        "yyyy-MM",
        *(f"yyyy-MM-dd{suffix}" for suffix in (" z", " h:mm", "[ HH]", "'T", " ss")),
    ],
)
def test_parse_time_rejects_unsupported_formats(spark, layout):
    with pytest.raises(times.TimeFormatError, match="date layout"):
        times.parse_time("a", layout)


def test_parse_time_with_formats_uses_first_match(apply):
    formats = [
        "M/d/yyyy H:mm",
        "M/d/yyyy h:mm a",
        "yyyy-MM-dd'T'HH:mm:ss.SSS",
        "MMM d, yyyy",
    ]
    expected_by_input = {
        "3/10/2024 2:30": (formats[0], datetime(2024, 3, 10, 2, 30)),
        "03/09/2024 12:05 am": (formats[1], datetime(2024, 3, 9, 0, 5)),
        "3/9/2024 12:05 PM": (formats[1], datetime(2024, 3, 9, 12, 5)),
        "2024-03-09t01:02:03.5": (formats[2], datetime(2024, 3, 9, 1, 2, 3, 500_000)),
        "Oct 10, 1582": (formats[3], datetime(1582, 10, 10)),
        **dict.fromkeys(
            ["2/29/1500 1:00", "2/30/2024 1:00", "3/9/2024 24:00", "3/9/2024 0:05 AM"]
        ),
        **dict.fromkeys(
            ["3/9/2024 1:00 ", "003/9/2024 1:00", "2024-03-09T01:02:03.1234"]
        ),
        **dict.fromkeys(["", None]),
    }
    actual = apply(
        times.parse_time_with_formats("a", formats), "string", list(expected_by_input)
    )
    assert actual == list(expected_by_input.values())


def test_time_functions_ignore_session_time_zone_dst_gap(apply):
    dst_gap_times = [datetime(2024, 3, 10, 2, 30, 0, 250_000)]
    midnight = times.time_literal(datetime(2024, 3, 10))
    expressions = struct(
        times.hour_start("a"),
        times.week_start("a"),
        times.date_text("a"),
        times.seconds_between(midnight, "a"),
        times.from_epoch_seconds(times.period_index("a", timedelta(hours=2)) * 7200),
    )
    (actual,) = apply(expressions, "timestamp_ntz", dst_gap_times)
    assert tuple(actual) == (
        datetime(2024, 3, 10, 2),
        date(2024, 3, 4),
        "2024-03-10",
        9000.25,
        datetime(2024, 3, 10, 2),
    )
