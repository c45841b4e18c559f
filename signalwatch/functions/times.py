"""Expressions for timestamps without a time zone (``timestamp_ntz``).

Many of Spark's datetime functions convert through the session time zone, which shifts timestamps
around daylight saving transitions. These helpers avoid that conversion, so their results do not
depend on the session time zone.
"""

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_sub,
    floor,
    from_csv,
    lit,
    struct,
    substring,
    weekday,
    when,
)

from signalwatch.functions import ColumnOrName, as_column

STANDARD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_EPOCH = datetime(1970, 1, 1)
_FIXED_WIDTH_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")

# Regex for each supported datetime format token.
_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys(["M", "d", "H", "h", "m", "s"], "[0-9]{1,2}"),
    **dict.fromkeys(["MM", "dd", "HH", "hh", "mm", "ss"], "[0-9]{2}"),
    **{"S" * digits: f"[0-9]{{1,{digits}}}" for digits in range(1, 7)},
    "MMM": "[A-Za-z]{3}",
    "MMMM": "[A-Za-z]{3,9}",
    "a": "[AP]M",
}

# Valid combinations of pattern letters, each as a sorted string.
_VALID_FIELD_SETS = {"Mdy"} | {
    "".join(sorted(f"yMd{hour}{sub_hour}"))
    for hour in ("H", "ha")
    for sub_hour in ("", "m", "ms", "msS")
}


class TimeFormatError(ValueError):
    """Raised when a datetime format is invalid or unsupported."""


def time_literal(value: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def parse_time(
    text: ColumnOrName,
    time_format: str = STANDARD_TIME_FORMAT,
    ignore_case: bool = False,
) -> Column:
    """Parse a timestamp, returning null unless it is valid and matches the format exactly.

    ``time_format`` is a Spark datetime pattern. It must include ``yyyy``, a month and a day;
    omitted time fields default to zero. Raises ``TimeFormatError`` for pattern letters that are
    not in ``_TOKEN_PATTERNS``.
    """
    text = as_column(text)
    tokens = _tokenize_format(time_format)
    regex = "".join(
        _TOKEN_PATTERNS.get(token) or re.escape(token.strip("'")) for token in tokens
    )
    is_match = text.rlike(rf"{'(?i)' * ignore_case}\A{regex}\z")
    if all(
        token in _FIXED_WIDTH_FIELDS for token in tokens if token in _TOKEN_PATTERNS
    ):
        normalised = (
            text
            if time_format == STANDARD_TIME_FORMAT
            else _to_standard_format(text, tokens)
        )
        return when(is_match, normalised.try_cast("timestamp_ntz"))
    # Use from_csv: only the timestamp_ntz parsers in Spark's readers return null on invalid input.
    options = {"timestampNTZFormat": time_format, "sep": "\x1f", "quote": ""}
    return when(is_match, from_csv(text, "time timestamp_ntz", options)["time"])


def parse_time_with_formats(text: ColumnOrName, time_formats: Sequence[str]) -> Column:
    """Parse with the first matching format, ignoring case, into a ``(layout, time)`` struct."""
    if isinstance(time_formats, str) or not time_formats:
        raise TimeFormatError("give a list of one or more date layouts")

    def try_parse(time_format: str) -> Column:
        parsed = parse_time(text, time_format, ignore_case=True)
        return when(
            parsed.isNotNull(),
            struct(lit(time_format).alias("layout"), parsed.alias("time")),
        )

    return coalesce(*map(try_parse, time_formats))


def _tokenize_format(time_format: str) -> list[str]:
    tokens = [
        match[0]
        for match in re.finditer(r"'[^']+'|([A-Za-z])\1*|.", time_format, re.DOTALL)
    ]
    fields = [token for token in tokens if re.fullmatch(r"[A-Za-z]+|['\[\]{}#]", token)]
    if unsupported := [field for field in fields if field not in _TOKEN_PATTERNS]:
        raise TimeFormatError(
            f"date layout {time_format!r} has {unsupported[0]}; supported are {', '.join(_TOKEN_PATTERNS)}"
        )
    if "".join(sorted(field[0] for field in fields)) not in _VALID_FIELD_SETS:
        raise TimeFormatError(
            f"date layout {time_format!r} needs one year, month and day, and may add hours (H, or h "
            "with a), then minutes, seconds and their fraction"
        )
    return tokens


def _to_standard_format(text: Column, tokens: list[str]) -> Column:
    """Reorder fixed-width fields into the standard format, which is much faster than parsing."""
    parts = dict.fromkeys(_FIXED_WIDTH_FIELDS, lit("00"))
    start = 1
    for token in tokens:
        if token in parts:
            parts[token] = substring(text, start, len(token))
        start += len(token.strip("'"))
    fields = list(parts.values())
    return concat_ws(" ", concat_ws("-", *fields[:3]), concat_ws(":", *fields[3:]))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)").cast("double")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("long")


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def date_text(timestamp: ColumnOrName) -> Column:
    """Format the timestamp's date as ``yyyy-MM-dd``."""
    return date_of(timestamp).cast("string")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    day = date_of(timestamp)
    return date_sub(day, weekday(day))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return epoch seconds without time zone conversion, rounded down even before 1970."""
    epoch_offset = (_EPOCH - datetime.min) // timedelta(seconds=1)
    return whole_seconds_between(time_literal(datetime.min), timestamp) - epoch_offset


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return time_literal(_EPOCH) + as_column(seconds).cast("interval second")


def period_index(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor(epoch_seconds(timestamp) / duration.total_seconds())


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(timestamp).cast("timestamp_ntz") + F.hour(timestamp).cast(
        "interval hour"
    )
