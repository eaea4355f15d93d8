"""Timestamps as epoch milliseconds, independent of the session time zone. Invalid input yields null."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_utc_timestamp,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rpad,
    struct,
    substring,
    timestamp_millis,
    to_csv,
    try_to_timestamp,
    unix_date,
    unix_millis,
    when,
)

from logsilt.functions.basics import div, regexp_full_match
from logsilt.model import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS

# The first and last millisecond of the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

DATE_REGEX = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_REGEX = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
_ZONE_REGEX = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"

_UNITS_PER_MS = {"ms": 1, "us": 1_000, "ns": 1_000_000}
_PATTERN_TOKEN = re.compile(r"'[^']*'|([A-Za-z])\1*|.", re.DOTALL)


def valid_epoch_ms_or_null(timestamp_ms: Column) -> Column:
    """Return ``timestamp_ms`` if it falls within the years 1 to 9999, otherwise null."""
    return when(timestamp_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), timestamp_ms)


def epoch_ms(epoch: Column, unit: str | None = None) -> Column:
    """Convert an integer epoch timestamp in ``unit`` (s, ms, us or ns) to milliseconds, truncating any remainder.

    If no unit is given, it is inferred from the magnitude: nanoseconds from 10^18, microseconds from
    10^15, milliseconds from 10^12, and seconds below that.
    """
    from_seconds = when(
        epoch.between(MIN_EPOCH_MS // SECOND_MS, MAX_EPOCH_MS // SECOND_MS),
        epoch * SECOND_MS,
    )
    if unit is None:
        return (
            from_seconds.when(epoch.between(10**12, MAX_EPOCH_MS), epoch)
            .when(epoch.between(10**15, MAX_EPOCH_MS * 1_000 + 999), div(epoch, 1_000))
            .when(epoch >= 10**18, div(epoch, 1_000_000))
        )
    if unit == "s":
        return from_seconds
    if unit not in _UNITS_PER_MS:
        raise ValueError(f"unknown epoch unit {unit!r}")
    return valid_epoch_ms_or_null(div(epoch, _UNITS_PER_MS[unit]))


def truncate_to_long(number: Column) -> Column:
    """Cast a number or numeric string to double, then truncate it to bigint; null on overflow."""
    # 2^63 is the only double that the cast clamps instead of rejecting.
    return nullif(number.try_cast("double").try_cast("bigint"), lit(2**63 - 1))


def parse_signed_long(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a bigint; null for other text or on overflow."""
    return when(regexp_full_match(text, r"[+-]?\d+"), text).try_cast("bigint")


def iso_ms(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[THH:mm:ss[.fraction]][Z|+HH:mm|-HH:mm]``, truncating to milliseconds. Defaults to UTC."""

    def extract_int(pattern: str, digits: int = 2) -> Column:
        return rpad(regexp_extract(text, pattern, 1), digits, "0").cast("bigint")

    epoch_days = unix_date(substring(text, 1, 10).try_cast("date")).cast("bigint")
    time_of_day_ms = (
        extract_int(r"T(\d\d)") * HOUR_MS
        + extract_int(r"T...(\d\d)") * MINUTE_MS
        + extract_int(r"T.{6}(\d\d)") * SECOND_MS
    )
    offset_ms = (
        extract_int(r"[+-](\d\d):..\z") * HOUR_MS
        + extract_int(r"[+-]..:(\d\d)\z") * MINUTE_MS
    )
    utc_adjustment_ms = offset_ms * when(text.contains("+"), -1).otherwise(1)
    is_well_formed = regexp_full_match(
        text, f"{DATE_REGEX}(?:T{TIME_REGEX})?(?:{_ZONE_REGEX})?"
    )
    return when(
        is_well_formed,
        epoch_days * DAY_MS
        + time_of_day_ms
        + extract_int(r"\.(\d+)", digits=3)
        + utc_adjustment_ms,
    )


def parse_time_prefix_ms(
    text: Column, pattern: str = TIMESTAMP_FORMAT, zone: str = "UTC"
) -> Column:
    """Parse the timestamp at the start of ``text`` using a date pattern, ignoring trailing text.

    ``zone`` applies unless the pattern includes a time zone. Invalid dates never roll over.
    """
    tokens = [match[0] for match in _PATTERN_TOKEN.finditer(pattern)]
    # Spark cannot parse weekday names, and the date makes them redundant, so they are matched but not captured.
    prefix_regex = "".join(
        "[A-Za-z]+" if token[0] == "E" else f"({_token_to_regex(token)})"
        for token in tokens
    )
    captured_tokens = [token for token in tokens if token[0] != "E"]
    prefix = regexp_replace(
        text,
        rf"(?s)\A{prefix_regex}.*",
        "".join(f"${i + 1}" for i in range(len(captured_tokens))),
    )
    spark_pattern = "".join(_to_spark_token(token) for token in captured_tokens)
    if not any(token[0] in "XZz" for token in captured_tokens):
        prefix = concat(prefix, lit(f" {zone}"))
        spark_pattern = f"{spark_pattern} VV"
    parsed = try_to_timestamp(
        when(text.rlike(rf"\A{prefix_regex}"), prefix), lit(spark_pattern)
    )
    return unix_millis(parsed)


def format_ms(timestamp_ms: Column, pattern: str, zone: str = "UTC") -> Column:
    """Format a timestamp with a date pattern in the given time zone."""
    # Unlike date_format, the CSV formatter takes its time zone as an option rather than from the session.
    options = {
        "timestampFormat": pattern,
        "timeZone": zone,
        "sep": "\x01",
        "quote": "\x02",
    }
    return when(
        timestamp_ms.isNotNull(),
        to_csv(struct(timestamp_millis(timestamp_ms).alias("at")), options),
    )


def zone_offset_ms(timestamp_ms: Column, zone: str) -> Column:
    """Return the UTC offset of ``zone`` at the given timestamp, in milliseconds."""
    return (
        unix_millis(from_utc_timestamp(timestamp_millis(timestamp_ms), zone))
        - timestamp_ms
    )


def floor_to(timestamp_ms: Column, period_ms: Column | int) -> Column:
    """Round a timestamp down to the start of its period, including timestamps before 1970."""
    return timestamp_ms - pmod(timestamp_ms, lit(period_ms))


def _token_to_regex(token: str) -> str:
    letter, width = token[0], len(token)
    if letter == "'":
        return re.escape(token[1:-1] or "'")
    if not (letter.isascii() and letter.isalpha()):
        return re.escape(token)
    if letter in "Gaz" or (letter in "ML" and width > 2):
        return "[A-Za-z]+"
    if letter in "XZ":
        return r"Z|[+-]\d\d(?::?\d\d)?"
    if letter == "y" and width != 2:
        return rf"(?!0{{{max(width, 4)}}})\d{{{max(width, 4)}}}"
    if letter == "S":
        return rf"\d{{1,{width}}}"
    return rf"\d{{{width},{max(width, 3 if letter == 'D' else 2)}}}"


def _to_spark_token(token: str) -> str:
    """Truncate a legacy Java date pattern token to the maximum length Spark accepts."""
    return token[: {"a": 1, "G": 4, "M": 4, "L": 4}.get(token[0], len(token))]
