"""Parse and format the free-text timestamps produced by the club's systems.

All timestamps are local wall-clock times (``timestamp_ntz``). Time zone suffixes in the input
carry no meaning, so they are discarded and never applied. Spark's ``date_format`` and
``timestampdiff`` convert through the session time zone and shift timestamps that fall in a
daylight-saving gap, so this module uses casts and interval arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
ZERO_DATE = "0000-00-00"

_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_ISO_DATE = f"{_YEAR}-{_MONTH}-{_DAY}"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS = r"(?::[0-5][0-9](?:\.[0-9]+)?)?"
_OFFSET = "[0-9]{2}:[0-9]{2}"

# Supported time-of-day formats. After a T separator, seconds require a Z or a positive offset.
_TIME_AFTER_SPACE = f" {_HOUR_MINUTE}{_SECONDS}(?:Z|[+-]{_OFFSET})?"
_TIME_AFTER_T = rf"T{_HOUR_MINUTE}(?:{_SECONDS}(?:Z|\+{_OFFSET}))?"
_DAY_FIRST = f"{_DAY}/{_MONTH}/{_YEAR}(?: {_HOUR_MINUTE}{_SECONDS})?"
_PARSEABLE_TIME_PATTERN = (
    rf"\A(?:{_ISO_DATE}(?:{_TIME_AFTER_SPACE}|{_TIME_AFTER_T})|{_DAY_FIRST})\z"
)

NUM_MESSY_FORMATS = 7


def is_zero_date(raw: Column) -> Column:
    """Check whether the raw string starts with the all-zero date used as a null sentinel."""
    return raw.startswith(ZERO_DATE)


def clean_time_string(raw: Column) -> Column:
    """Normalize no-break spaces and trim the string; return null if blank or a zero date."""
    return F.when(~is_zero_date(raw), F.nullif(_trim_spaces(raw), F.lit("")))


def parse_time(raw: Column) -> Column:
    """Parse a string as a wall-clock timestamp truncated to seconds; return null if unparseable.

    Accepts an ISO date followed by a space or T and a time, or a day-first date with an optional
    time. Every format has the date in characters 1-10 and the time from character 12 on, so a
    single regex validates the string and the fields are then extracted by position.
    """
    trimmed = _trim_spaces(raw)
    # Valid input is ASCII, and slicing bytes avoids scanning for character boundaries.
    substr = trimmed.cast("binary").substr
    reordered = F.concat(
        substr(7, 4),
        F.lit(b"-"),
        substr(4, 2),
        F.lit(b"-"),
        substr(1, 2),
        substr(11, 9),
    )
    iso = F.when(substr(3, 1) == b"/", reordered).otherwise(substr(1, 19))
    truncated = F.substring(iso, 1, F.when(substr(17, 1) == b":", 19).otherwise(16))
    # Unlike an enclosing CASE, this lets Spark evaluate the trimmed string only once.
    null_if_invalid = F.when(trimmed.rlike(_PARSEABLE_TIME_PATTERN), "")
    return F.concat(null_if_invalid, truncated.cast("string")).try_cast("timestamp_ntz")


def detect_time_format(raw: Column, parsed: Column) -> Column:
    """Return the name of the source format of ``parsed``, or ``zero_date`` or ``unparsed``."""
    return (
        F.when(is_zero_date(raw), "zero_date")
        .when(parsed.isNull(), "unparsed")
        .when(raw.contains("/"), "day_first")
        .when(~raw.contains("T"), "date_space_time")
        .when(raw.contains("Z"), "iso_z")
        .when(raw.contains("+"), "iso_offset")
        .otherwise("iso_minutes")
    )


def fails_date_cast(raw: Column) -> Column:
    """Check whether the string lacks a valid ISO date prefix, so a SQL date cast would lose it."""
    date_prefix = F.when(raw.rlike(rf"\A{_ISO_DATE}(?:[ T]|\z)"), raw.substr(1, 10))
    return date_prefix.try_cast("date").isNull()


def format_messy_time(timestamp: Column, format_index: Column) -> Column:
    """Format a timestamp in one of ``NUM_MESSY_FORMATS`` formats (0-indexed), preserving nulls."""
    iso = timestamp.cast("string")
    date_part = iso.substr(1, 10)
    time_part = iso.substr(12, 8)
    day_first = F.concat_ws("/", iso.substr(9, 2), iso.substr(6, 2), iso.substr(1, 4))
    # Timestamp formats emitted by the source systems. The last two are lossy.
    formats = [
        F.concat(date_part, F.lit(" "), time_part),
        F.concat(date_part, F.lit(NO_BREAK_SPACE), time_part),
        F.concat(date_part, F.lit("T"), time_part, F.lit("Z")),
        F.concat(date_part, F.lit("T"), time_part, F.lit("+02:00")),
        F.concat(day_first, F.lit(" "), time_part),
        iso.substr(1, 16),
        F.when(timestamp.isNotNull(), f"{ZERO_DATE} 00:00:00"),
    ]
    return F.coalesce(
        *[F.when(format_index == i, formatted) for i, formatted in enumerate(formats)]
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add a number of seconds to a wall-clock timestamp."""
    return timestamp + seconds.cast("interval second")


def floor_time(timestamp: Column, interval_seconds: int) -> Column:
    """Round a timestamp down to the start of its interval, with intervals aligned to midnight."""
    epoch_seconds = seconds_between(
        F.lit("1970-01-01").cast("timestamp_ntz"), timestamp
    )
    return add_seconds(timestamp, -F.pmod(epoch_seconds, F.lit(interval_seconds)))


def _trim_spaces(raw: Column) -> Column:
    return F.trim(F.replace(raw, F.lit(NO_BREAK_SPACE), F.lit(" ")))
