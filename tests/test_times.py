"""Tests for timestamp parsing, formatting and arithmetic. The malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support.awkward import NBSP
from turnout.functions import times

SECOND_PRECISION_TIME = datetime(2025, 8, 2, 16, 5, 9)
MINUTE_PRECISION_TIME = datetime(2025, 8, 2, 16, 5)
DST_GAP_TIME = datetime(2024, 3, 31, 2, 30, 7)

# (raw string, expected timestamp, expected format, whether a plain date cast fails)
CASES = [
    ("2025-08-02 16:05:09", SECOND_PRECISION_TIME, "date_space_time", False),
    (f"2025-08-02{NBSP}16:05:09", SECOND_PRECISION_TIME, "date_space_time", True),
    ("  2025-08-02 16:05:09 ", SECOND_PRECISION_TIME, "date_space_time", True),
    ("2025-08-02 16:05", MINUTE_PRECISION_TIME, "date_space_time", False),
    ("2025-08-02 16:05Z", MINUTE_PRECISION_TIME, "date_space_time", False),
    ("2025-08-02 16:05:09.9999999999", SECOND_PRECISION_TIME, "date_space_time", False),
    ("2025-08-02 16:05:09-05:00", SECOND_PRECISION_TIME, "date_space_time", False),
    ("2024-03-31 02:30:07", DST_GAP_TIME, "date_space_time", False),
    ("2024-02-29 00:00", datetime(2024, 2, 29), "date_space_time", False),
    ("2025-08-02T16:05:09Z", SECOND_PRECISION_TIME, "iso_z", False),
    ("2025-08-02T16:05Z", MINUTE_PRECISION_TIME, "iso_z", False),
    ("2025-08-02T16:05:09.5+02:00", SECOND_PRECISION_TIME, "iso_offset", False),
    ("2025-08-02T16:05+02:00", MINUTE_PRECISION_TIME, "iso_offset", False),
    ("2025-08-02T16:05", MINUTE_PRECISION_TIME, "iso_minutes", False),
    ("02/08/2025 16:05:09", SECOND_PRECISION_TIME, "day_first", True),
    (f"{NBSP}02/08/2025{NBSP}16:05{NBSP}", MINUTE_PRECISION_TIME, "day_first", True),
    ("02/08/2025", datetime(2025, 8, 2), "day_first", True),
    ("0000-00-00 00:00:00", None, "zero_date", True),
    (" 0000-00-00 00:00:00", None, "unparsed", True),
    (None, None, "unparsed", True),
    ("", None, "unparsed", True),
    ("2025-08-02", None, "unparsed", False),
    ("2025-08-02T16:05:09", None, "unparsed", False),
    ("2025-08-02T16:05:09-05:00", None, "unparsed", False),
    ("2025-08-02t16:05:09z", None, "unparsed", True),
    ("2025-08-02 24:00:00", None, "unparsed", False),
    ("2025-08-02 16:05:60", None, "unparsed", False),
    ("2025-08-02 16:05.5", None, "unparsed", False),
    ("2025-08-02  16:05:09", None, "unparsed", False),
    ("2025-08-02 16:05:09\n", None, "unparsed", False),
    ("\t2025-08-02 16:05:09", None, "unparsed", True),
    ("2025-02-29 10:00:00", None, "unparsed", True),
    ("0000-01-01 10:00:00", None, "unparsed", True),
    ("08/22/2025 16:05:09", None, "unparsed", True),
    ("02/08/2025 16:05:09Z", None, "unparsed", True),
    ("٢٠٢٥-08-02 16:05:09", None, "unparsed", True),
]


@pytest.fixture(scope="module")
def readings(spark):
    raw = F.col("raw")
    parsed = times.parse_time(raw)
    parsed_df = spark.createDataFrame(
        [case[:1] for case in CASES], "raw string"
    ).select(
        raw, parsed, times.detect_time_format(raw, parsed), times.fails_date_cast(raw)
    )
    return {row.raw: tuple(row) for row in parsed_df.collect()}


@pytest.mark.parametrize("case", CASES, ids=lambda case: repr(case[0]))
def test_parses_wall_clock_time_and_detects_format(readings, case):
    assert readings[case[0]] == case


def test_messy_formats_round_trip_unless_lossy(spark):
    timestamp = F.lit(str(DST_GAP_TIME)).cast("timestamp_ntz")
    formatted = times.format_messy_time(timestamp, F.col("id")).alias("text")
    formatted_df = spark.range(times.NUM_MESSY_FORMATS).select(formatted)
    parsed_times = [
        row[0] for row in formatted_df.select(times.parse_time(F.col("text"))).collect()
    ]
    without_seconds = DST_GAP_TIME.replace(second=0)
    assert parsed_times == [DST_GAP_TIME] * 5 + [without_seconds, None]


def test_arithmetic_uses_wall_clock_time(spark):
    before_dst, after_dst, before_epoch = (
        F.lit(text).cast("timestamp_ntz")
        for text in (
            "2024-03-31 01:59:00",
            "2024-03-31 03:01:00",
            "1969-12-31 23:59:59",
        )
    )
    result_df = spark.range(1).select(
        times.seconds_between(before_dst, after_dst),
        times.floor_time(times.add_seconds(before_dst, F.lit(1200)), 900),
        times.floor_time(before_epoch, 900),
    )
    assert result_df.first() == (
        3720,
        datetime(2024, 3, 31, 2, 15),
        datetime(1969, 12, 31, 23, 45),
    )
