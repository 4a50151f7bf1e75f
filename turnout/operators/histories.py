"""Attendance histories over the season.

A holder's history is a string with one character per fixture, in order: ``1`` if they attended
and ``0`` otherwise. Its length is the number of fixtures, regardless of how many tickets the holder
has, so windows and streaks can be computed with plain string functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.frames import union_all
from turnout.functions.measures import percentage
from turnout.operators.catalogue import LAPSE_WINDOW
from turnout.operators.segments import segment_size_aggregates, with_missed_percentage

_SEGMENT_SIZE_COLUMNS = [
    "naive_segment_size",
    "resolved_segment_size",
    "missed_by_naive",
]


def build_holder_histories(
    holders: DataFrame, fixtures: DataFrame, **visits_by_name: DataFrame
) -> DataFrame:
    """Return one row per holder, with a history for each named ``fan_id, product_id`` DataFrame."""
    combined = union_all(
        [holders.select("fan_id", F.lit(True).alias("is_holder"))]
        + [
            visits.join(fixtures, "product_id").select(
                "fan_id", F.col("fixture_number").alias(name)
            )
            for name, visits in visits_by_name.items()
        ]
    )
    all_absent = F.array_repeat(F.lit("0"), fixtures.count())

    def encode_history(name: str) -> Column:
        flags = F.transform(
            all_absent,
            lambda flag, index: F.when(
                F.array_contains(name, index + 1), "1"
            ).otherwise(flag),
        )
        return F.array_join(flags, "").alias(name)

    return (
        combined.groupBy("fan_id")
        .agg(
            F.bool_or("is_holder").alias("is_holder"),
            *[F.collect_set(name).alias(name) for name in visits_by_name],
        )
        .filter("is_holder")
        .select("fan_id", *map(encode_history, visits_by_name))
    )


def count_visits(history: Column) -> Column:
    """Count the visits in a history."""
    return F.length(F.replace(history, F.lit("0"))).cast("long")


def current_absence_streak(history: Column) -> Column:
    """Count the fixtures since the last visit, or all fixtures if there are no visits."""
    return F.length(F.substring_index(history, "1", -1)).cast("long")


def explode_fixture_numbers(history: Column) -> Column:
    """Explode a history into one row per fixture number it covers."""
    return F.explode(F.when(history != "", F.sequence(F.lit(1), F.length(history))))


def compute_absence_streaks(histories: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Compute visit count, last visit, and longest and current absence per ``resolved`` history."""
    history = F.col("resolved")
    streaks = histories.select(
        "fan_id",
        count_visits(history).alias("fixtures_attended"),
        (F.length(history) - current_absence_streak(history)).alias("fixture_number"),
        F.length(F.array_max(F.split(history, "1")))
        .cast("long")
        .alias("longest_absence"),
        current_absence_streak(history).alias("current_absence"),
    )
    return streaks.join(fixtures, "fixture_number", "left").select(
        "fan_id",
        "fixtures_attended",
        F.col("product_id").alias("last_product_id"),
        "longest_absence",
        "current_absence",
    )


def compute_rolling_segments(
    histories: DataFrame, fixtures: DataFrame, window_size: int = LAPSE_WINDOW
) -> DataFrame:
    """Compute the ``naive`` and ``resolved`` lapsed segment sizes after each fixture.

    ``newly_lapsed`` and ``reactivated`` are null for the first full window, which has no previous
    window to compare with.
    """
    fixture_number = F.col("fixture_number")

    def is_lapsed_at(history_col: str, window_end: Column) -> Column:
        return ~F.substring(
            history_col, window_end - window_size + 1, window_size
        ).contains("1")

    is_lapsed = is_lapsed_at("resolved", fixture_number)
    was_lapsed = is_lapsed_at("resolved", fixture_number - 1)
    transitions = {
        "newly_lapsed": is_lapsed & ~was_lapsed,
        "reactivated": was_lapsed & ~is_lapsed,
    }
    segment_sizes = (
        histories.withColumn(
            "fixture_number", explode_fixture_numbers(F.col("resolved"))
        )
        .groupBy("fixture_number")
        .agg(
            *segment_size_aggregates(is_lapsed_at("naive", fixture_number), is_lapsed),
            *[
                F.count_if(condition).alias(name)
                for name, condition in transitions.items()
            ],
        )
    )
    return (
        fixtures.filter(fixture_number >= window_size)
        .join(segment_sizes, "fixture_number", "left")
        .fillna(0)
        .select(
            "product_id",
            "fixture_number",
            *_SEGMENT_SIZE_COLUMNS,
            *[
                F.when(fixture_number > window_size, F.col(name)).alias(name)
                for name in transitions
            ],
        )
    )


def compute_segments_by_window_size(
    histories: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Compute segment sizes and naive false positives and negatives for every window size.

    Window sizes range from one fixture to the whole season.
    """
    absences = histories.select(
        current_absence_streak(F.col("naive")).alias("naive_absence"),
        current_absence_streak(F.col("resolved")).alias("resolved_absence"),
        "resolved",
    ).withColumn("window_size", explode_fixture_numbers(F.col("resolved")))
    is_lapsed_naive = F.col("naive_absence") >= F.col("window_size")
    is_lapsed = F.col("resolved_absence") >= F.col("window_size")
    segment_sizes = absences.groupBy("window_size").agg(
        *segment_size_aggregates(is_lapsed_naive, is_lapsed),
        F.count_if(is_lapsed_naive & ~is_lapsed).alias("wrongly_targeted"),
    )
    window_sizes = fixtures.select(F.col("fixture_number").alias("window_size"))
    return with_missed_percentage(
        window_sizes.join(segment_sizes, "window_size", "left").fillna(0)
    )


def compute_cohort_retention(visits: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Group fans into cohorts by first visit and compute retention at that and each later fixture."""
    fixture_number = F.col("fixture_number")
    cohort = F.col("cohort")
    # Both collections below hold at most one entry per fixture.
    cohorts = (
        visits.join(fixtures, "product_id")
        .groupBy("fan_id")
        .agg(F.collect_set(fixture_number).alias("attended"))
        .select(F.array_min("attended").alias("cohort"), "attended")
        .withColumn("fixture_number", F.explode("attended"))
        .groupBy(cohort, fixture_number)
        .count()
        .groupBy(cohort)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(fixture_number, "count"))).alias(
                "fans_at"
            )
        )
    )
    cohort_fixtures = fixtures.select(
        fixture_number.alias("cohort"), F.col("product_id").alias("cohort_product_id")
    )
    cohort_size = F.col("fans_at")[cohort]
    attending_fans = F.coalesce(F.try_element_at("fans_at", fixture_number), F.lit(0))
    return (
        cohorts.withColumn(
            "fixture_number", F.explode(F.sequence(cohort, F.lit(fixtures.count())))
        )
        .join(cohort_fixtures, "cohort")
        .join(fixtures, "fixture_number")
        .select(
            "cohort_product_id",
            "product_id",
            (fixture_number - cohort).alias("fixtures_since"),
            cohort_size.alias("cohort_size"),
            attending_fans.alias("attending_fans"),
            percentage(attending_fans, cohort_size).alias("pct_retained"),
        )
    )
