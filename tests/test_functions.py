"""Tests for the label, order reference, email and numeric column functions, using synthetic data."""

import math
from fractions import Fraction

from pyspark.sql import functions as F

from turnout.functions import labels, measures, text


def apply_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(
        zip(inputs, (row[0] for row in df.select(function(F.col("value"))).collect()))
    )


def test_label_matching_ignores_only_surrounding_spaces_and_ascii_case(spark):
    expected = {
        " volwassene  ": "Adult",
        "Jeune": "Youth",
        "SENIOREN": "Senior",
        "uitnodiging": "Invitation",
        "Sénior": "Unmapped",
        "ſenior": "Unmapped",
        "Adult\t": "Unmapped",
        "": "Unmapped",
        None: "Unmapped",
    }
    assert apply_column_function(spark, labels.category_of, expected) == expected


def test_label_matching_accepts_custom_spellings(spark):
    def map_custom_category(label):
        return labels.category_of(label, {"Child": ["KIND", "ENFANT"]})

    expected = {"enfant": "Child", "Adult": "Unmapped"}
    assert apply_column_function(spark, map_custom_category, expected) == expected


def test_nearest_spelling_counts_code_points_and_breaks_ties_alphabetically(spark):
    expected = {
        "SÉNIOR": (1, "SENIOR", "Senior"),
        "JEUND": (1, "JEUGD", "Youth"),
        "VIP": None,
    }
    assert (
        apply_column_function(
            spark, lambda key: labels.nearest_spelling(key, 2), expected
        )
        == expected
    )


def test_fan_id_is_parsed_only_from_well_formed_order_references(spark):
    too_long = f"o_{'1' * 19}_1"
    malformed = [
        "O_7_1",
        "o_7",
        "o_7_1_",
        "o_7_1\n",
        " o_7_1",
        "o_-7_1",
        too_long,
        "",
        None,
    ]
    expected = {"o_007_1": 7, f"o_{'9' * 18}_0": 10**18 - 1} | dict.fromkeys(malformed)
    assert apply_column_function(spark, text.referenced_fan, expected) == expected


def test_email_normalization_preserves_dots_and_accents(spark):
    expected = {" A.É@Club.Example ": "a.É@club.example", "none": None, None: None}
    assert apply_column_function(spark, text.email_address, expected) == expected


def test_cents_rounds_half_away_from_zero(spark):
    expected = {
        0.125: 13,
        -0.125: -13,
        29.4: 2940,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    assert apply_column_function(spark, measures.cents, expected, "double") == expected


def test_percentage_rounds_exact_ratio_half_up(spark):
    pairs = [
        (part, whole)
        for whole in (3, 7, 16, 400, 20_000)
        for part in range(min(whole, 300))
    ]
    df = spark.createDataFrame([*pairs, (0, 0)], "part long, whole long")
    actual = df.select(measures.percentage(F.col("part"), F.col("whole"))).collect()
    expected = [
        math.floor(10_000 * Fraction(*pair) + Fraction(1, 2)) / 100 for pair in pairs
    ]
    assert [row[0] for row in actual] == [*expected, None]
