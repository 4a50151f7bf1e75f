"""Predict ticket categories from manually labelled ticket lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.labels import category_of, normalize_label, nearest_spelling
from turnout.operators.sales import MAX_SUGGESTION_EDITS
from turnout.scaling.joins import join_group_results, balanced_join
from turnout.sources.scratch import materialize

# Pseudo-count added to each feature value, distributed according to the category prior.
_SMOOTHING = 2.0

_PROFILE_COLUMNS = ["category_label", "product_id", "price", "category_canonical"]


def predict_categories(lines: DataFrame) -> DataFrame:
    """Return the rule-based and predicted category for each ticket line.

    The prediction is null only if there are no labelled lines to learn from. The model is naive
    Bayes over four features: the category label, its nearest known spelling, the price, and the
    product and price combined. Since the model is just a table of counts, leave-one-out prediction
    for a labelled line is a subtraction. Lines with the same profile are scored once.
    """
    profiles = materialize(
        lines.groupBy(*_PROFILE_COLUMNS).agg(F.count("*").alias("lines"))
    )
    label = normalize_label(F.col("category_label"))
    fuzzy_category = nearest_spelling(label, MAX_SUGGESTION_EDITS)["category"]
    # The first feature is constant across all lines and represents the category prior.
    feature_inputs = [[], [label], [fuzzy_category], ["price"], ["product_id", "price"]]
    hashes = [
        F.xxhash64(F.lit(index), *columns)
        for index, columns in enumerate(feature_inputs)
    ]
    features = profiles.select(
        "*", F.posexplode(F.array(*hashes)).alias("kind", "clue")
    )

    is_checked = F.isnotnull("category_canonical")
    category = F.col("category_canonical").alias("category")
    feature_counts = (
        features.filter(is_checked)
        .groupBy("clue", category)
        .agg(F.sum("lines").alias("seen"))
    )
    category_counts = (
        profiles.filter(is_checked)
        .groupBy(category)
        .agg(F.sum("lines").alias("overall"))
    )
    checked_count = category_counts.agg(F.sum("overall")).scalar()

    self_count = F.col("category").eqNullSafe(F.col("category_canonical")).cast("int")
    prior = F.try_divide(
        F.col("overall") - self_count, checked_count - is_checked.cast("int")
    )
    log_lift = F.log1p(F.try_divide(F.col("seen") - self_count, prior * _SMOOTHING))
    # A category seen only on the held-out line gets a null score and is never predicted.
    sort_key = F.when(
        F.isnotnull("score"), F.struct((-F.col("score")).alias("rank"), "category")
    )
    predictions = (
        balanced_join(
            features, feature_counts.join(category_counts, "category"), ["clue"]
        )
        .withColumn(
            "weight", F.when(F.col("kind") == 0, F.log(prior)).otherwise(log_lift)
        )
        .groupBy(*_PROFILE_COLUMNS, "category")
        .agg(F.sum(F.col("weight").cast("decimal(18,9)")).alias("score"))
        .groupBy(*_PROFILE_COLUMNS)
        .agg(F.min(sort_key)["category"].alias("predicted_category"))
        .withColumn("rule_category", category_of(F.col("category_label")))
    )
    return join_group_results(
        lines.select("ticket_line_id", *_PROFILE_COLUMNS), predictions, _PROFILE_COLUMNS
    ).select(
        "ticket_line_id",
        "rule_category",
        is_checked.alias("is_checked"),
        "predicted_category",
    )
