"""Column expressions for text and for arrays of words or lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<id: long, content: long>"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element in an array function that references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def sliding_windows(items: Column, window_size: int) -> Column:
    """Return all windows of ``window_size`` consecutive items as structs with fields "0", "1", etc."""

    def build_windows(array: Column) -> Column:
        n_windows = F.greatest(F.size(array) - (window_size - 1), F.lit(0))
        return F.arrays_zip(
            *[F.slice(array, offset + 1, n_windows) for offset in range(window_size)]
        )

    return let(items, build_windows)


def document_key(*content_cols: str) -> Column:
    """Build a composite key that identifies a document even if ``doc_id`` is null or duplicated.

    Keys sort by ``doc_id``, nulls first, and then by a hash of ``content_cols``.
    """
    # Matching the exact type of a materialized key lets later steps reuse a join's partitioning.
    return F.struct("doc_id", F.xxhash64(*content_cols)).cast(KEY_TYPE)


def semi_join_on_key(
    docs: DataFrame, key: Column, keys_df: DataFrame, once: bool = False
) -> DataFrame:
    """Return the full rows whose ``key`` is in ``keys_df.key``, deduplicated by key if ``once``."""
    matched_df = to_keyed_rows(docs, key).join(
        keys_df.select("key"), "key", "left_semi"
    )
    return (matched_df.dropDuplicates(["key"]) if once else matched_df).select("row.*")


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Return ``key, row``, wrapping each row in a struct to avoid column name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))
