"""Deduplicate passages across a corpus using sliding windows of consecutive lines.

Only the first occurrence of each window is computed. This is a ``min`` aggregation, which Spark
partially evaluates before the shuffle, so even a passage found in a third of all documents causes
no skew. Every window that is not a first occurrence is a duplicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.frames import with_expensive_columns
from turnout.llm.texts import (
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    let,
    null_to_empty,
    sliding_windows,
)

WINDOW_LINES = 3


def dedup_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Return ``doc_id, text, n_lines, n_removed_lines, removed_spans`` for each row of ``docs``.

    Lines are split on ``\\n`` and compared exactly. A window is ``window_size`` consecutive lines,
    ignoring blank ones. Its first occurrence, ordered by ``doc_id`` and then position, is kept.
    Lines covered by later occurrences are removed, including blank lines within them.
    ``removed_spans`` lists the merged ranges of removed lines as inclusive, zero-based ``first``
    and ``last`` line numbers.

    Null text stays null and has zero lines. Text shorter than a window is unchanged, and fully
    duplicated text becomes empty. A null ``doc_id`` sorts first. Rows with the same ID and text are
    treated as one document and get the same result; different texts with the same ID are ordered by
    hash. Other columns are ignored.
    """
    return _with_deduplicated_text(docs.select("doc_id", "text"), window_size).select(
        "row.doc_id",
        "text",
        F.when(F.isnull("text"), 0)
        .otherwise(F.size("lines"))
        .cast("long")
        .alias("n_lines"),
        F.size("covered").cast("long").alias("n_removed_lines"),
        _positions_to_spans(F.col("covered")).alias("removed_spans"),
    )


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Deduplicate text as in ``dedup_lines`` and drop documents that this leaves with no words.

    ``n_chars`` is recomputed for modified documents. All other columns pass through unchanged.
    """
    row = F.col("row")
    is_changed = F.size("covered") > 0
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(row["n_chars"]),
    }
    return (
        _with_deduplicated_text(docs, window_size)
        .filter(~is_changed | F.col("text").rlike(WORD_PATTERN))
        .select(
            *[updated_columns.get(name, row[name]).alias(name) for name in docs.columns]
        )
    )


def _with_deduplicated_text(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each input ``row`` with its ``lines``, removed positions (``covered``) and new ``text``."""
    keyed = to_keyed_rows(docs, document_key("text"))
    joined = keyed.join(_find_first_occurrences(docs, window_size), "key", "left")

    lines = F.col("lines")
    duplicate_positions = F.col("covered")
    first_occurrences = F.coalesce("firsts", F.array().cast("array<int>"))
    retained_positions = F.array_except(_array_indices(lines), duplicate_positions)
    deduped_text = F.array_join(
        F.transform(retained_positions, lambda position: lines[position]), "\n"
    )
    rows = with_expensive_columns(
        joined, lines=F.split(null_to_empty("row.text"), "\n")
    )
    rows = with_expensive_columns(
        rows, covered=_duplicate_line_positions(lines, first_occurrences, window_size)
    )
    text = F.when(F.size(duplicate_positions) > 0, deduped_text).otherwise(
        F.col("row.text")
    )
    return with_expensive_columns(rows, text=text)


def _find_first_occurrences(docs: DataFrame, window_size: int) -> DataFrame:
    """Return ``key, firsts`` with the indices of each document's first-occurrence windows."""
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    windows = sliding_windows(
        F.transform(non_blank_lines, lambda line: F.xxhash64(line)), window_size
    )
    # Group by two hashes, since a single 64-bit hash would have collisions in a large corpus.
    return (
        docs.select(document_key("text").alias("key"), "text")
        .select("key", F.posexplode(windows).alias("number", "window"))
        .groupBy(F.xxhash64("window"), F.xxhash64(F.lit(1), "window"))
        .agg(F.min(F.struct("key", "number")).alias("first"))
        .groupBy(F.col("first.key").alias("key"))
        .agg(F.collect_list("first.number").alias("firsts"))
    )


def _duplicate_line_positions(
    lines: Column, first_occurrences: Column, window_size: int
) -> Column:
    """Return the sorted positions of lines covered by any window not in ``first_occurrences``."""

    def covered_positions(windows: Column) -> Column:
        def line_range(window_index: Column) -> Column:
            return F.sequence(
                windows[window_index]["0"], windows[window_index][str(window_size - 1)]
            )

        duplicate_indices = F.array_except(_array_indices(windows), first_occurrences)
        return F.array_distinct(F.flatten(F.transform(duplicate_indices, line_range)))

    non_blank_positions = F.filter(
        _array_indices(lines), lambda position: lines[position].rlike(WORD_PATTERN)
    )
    return let(sliding_windows(non_blank_positions, window_size), covered_positions)


def _positions_to_spans(positions: Column) -> Column:
    def span_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step)
        )

    return F.zip_with(
        span_boundaries(-1),
        span_boundaries(1),
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )


def _array_indices(items: Column) -> Column:
    return F.transform(items, lambda _, position: position)
