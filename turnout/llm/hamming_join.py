"""Distributed Hamming-distance self-join of 64-bit fingerprints using a binary trie.

Spark traverses the top of the trie. A *cell* is a pair of nodes plus the fingerprints under them,
and a cell too large for one task is split into the descendant pairs within the error budget.
Tasks traverse the rest of each cell and return a spanning forest of its edges, not all pairs.
"""

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.frames import union_all
from turnout.llm.hamming_trie import KEY_BITS, ErrorBudget, connect_near_keys
from turnout.llm.workers import Batches, map_batches, split_batch
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import materialize

MAX_CELL_KEYS = 200_000

# A cell is keyed by its trie's rotation, the smaller of its two prefixes, and their XOR.
_CELL_COLUMNS = ["rotation", "node", "differing"]
_LEVELS_PER_DESCENT = 4


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, max_cell_keys: int = MAX_CELL_KEYS
) -> DataFrame:
    """Return ``node, neighbour`` edges that connect fingerprints within ``max_distance``.

    The edges form the same connected components as the full set of matching pairs.
    ``fingerprints_df`` must have distinct, non-null values in its ``fingerprint`` column.
    ``max_cell_keys`` limits the keys a task holds at once and does not affect the components.
    """
    budget = ErrorBudget(max_distance)
    keys_df = fingerprints_df.withColumn(
        "rotation", F.explode(F.lit(budget.rotations))
    ).select(
        "rotation",
        _rotate_left(F.col("fingerprint"), F.col("rotation")).alias("key"),
        F.lit(0).cast("long").alias("differing"),
    )

    def compute_edges(batches: Batches) -> Batches:
        for batch in batches:
            for cells in split_batch(
                batch, batch["keys"].value_lengths().to_numpy(), MAX_CELL_KEYS
            ):
                yield _compute_spanning_edges(cells, budget)

    cells_df = _build_bounded_cells(keys_df, budget, max(max_cell_keys, 2))
    edges_df = map_batches(
        cells_df, compute_edges, "rotation int, node long, neighbour long"
    )
    inverse_rotation = KEY_BITS - F.col("rotation")
    return edges_df.select(
        *[
            _rotate_left(F.col(name), inverse_rotation).alias(name)
            for name in ("node", "neighbour")
        ]
    )


def _build_bounded_cells(
    keys_df: DataFrame, budget: ErrorBudget, max_keys: int
) -> DataFrame:
    """Return all cells that may contain an edge, each with at most ``max_keys`` sorted ``keys``."""
    depth, cell_dfs = budget.depths[0], []
    while True:
        prefix = F.col("key").bitwiseAND(-1 << (KEY_BITS - depth))
        assigned_df = keys_df.withColumn(
            "node", F.least(prefix, prefix.bitwiseXOR(F.col("differing")))
        )
        can_link = F.when(F.col("differing") == 0, F.count("*") > 1).otherwise(
            F.min(prefix) != F.max(prefix)
        )
        sizes_df = assigned_df.groupBy(_CELL_COLUMNS).agg(
            F.count("*").alias("size"), can_link.alias("can_link")
        )
        oversized_df = materialize(sizes_df.filter(F.col("size") > max_keys))
        if oversized_df.isEmpty():
            return union_all([*cell_dfs, _collect_cell_keys(assigned_df, can_link)])
        flagged_df = materialize(
            balanced_join(assigned_df, oversized_df, _CELL_COLUMNS, row_id=["key"])
        )
        cell_dfs.append(
            _collect_cell_keys(flagged_df.filter(F.isnull("size")), can_link)
        )
        levels = min(_LEVELS_PER_DESCENT, KEY_BITS - depth)
        depth += levels
        keys_df = _descend_trie(flagged_df.filter("can_link"), levels, depth, budget)


def _collect_cell_keys(keys_df: DataFrame, can_link: Column) -> DataFrame:
    keys = F.when(can_link, F.sort_array(F.collect_list("key")))
    return (
        keys_df.groupBy(_CELL_COLUMNS)
        .agg(keys.alias("keys"))
        .filter(F.isnotnull("keys"))
    )


def _descend_trie(
    keys_df: DataFrame, levels: int, depth: int, budget: ErrorBudget
) -> DataFrame:
    """Descend ``levels`` levels, replicating each key for every node pairing within the budget."""
    patterns = np.arange(1 << levels, dtype=np.uint64) << (KEY_BITS - depth)
    diff_mask = F.col("differing").bitwiseOR(F.col("pattern"))
    within_budget = [
        F.bit_count(F.shiftrightunsigned(diff_mask, KEY_BITS - prefix_bits))
        <= max_errors
        for max_errors, prefix_bits in enumerate(budget.depths)
    ]
    return (
        keys_df.withColumn("pattern", F.explode(F.lit(patterns.view(np.int64))))
        .filter(reduce(and_, within_budget))
        .select("rotation", "key", diff_mask.alias("differing"))
    )


def _compute_spanning_edges(
    cells: pa.RecordBatch, budget: ErrorBudget
) -> pa.RecordBatch:
    keys = cells["keys"].flatten().to_numpy()
    sizes = cells["keys"].value_lengths().to_numpy()
    offsets = np.append(0, np.cumsum(sizes))
    is_cross_join = cells["differing"].to_numpy() != 0
    roots = keys[
        connect_near_keys(keys.view(np.uint64), offsets, is_cross_join, budget)
    ]
    rotations = np.repeat(cells["rotation"].to_numpy(), sizes)
    edges = pa.record_batch({"rotation": rotations, "node": keys, "neighbour": roots})
    return edges.filter(keys != roots)


def _rotate_left(bits: Column, shift: Column) -> Column:
    """Rotate the bits left by ``shift``. Shifts are taken modulo 64, so 0 and 64 are no-ops."""
    wrapped = F.call_function("shiftrightunsigned", bits, KEY_BITS - shift)
    return F.call_function("shiftleft", bits, shift).bitwiseOR(wrapped)
