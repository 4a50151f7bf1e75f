"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from turnout.llm.hamming_join import find_hamming_edges
from turnout.llm.texts import KEY_TYPE, document_key, semi_join_on_key
from turnout.llm.workers import Batches, to_bytes_list, in_slices, map_batches
from turnout.operators.graph import symmetrize_edges, connected_components
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, fingerprint, component_id`` for every row.

    The fingerprint is the ``simhash`` value as 16 hexadecimal digits. Two documents are connected
    if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Fingerprints are deduplicated before comparison.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate rows
    are all returned. Rows with a null id are matched too, but never supply the ``component_id``; it
    is null if every id in the group is null. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_size)
    representatives = _find_group_representatives(fingerprints, max_distance)
    return balanced_join(
        fingerprints, representatives, ["fingerprint"], row_id=["key"]
    ).select(
        F.col("key.id").alias("doc_id"),
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("leader.key.id").alias("component_id"),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the smallest ``doc_id``."""
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_size), max_distance
    )
    keys_to_keep = representatives.filter(F.col("leader") == F.col("first")).select(
        "leader.key"
    )
    return semi_join_on_key(docs, document_key("text"), keys_to_keep, once=True)


def simhash(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a full UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of
    ``shingle_size`` words, or the whole text if shorter, is joined with spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes, so a tie gives 0.
    """
    words = text.lower().split()
    shingles = zip(*[words[offset:] for offset in range(min(shingle_size, len(words)))])
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Compute and materialize ``key, fingerprint`` for every row."""

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in in_slices(batches, "text"):
            fingerprints = [
                simhash(text, shingle_size) for text in to_bytes_list(batch["text"])
            ]
            yield batch.set_column(1, "fingerprint", pa.array(fingerprints, pa.int64()))

    keyed_texts = docs.select(
        document_key("text").alias("key"), F.col("text").cast("string")
    )
    return materialize(
        map_batches(
            keyed_texts, fingerprint_batches, f"key {KEY_TYPE}, fingerprint long"
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``fingerprint, first, leader`` for each distinct fingerprint.

    ``first`` holds the smallest document key with that fingerprint, and ``leader`` the smallest in
    its connected component. Null ids sort last.
    """
    nulls_last = F.struct(F.isnull("key.id").alias("has_no_id"), "key")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )
    components = connected_components(
        symmetrize_edges(find_hamming_edges(distinct_df, max_distance))
    )
    members = materialize(
        components.toDF("fingerprint", "component").join(distinct_df, "fingerprint")
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = balanced_join(
        members.drop("first"), representatives, ["component"], row_id=["fingerprint"]
    )
    return distinct_df.join(assignments, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("leader", "first").alias("leader")
    )
