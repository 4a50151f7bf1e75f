"""Pack documents into training sequences using best-fit decreasing bin packing.

Chunks of equal length are interchangeable, so the packing depends only on the length histogram,
which has at most one row per possible length. The plan for the whole corpus is computed from that
histogram, assigning equal-length chunks in bulk. Each chunk then looks up its position by its rank
among chunks of the same length. Packing efficiency matches a sequential pass over all chunks.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.texts import let
from turnout.llm.tokens import TOKEN_ID_DTYPE, token_count, pack_ids
from turnout.sources.scratch import materialize


class Placement(NamedTuple):
    """Maps a rank range of equal-length chunks to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of sequence IDs, indexed by free space using a segment tree.

    Each tree node stores the maximum free space of any sequence within its interval.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def put(self, free_space: int, sequence_ids: range) -> None:
        """Add a range of sequences that each have ``free_space`` tokens left."""
        if free_space and sequence_ids:
            self._runs[free_space].append(sequence_ids)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop the best fit for ``length`` as ``(free_space, sequence_ids)``. A fit must exist."""
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequence_ids = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence_ids

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_best_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield best-fit decreasing placements for a histogram of chunk lengths.

    Each length splits at most two sequence ranges, and filling a range at least halves its free
    space. The plan therefore has ``O(capacity * log(capacity))`` rows, regardless of chunk count.
    """
    open_sequences = OpenSequences(capacity)
    open_sequences.put(capacity, range(sum(length_counts.values())))
    for length in sorted(length_counts, reverse=True):
        rank = 0
        while remaining := length_counts[length] - rank:
            free_space, sequence_ids = open_sequences.take_tightest(length)
            # A sequence remains the best fit as long as another chunk of this length fits in it.
            per_sequence = min(free_space // length, remaining)
            n_sequences = min(len(sequence_ids), remaining // per_sequence)
            yield Placement(
                length,
                rank,
                rank + n_sequences * per_sequence,
                per_sequence,
                sequence_ids.start,
                capacity - free_space,
            )
            open_sequences.put(
                free_space - per_sequence * length, sequence_ids[:n_sequences]
            )
            open_sequences.put(free_space, sequence_ids[n_sequences:])
            rank += n_sequences * per_sequence


def chunk_documents(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Split ``doc_id, ids`` rows into chunks with columns ``doc_id, piece, start, length, ids``.

    ``end_id`` is appended to every document, so null or empty ``ids`` produce a chunk of length 1.
    Only documents longer than ``capacity`` are split, into full chunks and a remainder. Null and
    duplicate ``doc_id`` values are preserved. Other columns are ignored.
    """

    def split_into_chunks(ids: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            chunk_ids = F.substring(
                ids,
                start * TOKEN_ID_DTYPE.itemsize + 1,
                capacity * TOKEN_ID_DTYPE.itemsize,
            )
            return F.struct(start.cast("long").alias("start"), chunk_ids.alias("ids"))

        last_index = token_count(ids).cast("int") - 1
        return F.transform(
            F.sequence(F.lit(0), last_index, F.lit(capacity)), build_chunk
        )

    ids_with_eos = F.concat(F.coalesce("ids", F.lit(b"")), F.lit(pack_ids([end_id])))
    chunks = encoded.select(
        "doc_id",
        F.posexplode(let(ids_with_eos, split_into_chunks)).alias("piece", "part"),
    )
    length = token_count("part.ids").alias("length")
    return chunks.select("doc_id", "piece", "part.start", length, "part.ids")


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id, piece, length``.

    Sequences are numbered from 0 and filled without gaps. Every row gets a unique position,
    including duplicate rows and rows with a null ID. The order of equal-length chunks depends on
    their IDs and the number of shuffle partitions. Existing ``sequence_id`` and ``offset`` columns
    are replaced, and all other columns pass through. Raises ``ValueError`` if any length is null or
    outside ``[1, capacity]``.
    """
    spark = chunks.sparkSession
    materialized = materialize(chunks.drop("sequence_id", "offset"), compression="zstd")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    plan_schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    placements = [placement._asdict() for placement in plan_best_fit(counts, capacity)]
    plan = spark.createDataFrame(pa.Table.from_pylist(placements, plan_schema))
    relative_rank = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return (
        _rank_within_length(materialized)
        .join(F.broadcast(plan), "length")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", relative_rank, per_sequence)
            ).alias("sequence_id"),
            (
                F.col("first_offset") + relative_rank % per_sequence * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of assigned chunks into ``sequence_id, ids, doc_ids, offsets`` rows."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Return ``length, rank, row`` with zero-based ranks per length, salted to avoid skew."""
    n_salts = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_salts)).alias("salt")
    salted = chunks.select("length", salt, F.struct("*").alias("row"))

    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_sizes = salted.groupBy("length", "salt").count()
    bucket_offsets = bucket_sizes.select(
        "length", "salt", (cumulative_count - F.col("count")).alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("earlier") + F.row_number().over(bucket_window) - 1
    return salted.join(bucket_offsets, ["length", "salt"]).select(
        "length", rank.alias("rank"), "row"
    )
