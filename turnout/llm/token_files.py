"""Store token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

Documents are concatenated in ``doc_id`` order into one token stream, which is split into shards.
Each row of a shard is one sequence, and rows are stored in equal-sized batches:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them
- ``attention_mask``: a fixed-size list of booleans, false for padding in a shard's last sequence
- ``doc_ids`` and ``doc_offsets``: the ids and offsets of the documents that start in the sequence
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.llm import shards
from turnout.llm.tokens import (
    TOKEN_ID_DTYPE,
    HuggingFaceEncoder,
    select_id_and_text,
    pack_ids,
)
from turnout.llm.workers import (
    Batches,
    rows_to_batches,
    to_bytes_list,
    in_slices,
    map_batches,
)
from turnout.sources.files import get_qualified_uri

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

Document = tuple[int | None, np.ndarray]


class TokenShard:
    """Random-access reader for one shard's sequences. Local files are memory-mapped, not copied."""

    def __init__(self, uri: str) -> None:
        self._reader = pa.ipc.open_file(shards.open_file(uri, mapped=True))
        self._per_batch = len(self._reader.get_batch(0))
        last_index = self._reader.num_record_batches - 1
        self._length = last_index * self._per_batch + len(
            self._reader.get_batch(last_index)
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_index, row_index = divmod(range(self._length)[number], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        ids = batch["input_ids"][row_index].values
        mask = batch["attention_mask"][row_index].values
        return ids.to_numpy(zero_copy_only=True), mask

    def documents(self) -> Iterator[Document]:
        """Yield each document's id and token ids, in order."""
        doc_id, chunks = None, []
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            sequences = batch["input_ids"]
            offsets = batch["doc_offsets"]
            ids = (
                sequences.flatten().filter(batch["attention_mask"].flatten()).to_numpy()
            )
            row_indices = offsets.value_parent_indices().to_numpy()
            starts = (
                row_indices * sequences.type.list_size + offsets.flatten().to_numpy()
            )
            continuation, *new_doc_chunks = np.split(ids, starts)
            if chunks:
                chunks.append(continuation)
            for next_id, chunk in zip(
                batch["doc_ids"].flatten().to_pylist(), new_doc_chunks, strict=True
            ):
                if chunks:
                    yield doc_id, np.concatenate(chunks)
                doc_id, chunks = next_id, [chunk]
        yield doc_id, np.concatenate(chunks)


def write_token_files(
    docs: DataFrame,
    directory: str,
    encoder: HuggingFaceEncoder,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = SEQUENCES_PER_BATCH,
) -> DataFrame:
    """Write each text's token ids, followed by ``end_id``, to a new directory on shared storage.

    Returns the manifest, ``shard, file, n_tokens, n_sequences, uri``; empty input produces no
    shards. The texts are shuffled once and tokenized by the task that writes them.

    Null or empty text produces only ``end_id``. Every row is written: null ``doc_id`` values come
    first, and rows with the same id are ordered by text hash. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder_bc = spark.sparkContext.broadcast(encoder)
    base_uri = get_qualified_uri(spark, directory)
    storage_dtype = (
        np.uint16 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else np.uint32
    )
    shape = (sequences_per_batch, sequence_length)
    packed_end_id = pack_ids([end_id])
    file_pattern = shards.unique_file_pattern("tokens", ".arrow")

    def tokenize_documents(batches: Batches) -> Iterator[Document]:
        for batch in in_slices(batches, "text"):
            packed = to_bytes_list(encoder_bc.value.encode(batch["text"]))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), packed):
                yield doc_id, np.frombuffer(ids + packed_end_id, TOKEN_ID_DTYPE)

    def write_shard(batches: Batches) -> Batches:
        sequence_batches = _iter_sequence_batches(
            tokenize_documents(batches), shape, storage_dtype
        )
        if (first_batch := next(sequence_batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        entry = dict(
            shard=shard_id,
            file=file_pattern.format(shard_id),
            n_tokens=0,
            n_sequences=0,
        )
        with (
            shards.creating(f"{base_uri}/{entry['file']}") as stream,
            pa.ipc.new_file(stream, first_batch.schema) as writer,
        ):
            for batch in chain([first_batch], sequence_batches):
                writer.write_batch(batch)
                entry["n_tokens"] += batch["attention_mask"].flatten().true_count
                entry["n_sequences"] += len(batch)
        yield pa.RecordBatch.from_pylist([entry])

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "shard long, file string, n_tokens long, n_sequences long"
    return shards.commit_manifest(
        map_batches(sorted_docs, write_shard, schema), directory
    )


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``doc_id, start, ids`` for every document written by ``write_token_files``.

    ``start`` is the document's offset in the overall token stream, and ``ids`` includes the end id.
    """
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})

    def iter_documents(batches: Batches) -> Iterator[dict]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = shard["start"]
            for doc_id, ids in TokenShard(shard["uri"]).documents():
                yield {
                    "doc_id": doc_id,
                    "start": start,
                    "ids": ids.astype(TOKEN_ID_DTYPE).tobytes(),
                }
                start += len(ids)

    def read_shards(batches: Batches) -> Batches:
        return rows_to_batches(iter_documents(batches), schema, "ids")

    # The manifest has only one row per write task, so an unpartitioned window is safe.
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    files = shards.read_manifest(spark, directory).withColumn(
        "start", running_total - F.col("n_tokens")
    )
    return map_batches(shards.repartition_files(files), read_shards, schema)


def _iter_sequence_batches(
    documents: Iterable[Document], shape: tuple[int, int], dtype: type
) -> Batches:
    """Pack the documents' token ids into batches of ``shape``; only the last may be smaller."""
    capacity = shape[0] * shape[1]
    buffer = np.zeros(capacity, dtype)
    n_tokens = 0
    doc_ids_by_offset = {}
    for doc_id, ids in documents:
        doc_ids_by_offset[n_tokens] = doc_id
        while len(ids):
            chunk = ids[: capacity - n_tokens]
            ids = ids[capacity - n_tokens :]
            buffer[n_tokens : n_tokens + len(chunk)] = chunk
            n_tokens += len(chunk)
            if n_tokens == capacity:
                yield _build_sequence_batch(
                    buffer, n_tokens, doc_ids_by_offset, shape[1]
                )
                buffer = np.zeros(capacity, dtype)
                n_tokens = 0
                doc_ids_by_offset = {}
    if n_tokens:
        yield _build_sequence_batch(buffer, n_tokens, doc_ids_by_offset, shape[1])


def _build_sequence_batch(
    buffer: np.ndarray,
    n_tokens: int,
    doc_ids_by_offset: dict[int, int | None],
    seq_length: int,
) -> pa.RecordBatch:
    padded_size = n_tokens + -n_tokens % seq_length
    starts = np.fromiter(doc_ids_by_offset, np.int32)
    list_offsets = pa.array(
        np.searchsorted(starts, np.arange(0, padded_size + 1, seq_length)), pa.int32()
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                buffer[:padded_size], seq_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(padded_size) < n_tokens, seq_length
            ),
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, pa.array(doc_ids_by_offset.values(), pa.int64())
            ),
            "doc_offsets": pa.ListArray.from_arrays(list_offsets, starts % seq_length),
        }
    )
