"""Byte-level byte-pair encoding (BPE) and decoding, using segment trees to select merges.

Each word has a segment tree over the merge ranks of its adjacent pairs. The root holds the leftmost
lowest-rank pair, and a merge updates three leaves, so encoding an n-byte word takes O(n log n).
The trees for many words are stored in a single array so that each step is vectorized.
"""

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from turnout.llm.tokens import (
    TOKEN_ID_DTYPE,
    WordwiseEncoder,
    select_id_and_text,
    pack_ids,
)
from turnout.llm.workers import (
    Batches,
    to_binary_array,
    to_bytes_list,
    flatten_bytes,
    in_slices,
    map_batches,
)

# Pre-tokenization pattern for byte-level BPE. Merges never cross chunk boundaries.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_ASCII_SPLITTER = regex.compile(SPLIT_PATTERN)
# Letter classes vary by Unicode version, so non-ASCII text uses the tokenizers library's splitter.
_UNICODE_SPLITTER = Split(Regex(SPLIT_PATTERN), "isolated")
# Total segment tree leaves per batch, which keeps memory usage to tens of megabytes.
_MAX_LEAVES_PER_BATCH = 1 << 19
_DECODED_SCHEMA = "doc_id long, ids binary, text string"


class RankSegmentTrees:
    """One min segment tree per row of ``ranks``, whose width must be a power of two.

    Each node stores ``rank * width + position``, so ties resolve to the leftmost position.
    """

    def __init__(self, ranks: np.ndarray) -> None:
        num_rows, width = ranks.shape
        nodes = np.zeros((num_rows, 2 * width), np.int64)
        nodes[:, width:] = ranks * width + np.arange(width)
        level_size = width
        while level_size > 1:
            children = nodes[:, level_size : 2 * level_size]
            nodes[:, level_size // 2 : level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            level_size //= 2
        self._nodes, self._width = nodes.ravel(), width
        self._heights = np.arange(width.bit_length())[:, None]

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each given row."""
        return np.divmod(self._nodes[rows * (2 * self._width) + 1], self._width)

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Update one leaf in each given row and propagate the change to the root."""
        path = rows * (2 * self._width) + ((positions + self._width) >> self._heights)
        values = np.empty_like(path)
        values[0] = ranks * self._width + positions
        values[1:] = self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(values)


class MergeTable:
    """BPE merge rules, given as ``(left, right, merged)`` token ids in rank order."""

    def __init__(
        self, merges: list[tuple[int, int, int]], vocabulary_size: int
    ) -> None:
        self.blank = vocabulary_size
        self._no_merge = len(merges)
        pair_to_rank = {
            self._pair(left, right): rank
            for rank, (left, right, _) in enumerate(merges)
        }
        pair_to_rank[self._pair(self.blank, self.blank)] = self._no_merge
        self._pairs, self._ranks = np.array(sorted(pair_to_rank.items())).T.copy()
        self._merged = np.array([merged for _, _, merged in merges], np.int64)

    def apply(self, symbols: np.ndarray) -> None:
        """Apply all merges to each row in place, setting each merge's right symbol to ``blank``.

        Rows must be padded with ``blank`` at both ends so every real symbol has two neighbours.
        """
        num_rows, width = symbols.shape
        next_pos = np.tile(np.arange(1, width + 1), (num_rows, 1))
        prev_pos = next_pos - 2
        trees = RankSegmentTrees(self._rank(symbols, np.roll(symbols, -1, axis=1)))
        rows = np.arange(num_rows)
        while True:
            rank, left = trees.lowest(rows)
            can_merge = rank < self._no_merge
            rows = rows[can_merge]
            rank = rank[can_merge]
            left = left[can_merge]
            if not len(rows):
                return
            merged = self._merged[rank]
            before = prev_pos[rows, left]
            right = next_pos[rows, left]
            after = next_pos[rows, right]
            symbols[rows, left], symbols[rows, right] = merged, self.blank
            next_pos[rows, left], prev_pos[rows, after] = after, left
            trees.update(rows, right, self._no_merge)
            trees.update(rows, before, self._rank(symbols[rows, before], merged))
            trees.update(rows, left, self._rank(merged, symbols[rows, after]))

    def _pair(self, left, right):
        return left * (self.blank + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = self._pair(left, right)
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_merge
        )


class BytePairCodec(WordwiseEncoder):
    """Byte-level BPE encoder and decoder that matches the ``tokenizers`` library.

    Pass it to ``encode_documents`` and ``decode_documents``. Added tokens, such as an end-of-text
    marker, map directly to and from their ids. Among pairs of equal rank, the leftmost merges
    first. Tokenizer files that require anything beyond standard byte-level BPE are rejected.
    """

    def __init__(self, path: str | Path) -> None:
        super().__init__()
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_standard_byte_level_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        vocab_size = max(id_to_bytes) + 1
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )

        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], vocab_size
        )
        self._byte_ids = np.array([vocab[char] for char in alphabet])
        self._added = {
            token: pack_ids([token_id]) for token, token_id in added_tokens.items()
        }
        # Out-of-vocabulary ids map to the extra empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(vocab_size + 1)]
        )

    def encode_words(self, words: list[str]) -> pa.Array:
        word_chunks = [self._chunks(word) for word in words]
        regular_chunks = list(
            set(chain.from_iterable(word_chunks)).difference(self._added)
        )
        chunk_to_ids = self._merge_chunks(regular_chunks) | self._added
        return pa.array(
            [b"".join(map(chunk_to_ids.get, chunks)) for chunks in word_chunks],
            pa.binary(),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        data, offsets = flatten_bytes(packed_ids)
        ids = np.minimum(data.view(TOKEN_ID_DTYPE), len(self._spellings) - 1)
        token_bytes, token_offsets = flatten_bytes(self._spellings.take(ids))
        texts = to_bytes_list(
            to_binary_array(
                token_bytes, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
            )
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _added_pattern(self) -> regex.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")

    def _chunks(self, word: str) -> list[str]:
        if word in self._added:
            return [word]
        if any(map(word.__contains__, self._added)):
            return list(
                chain.from_iterable(map(self._chunks, self._added_pattern.split(word)))
            )
        if word.isascii():
            return _ASCII_SPLITTER.findall(word)
        return [chunk for chunk, _ in _UNICODE_SPLITTER.pre_tokenize_str(word)]

    def _merge_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """Map each chunk to its packed token ids, batching chunks by segment tree width."""
        texts = pa.array(chunks, pa.string())
        lengths = np.diff(flatten_bytes(texts)[1])
        widths = 2 ** np.ceil(np.log2(lengths + 2)).astype(np.int64)
        chunk_to_ids = {}
        for width in np.unique(widths).tolist():
            indices = np.flatnonzero(widths == width)
            batch_size = max(1, _MAX_LEAVES_PER_BATCH // width)
            for start in range(0, len(indices), batch_size):
                batch_indices = indices[start : start + batch_size]
                packed_ids = self._merge_alike(texts.take(batch_indices), width)
                chunk_to_ids.update(
                    zip(map(chunks.__getitem__, batch_indices.tolist()), packed_ids)
                )
        return chunk_to_ids

    def _merge_alike(self, chunks: pa.Array, width: int) -> list[bytes]:
        data, offsets = flatten_bytes(chunks)
        symbols = np.full((len(chunks), width), self._merges.blank)
        symbols[:, 1:][np.arange(width - 1) < np.diff(offsets)[:, None]] = (
            self._byte_ids[data]
        )
        self._merges.apply(symbols)
        is_token = symbols != self._merges.blank
        end_offsets = np.cumsum(is_token.sum(axis=1)) * TOKEN_ID_DTYPE.itemsize
        return to_bytes_list(
            to_binary_array(
                symbols[is_token].astype(TOKEN_ID_DTYPE), np.append(0, end_offsets)
            )
        )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, ids, text`` without a shuffle.

    Null or empty ``ids`` decode to an empty string. Null and duplicate ``doc_id`` values pass
    through unchanged. Other columns are ignored.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode_batches(batches: Batches) -> Batches:
        for batch in in_slices(batches, "ids"):
            yield batch.append_column(
                "text", broadcast_codec.value.decode(batch["ids"])
            )

    ids_df = encoded_df.select(F.col("doc_id").cast("long"), "ids")
    return map_batches(ids_df, decode_batches, _DECODED_SCHEMA)


def round_trip(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Run the equivalent of ``encode_documents`` then ``decode_documents`` in one Python pass."""
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def encode_and_decode(batches: Batches) -> Batches:
        for batch in in_slices(batches, "text"):
            ids = broadcast_codec.value.encode(batch["text"])
            text = broadcast_codec.value.decode(ids)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, "text": text})

    return map_batches(select_id_and_text(docs_df), encode_and_decode, _DECODED_SCHEMA)


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else the next from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _is_standard_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, model_options))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
