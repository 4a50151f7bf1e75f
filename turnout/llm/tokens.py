"""Encode text as token ids, using a cache so that each distinct word is tokenized only once.

Ids are packed into a binary column of little-endian unsigned 32-bit integers. Spark transfers each
value as one block of bytes, and the built-in ``length``, ``substring``, ``crc32`` and ``sha2``
functions work on it.
"""

import os
import string
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnout.llm.workers import (
    Batches,
    to_binary_array,
    to_bytes_list,
    flatten_bytes,
    in_slices,
    map_batches,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 250
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PROBE_TEXT = "It's one of the  words, in a line. \n\n Été, 12 345.\nAnd so on...\n\n(End)\nof it "


class WordwiseEncoder:
    """Base class for encoders whose tokens never span the end of a word or an isolated newline.

    Texts are split at these boundaries, and only uncached words are passed to ``encode_words``. A
    broadcast encoder reuses its size-bounded word cache across tasks.
    """

    def __init__(self) -> None:
        empty = pa.array([], pa.binary())
        self._known = pa.record_batch({"word": empty, "ids": empty})

    def encode_words(self, words: list[str]) -> pa.Array:
        """Return the packed ids of each word. Words include any leading whitespace."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed ids of each text, treating null as empty and invalid UTF-8 as U+FFFD."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._known.nbytes > _MAX_REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self._known = self._known.slice(0, len(self._known) // 2)
        # Probe with the cached words so that the hash table is built on the smaller side.
        word_indices = (
            pc.index_in(self._known["word"], value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits

        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        ids = self.encode_words(
            [word.decode(errors="replace") for word in to_bytes_list(misses)]
        )
        self._known = pa.concat_batches(
            [self._known, pa.record_batch({"word": misses, "ids": ids})]
        )
        return self._known["ids"].take(cache_indices)


class HuggingFaceEncoder(WordwiseEncoder):
    """Encoder backed by the ``tokenizers`` library, without special tokens, truncation or padding.

    The tokenizer file is read at construction, so executors do not need access to it. Raises
    ``ValueError`` if encoding a probe text shows that tokens span word boundaries.
    """

    def __init__(self, path: str | Path) -> None:
        super().__init__()
        self._definition = Path(path).read_text(encoding="utf-8")
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        if self.encode(pa.array([_PROBE_TEXT])) != self.encode_words([_PROBE_TEXT]):
            raise ValueError(f"{path} does not tokenize word by word")
        # Executors rebuild the tokenizer from its JSON definition, which is smaller to broadcast.
        del self._tokenizer

    def encode_words(self, words: list[str]) -> pa.Array:
        ids, offsets = [], [0]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return to_binary_array(
            np.array(ids, TOKEN_ID_DTYPE), np.array(offsets) * TOKEN_ID_DTYPE.itemsize
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def encode_documents(docs: DataFrame, encoder: WordwiseEncoder) -> DataFrame:
    """Tokenize the full ``text`` of every row and return ``doc_id, ids``, without a shuffle.

    Null or empty text produces no ids. Null and duplicate ``doc_id`` values are passed through.
    Other columns are ignored.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_batches(batches: Batches) -> Batches:
        for batch in in_slices(batches, "text"):
            ids = encoder_bc.value.encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return map_batches(
        select_id_and_text(docs), encode_batches, "doc_id long, ids binary"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary column."""
    return F.floor(F.length(ids) / TOKEN_ID_DTYPE.itemsize)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids to packed bytes."""
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def unpack_ids(packed: bytes) -> list[int]:
    """Deserialize packed bytes to token ids."""
    return np.frombuffer(packed, TOKEN_ID_DTYPE).tolist()


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text and word boundaries.

    A word ends at the first space or newline after it, or at a period or comma that follows a
    letter. An isolated newline is treated as a separate word.
    """

    def bytes_at(positions: np.ndarray) -> np.ndarray:
        return data.take(positions, mode="clip")

    separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1 = bytes_at(separators - 1)
    prev2 = bytes_at(separators - 2)
    prev3 = bytes_at(separators - 3)
    prev_lead_byte = np.where(
        prev1 < 0x80, prev1, np.where(prev2 >= 0xC0, prev2, prev3)
    )
    separators = separators[~_IS_WHITESPACE_LEAD_BYTE[prev_lead_byte]]
    lone_newlines = separators[
        (bytes_at(separators) == ord("\n"))
        & ~_IS_WHITESPACE_LEAD_BYTE[bytes_at(separators + 1)]
    ]
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))

    is_boundary = np.zeros(len(data) + 1, bool)
    for positions in (
        text_offsets,
        separators,
        lone_newlines + 1,
        punctuation[_IS_LETTER[bytes_at(punctuation - 1)]],
    ):
        is_boundary[positions] = True
    return np.flatnonzero(is_boundary)
