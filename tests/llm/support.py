"""Helpers for building small test corpora. All texts, pages and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
PAGE_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bad_purity code component_id content count covered first firsts fingerprint host ids kept key "
    "length lines measures n_words node offset original path payload piece rank row rule salt "
    "score sequence_id shape size start template verdict _left_salt".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "word",
    "It's  two\tspaces   and\n\n\nblank lines \n",
    "ÉCOLE École ΟΔΟΣ İstanbul e\u0301 \u0301x",
    "no\u00a0break \u00a0 thin\u2009 \u3000wide \x85 next \x1c sep",
    "日本語のテキスト 한국어 नमस्ते 😀 👩‍👩‍👧, \U0001e6c0 \u0558",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>\n<|startoftext|> <|endof",
    "nul\x00 byte\r\nwindows. line,\nend.\n",
    "1234567 3.14,15 a.b,c...d 'll 'S",
]


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``num_partitions`` partitions, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or need quoting."""
    extra_columns = [
        F.lit(f"extra {name}").alias(name)
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    ]
    return df.select("*", *extra_columns)


def prose(seed: int, words: int = 40) -> str:
    """Generate a line of random words. Lines from different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnorstu", k=5)) for _ in range(words)
    )


def reference_token_ids(vocabulary: str, text: str | None) -> list[int]:
    """Return the token ids that the ``tokenizers`` library produces for the full text."""
    return tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


@cache
def tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)
