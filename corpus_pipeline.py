"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first so that deduplication never keeps a low-quality copy. Repeated passages
are removed before SimHash fingerprinting so that they do not make distinct documents look similar.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import line_dedup, packing, quality, simhash
from turnout.llm.jobs import SEQUENCE_CAPACITY, WORD_END_ID, WORD_VOCABULARY
from turnout.llm.tokens import (
    HuggingFaceEncoder,
    encode_documents,
    resolve_tokenizer_path,
)
from turnout.sources.scratch import (
    release_materialized,
    shuffle_cleanup_scope,
    materialize,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules and whose source is not rejected.

    Null and empty texts are dropped as too short. A null source or id never causes a rejection, a
    text exactly at a threshold passes, and duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and drop documents that lose all their words.

    A passage is kept in the document with the smallest id (nulls first). Null and empty texts pass
    through unchanged. Duplicate rows count as one document and are all kept.
    """
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Null, empty and blank texts are treated as duplicates of each other. Duplicate rows are reduced
    to one, and a row with a null id is kept only if every id in its cluster is null.
    """
    return simhash.remove_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk to a sequence and offset.

    A null or empty text yields only the end token, and a long text is split into several chunks.
    Every row is packed, including those with null or duplicate ids. The result has one row per
    chunk, with its token ids; ``packing.assemble_sequences`` converts it to one row per sequence.
    """
    encoded = encode_documents(
        docs, HuggingFaceEncoder(resolve_tokenizer_path(WORD_VOCABULARY))
    )
    chunks = packing.chunk_documents(encoded, SEQUENCE_CAPACITY, WORD_END_ID)
    packed = packing.assign_chunks_to_sequences(chunks, SEQUENCE_CAPACITY)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents.parquet``, materializing the output of each.

    No stage truncates long texts, and an empty input produces an empty output. Extra columns,
    regardless of name, pass through every stage except the last unchanged.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    to_release = []
    with shuffle_cleanup_scope(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            release_materialized(*to_release)
            to_release = [docs]
    return docs
