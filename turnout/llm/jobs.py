"""Corpus processing jobs. Each runs one operator over a full table with production settings.

``data_dir`` contains ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``. Jobs that
tokenize load their vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import (
    bpe,
    html_text,
    line_dedup,
    packing,
    quality,
    recall,
    simhash,
    token_files,
    urls,
    warc,
)
from turnout.llm.neighbour_graph import build_graph
from turnout.llm.tokens import (
    HuggingFaceEncoder,
    encode_documents,
    token_count,
    resolve_tokenizer_path,
)
from turnout.sources.scratch import create_scratch_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1
SEQUENCE_CAPACITY = 4096
NEIGHBOURS, QUERY_STRIDE = 5, 50
URL_RULES = (
    urls.UrlRule("block", "net", "/"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a k-NN graph of all embeddings and find the 5 nearest neighbours of every 50th vector.

    The search is widened until it reaches 90% recall.
    """
    vectors = _read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return recall.search_with_target_recall(
        build_graph(vectors), queries, NEIGHBOURS
    ).found


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus and count the removed lines."""
    return line_dedup.dedup_lines(_read_table(spark, data_dir, "documents")).drop(
        "removed_spans"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate and near-duplicate documents within a SimHash Hamming distance of 4."""
    return simhash.near_duplicate_groups(_read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning checksums for verifying both steps."""
    codec = bpe.BytePairCodec(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return bpe.round_trip(_read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and reject low-quality documents and mostly low-quality sources."""
    return quality.evaluate_documents(_read_table(spark, data_dir, "documents"))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences, splitting only those that exceed that length."""
    encoder = HuggingFaceEncoder(resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    encoded = encode_documents(_read_table(spark, data_dir, "documents"), encoder)
    chunks = packing.chunk_documents(encoded, SEQUENCE_CAPACITY, WORD_END_ID)
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.assign_chunks_to_sequences(checksummed, SEQUENCE_CAPACITY)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to the bad-page rate of its path template."""
    return urls.filter_urls(
        _read_table(spark, data_dir, "pages"), urls.weak_label(), URL_RULES
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow token files, then read them back and summarize the documents."""
    output_dir = output or create_scratch_dir(spark, "tokens")
    encoder = HuggingFaceEncoder(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    docs = _read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, output_dir, encoder, BYTE_END_ID)
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def main_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate, ads and comments."""
    return html_text.extract_main_text(_read_table(spark, data_dir, "pages"))


def warc_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC archives, then read back and validate the records."""
    output_dir = output or create_scratch_dir(spark, "archives")
    records = warc.read_archives(
        warc.write_archives(_read_table(spark, data_dir, "pages"), output_dir)
    )
    error_message = F.format_string("%s at byte %d of %s", "fault", "offset", "uri")
    validated = records.filter(
        F.isnull(F.assert_true(F.isnull("fault"), error_message))
    )
    return validated.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
