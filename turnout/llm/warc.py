"""Read and write WARC archives, deduplicating repeated payloads on write."""

import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm import shards, warc_format
from turnout.llm.texts import null_to_empty
from turnout.llm.warc_format import BLANK_LINE, Record, parse_int64
from turnout.llm.workers import Batches, rows_to_batches, in_slices, map_batches
from turnout.scaling.joins import balanced_join
from turnout.sources.files import get_qualified_uri
from turnout.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)
_MANIFEST_SCHEMA = pa.schema({"file": pa.string(), "n_records": pa.int64()})


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to a new directory on shared storage.

    Returns the manifest (``file, n_records, uri``). Empty input produces no files. The payload is
    the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest ID is written as a response record and the others
    as revisit records referring to it. Records are dated ``captured_at``, which defaults to now.

    Rows tied for the largest ID are all written as responses, and a null ID sorts lowest. A null
    URL is omitted from its record. Spaces, control characters and non-ASCII characters in URLs are
    percent-encoded. Other columns are ignored.
    """
    root_uri = get_qualified_uri(pages.sparkSession, output_dir)
    file_pattern = shards.unique_file_pattern("pages", ".warc.gz")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in in_slices(batches, "payload")
        )
        if (first_row := next(rows, None)) is None:
            return
        entry = {
            "file": file_pattern.format(TaskContext.get().partitionId()),
            "n_records": 0,
        }
        with shards.creating(f"{root_uri}/{entry['file']}") as stream:
            for row in chain([first_row], rows):
                stream.write(_serialize_page(date, **row))
                entry["n_records"] += 1
        yield pa.RecordBatch.from_pylist([entry])

    prepared_pages = _with_original_page_id(pages, min_revisit_bytes)
    return shards.commit_manifest(
        map_batches(prepared_pages, write_partition, _MANIFEST_SCHEMA), output_dir
    )


def read_archives(files: DataFrame) -> DataFrame:
    """Read the ``.warc.gz`` files listed in the ``uri`` column, returning one row per record.

    Each file is read by a single task. ``offset`` is the start of the record's gzip member.
    ``payload_bytes`` and ``payload_digest`` describe the full payload even for a revisit record,
    whose ``payload`` is empty. ``page_id`` and ``refers_to`` are null in archives from other
    writers. ``fault`` is null if the record is correctly framed and matches its digests, and
    describes the error otherwise. Corruption only affects the records it overlaps. Null URIs are
    skipped, and duplicate URIs are read once per occurrence.
    """

    def iter_rows(batches: Batches) -> Iterator[dict]:
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            with shards.open_file(uri) as stream:
                yield from (
                    _record_to_row(uri, record)
                    for record in warc_format.read_records(stream)
                )

    def read_partition(batches: Batches) -> Batches:
        return rows_to_batches(iter_rows(batches), _RECORD_SCHEMA, "payload")

    return map_batches(
        shards.repartition_files(files.select("uri").dropna()),
        read_partition,
        _RECORD_SCHEMA,
    )


def _with_original_page_id(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id, url, payload`` and ``original``, the largest ID of a duplicated payload."""
    payload = null_to_empty(F.col("html").cast("string")).cast("binary")
    # Compare payloads by SHA-256, because SHA-1 collisions can be crafted.
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    joined = balanced_join(
        hashed_pages, duplicates, ["content"], row_id=["page_id", "url"]
    )
    return joined.select("page_id", "url", "payload", "original")


def _serialize_page(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = warc_format.sha1_digest(payload)

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header_bytes = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d%b"
        % (len(payload), BLANK_LINE)
    )
    if original in (None, page_id):
        return warc_format.serialize_record(headers, http_header_bytes + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "Refers-To-Page-ID": original,
    }
    return warc_format.serialize_record(headers | revisit_headers, http_header_bytes)


def _record_to_row(uri: str, record: Record) -> dict:
    get_header = record.headers.get
    content_length = parse_int64(record.http_headers.get("content-length"))
    return {
        "uri": uri,
        "offset": record.offset,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "date": get_header("warc-date"),
        "url": get_header("warc-target-uri"),
        "page_id": parse_int64(get_header("page-id")),
        "refers_to": parse_int64(get_header("refers-to-page-id")),
        "refers_to_record": get_header("warc-refers-to"),
        "payload": record.payload,
        "payload_bytes": (
            content_length
            if get_header("warc-type") == "revisit"
            else len(record.payload)
        ),
        "payload_digest": get_header("warc-payload-digest", "").partition(":")[2]
        or None,
        "fault": record.fault,
    }
