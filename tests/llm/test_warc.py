"""Tests for reading and writing WARC files. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest

from tests.llm.support import PAGE_SCHEMA, prose, table, with_conflicting_columns
from tests.support.tables import to_sorted_tuples
from turnout.llm.warc import read_archives, write_archives
from turnout.llm.warc_format import sha1_digest, read_records, serialize_record

RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
PAGES = [
    (None, "http://a.test/no-id", "copy"),
    (1, "http://a.test/1", "copy"),
    (2, None, None),
    (3, "http://a.test/é x\r\nWARC-Type: forged", RECORD_LIKE_PAYLOAD),
    (4, "http://a.test/4", prose(0, 300_000)),
    (5, "http://a.test/5", ""),
    (9, "http://a.test/9", "copy"),
    (9, "http://a.test/9", "copy"),
]
VALID_RECORD = serialize_record({"WARC-Type": "resource"}, b"hello")


class ShortReadStream(io.BytesIO):
    def read(self, size=-1):
        return super().read(7)


def make_corrupt_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def read_record_errors(archive: bytes) -> list[str | None]:
    return [record.fault for record in read_records(io.BytesIO(archive))]


def test_round_trip_deduplicates_payloads(large_spark, tmp_path):
    pages_df = with_conflicting_columns(table(large_spark, PAGE_SCHEMA, PAGES))
    manifest_df = write_archives(
        pages_df, str(tmp_path), captured_at=datetime(2024, 5, 1, tzinfo=UTC)
    )
    records = read_archives(manifest_df).orderBy("page_id").collect()

    assert [record.refers_to for record in records] == [9, 9, 5, *[None] * 5]
    assert [record.record_type for record in records] == ["revisit"] * 3 + [
        "response"
    ] * 5
    assert {(record.fault, record.date) for record in records} == {
        (None, "2024-05-01T00:00:00Z")
    }
    assert [record.url for record in records[2:4]] == [
        None,
        "http://a.test/%C3%A9%20x%0D%0AWARC-Type:%20forged",
    ]
    payloads_by_id = {record.record_id: record.payload for record in records}
    for record, (_, _, html) in zip(records, PAGES, strict=True):
        payload = (html or "").encode()
        assert payloads_by_id[record.refers_to_record or record.record_id] == payload
        assert record.payload == (b"" if record.refers_to else payload)
        assert record.payload_bytes == len(payload)
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(1, "", "abc"), (2, "", "abc"), (3, "", "abé"), (4, "", "abé")],
    )
    records_df = read_archives(
        write_archives(pages_df, str(tmp_path), min_revisit_bytes=4)
    )
    assert dict(to_sorted_tuples(records_df.select("page_id", "refers_to"))) == {
        1: None,
        2: None,
        3: 4,
        4: None,
    }


def test_empty_table(spark, tmp_path):
    assert (
        read_archives(
            write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path))
        ).count()
        == 0
    )


@pytest.mark.parametrize("stream", [io.BytesIO, ShortReadStream])
def test_each_record_is_a_gzip_member_at_its_offset(stream):
    blocks = [b"", b"\r\n\r\n", prose(1, 30_000).encode(), b"last"]
    members = [serialize_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(stream(b"".join(members))))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        len(b"".join(members[:n])) for n in range(4)
    ]
    assert all(
        gzip.decompress(member).startswith(b"WARC/1.1\r\n") for member in members
    )


@pytest.mark.parametrize(
    "member, fault",
    [
        (make_corrupt_record(b"hello", b"jello"), "wrong block digest"),
        (make_corrupt_record(b"Length: 5", b"Length: 4"), "wrong content length"),
        (make_corrupt_record(b"Length: 5", b"Length: five"), "wrong content length"),
        (make_corrupt_record(b"WARC/1.1", b"HTTP/1.1"), "not a WARC record"),
        (
            serialize_record({"WARC-Payload-Digest": sha1_digest(b"")}, b"b"),
            "wrong payload digest",
        ),
    ],
    ids=["block", "length", "no length", "version", "payload"],
)
def test_reports_corrupt_record_and_continues_reading(member, fault):
    assert read_record_errors(VALID_RECORD + member + VALID_RECORD) == [
        None,
        fault,
        None,
    ]


def test_contiguous_gzip_corruption_is_reported_once():
    assert read_record_errors(VALID_RECORD + VALID_RECORD[:-3]) == [
        None,
        "truncated archive",
    ]
    assert read_record_errors(VALID_RECORD + b"noise") == [None, "damaged gzip member"]
    for noise in (
        b"noise",
        b"noise" * 40_000,
        VALID_RECORD[:3] * 50,
        VALID_RECORD[:40],
    ):
        assert read_record_errors(VALID_RECORD + noise + VALID_RECORD * 9) == [
            None,
            "damaged gzip member",
            *[None] * 9,
        ]


@pytest.mark.parametrize("stream", [io.BytesIO, ShortReadStream])
def test_corruption_at_any_byte_does_not_affect_adjacent_records(stream):
    for position in range(len(VALID_RECORD)):
        flipped = (
            VALID_RECORD[:position]
            + bytes([VALID_RECORD[position] ^ 0xFF])
            + VALID_RECORD[position + 1 :]
        )
        for corrupted in (flipped, VALID_RECORD[:position]):
            records = list(
                read_records(stream(VALID_RECORD + corrupted + VALID_RECORD))
            )
            valid_payloads = {
                record.offset: record.payload for record in records if not record.fault
            }
            assert {0, len(VALID_RECORD + corrupted)} <= valid_payloads.keys()
            assert set(valid_payloads.values()) == {b"hello"}


def test_data_beyond_content_length_is_not_buffered():
    oversized_member = gzip.compress(
        gzip.decompress(VALID_RECORD) + bytes(50 << 20), compresslevel=1
    )
    tracemalloc.start()
    errors = read_record_errors(oversized_member + VALID_RECORD)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert errors == ["wrong content length", None]
    assert peak_bytes < 2 << 20


def test_accepts_header_variants_from_other_writers():
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\ncontent-length:2\r\nWARC-Block-Digest:\r\n sha-256:{digest}"
    assert read_record_errors(
        gzip.compress(f"{header}\r\n\r\nhi\r\n\r\n".encode())
    ) == [None]
