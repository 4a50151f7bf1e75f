"""Tests that webhook validation matches a strict JSON parser. The payloads are synthetic."""

import json
import random
from datetime import datetime

from tests.support.tables import to_sorted_tuples, write_input_tables
from turnout.plans.live import ingest_scan_webhooks
from turnout.sources.versions import get_published_dir

RECEIVED_AT = datetime(2024, 5, 1, 12)
VALID_PAYLOAD = '{"scan_id": 12,"product_id":-3,"ticket_identifier":"A\\u00e9","x":[{"gate":1}],"gate":"G"}'
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "12",
    '"text"',
    '[{"scan_id":1}]',
    ' \n{"scan_id":1}\t',
    '{"scan_id":1} x',
    '{"scan_id":1}{"scan_id":2}',
    '{"scan_id":1},{"scan_id":2}',
    '{"scan_id":1},{"seal":"1"}]}',
    '{"scan_id":1}],"items":[{},{}',
    '{"scan_id":1,}',
    "{'scan_id':1}",
    '{"scan_id":1,"seal":{"a":[1]},"_unread":"x"}',
    '{"scan_id":"x","scan_id":2}',
    '{"scan_id":2,"scan_id":null}',
    '{"scan_id":1,"gate":5,"gate":"G"}',
    '{"scan_id":1,"x":{"a":1,"a":2}}',
    '{"gate":{"a":1,"a":2},"scan_id":1}',
    '{"scan_id":1,"gate":{"a":1,"a":2},"gate":"G"}',
    '{"scan_id":{"a":1,"a":2},"scan_id":3}',
    f'{{"scan_id":1,"x":{"9" * 1200}}}',
    f'{{"scan_id":{"9" * 1200}}}',
    '{"scan_id":1,"x":-[]}',
    '{"Scan_id":1}',
    '{"scan_\\u0069d":1}',
    '{"x":{"scan_id":1}}',
    '{"scan_id":1.0}',
    '{"scan_id":1e0}',
    '{"scan_id":"1"}',
    '{"scan_id":true}',
    '{"scan_id":01}',
    '{"scan_id":-0}',
    '{"scan_id":9223372036854775807,"product_id":-9223372036854775808}',
    '{"scan_id":9223372036854775808}',
    '{"scan_id":1,"product_id":9223372036854775808}',
    '{"scan_id":1,"x":NaN}',
    '{"scan_id":1,"x":1e999}',
    '{"scan_id":1,"x":"a\tb"}',
    '{"scan_id":1,"x":"\\q"}',
    '{"scan_id":1,"ticket_identifier":"","gate":"null","scanned_at":"\\"\\n\\ud83d\\ude00"}',
    '{"scan_id":1,"ticket_identifier":false}',
]


def generate_mutations(text, count):
    rng = random.Random(0)
    for _ in range(count):
        start = rng.randrange(len(text))
        end = start + rng.randrange(3)
        yield text[:start] + rng.choice(["", *'{}[]",:.-e0 \\']) + text[end:]


def expected_outcome(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_int64(value):
        return type(value) is int and -(2**63) <= value < 2**63

    try:
        message = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        message = None
    null_fields = [None] * 5
    if not isinstance(message, dict):
        return "rejected_not_json", *null_fields
    field_names = ("scan_id", "product_id", "ticket_identifier", "scanned_at", "gate")
    scan_id, product_id, *string_fields = map(message.get, field_names)
    if not is_int64(scan_id):
        return "rejected_no_scan_id", *null_fields
    if not is_int64(0 if product_id is None else product_id):
        return "rejected_bad_field", *null_fields
    if not all(isinstance(value, str | None) for value in string_fields):
        return "rejected_bad_field", *null_fields
    return (
        "accepted_no_identifier" if string_fields[0] is None else "accepted",
        scan_id,
        product_id,
        *string_fields,
    )


def test_outcomes_match_strict_json_parser(spark, tmp_path):
    deliveries = [
        (i, RECEIVED_AT, payload)
        for i, payload in enumerate(
            [*EDGE_CASE_PAYLOADS, *generate_mutations(VALID_PAYLOAD, 1500)]
        )
    ]
    actual = to_sorted_tuples(
        ingest_scan_webhooks(
            spark, write_input_tables(tmp_path, scan_webhook=deliveries)
        )
    )
    assert [row[2:] for row in actual] == [
        expected_outcome(payload) for *_, payload in deliveries
    ]


def test_ignored_fields_have_no_nesting_limit(spark, tmp_path):
    def make_nested_payload(depth, inner_value):
        return f'{{"x":{"[" * depth}{inner_value}{"]" * depth},"scan_id":7}}'

    payloads = [
        make_nested_payload(998, ""),
        make_nested_payload(50_000, "9" * 9000),
        make_nested_payload(50_000, "1,"),
    ]
    deliveries = [(i, RECEIVED_AT, payload) for i, payload in enumerate(payloads)]
    actual = to_sorted_tuples(
        ingest_scan_webhooks(
            spark, write_input_tables(tmp_path, scan_webhook=deliveries)
        )
    )
    assert [row[2:4] for row in actual] == [
        *[("accepted_no_identifier", 7)] * 2,
        ("rejected_not_json", None),
    ]


def test_rejected_deliveries_are_quarantined_once_with_payload(spark, tmp_path):
    deliveries = [(1, RECEIVED_AT, VALID_PAYLOAD), (2, RECEIVED_AT, "<h1>502</h1>")] * 2
    input_dir = write_input_tables(tmp_path / "in", scan_webhook=deliveries)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert ingest_scan_webhooks(spark, input_dir, output_dir).count() == 2
    quarantine_df = spark.read.parquet(
        f"{get_published_dir(spark, output_dir)}/quarantine.parquet"
    )
    assert to_sorted_tuples(quarantine_df) == [
        (2, RECEIVED_AT, "rejected_not_json", "<h1>502</h1>")
    ]
