"""Validate JSON webhook payloads from the newer turnstiles against the scan schema."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.frames import latest_per_key, with_expensive_columns
from turnout.functions.json_text import normalize_json_object
from turnout.sources.schemas import SCHEMAS

# Ordering columns that determine the latest delivery of a scan.
DELIVERY_ORDER = ["received_at", "delivery_id"]

_SCAN = SCHEMAS["access_scan"]
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unread",
}


def validate_deliveries(webhooks: DataFrame) -> DataFrame:
    """Return each delivery's ``outcome``, with typed scan fields if accepted or the payload if not.

    Fields are parsed as variants to preserve their JSON type: ``"5"``, ``5.0`` and ``5`` differ.
    Spark's parser fails on some valid JSON, such as very deep nesting, so the few payloads that it
    cannot parse go through a strict fallback parser. Replayed deliveries are not deduplicated here.
    """
    payload = F.col("payload")
    fields = F.col("members")
    fallback_json = F.col("reread")
    variant_schema = ", ".join(f"{name} variant" for name in _SCAN.names)
    parsed = with_expensive_columns(
        webhooks,
        members=_parse_json(payload, variant_schema),
        envelope=_parse_with_sentinels(payload),
    )
    is_parsed = (
        _is_single_json_object(F.col("envelope"), payload) & fields["_unread"].isNull()
    )
    parsed = with_expensive_columns(
        parsed, reread=normalize_json_object(F.when(~is_parsed, payload), _SCAN.names)
    )
    parsed = parsed.withColumn(
        "members",
        F.when(is_parsed, fields).otherwise(_parse_json(fallback_json, variant_schema)),
    )

    def has_type(name: str, *types: str) -> Column:
        return F.coalesce(F.schema_of_variant(fields[name]), F.lit("VOID")).isin(*types)

    type_checks = [
        has_type(f.name, "VOID", f.dataType.simpleString().upper()) for f in _SCAN[1:]
    ]
    rejection_reason = (
        F.when(fields.isNull(), "rejected_not_json")
        .when(~has_type("scan_id", "BIGINT"), "rejected_no_scan_id")
        .when(~reduce(and_, type_checks), "rejected_bad_field")
    )

    is_valid = F.isnull("fault")
    scan_columns = {
        f.name: F.when(is_valid, fields[f.name].try_cast(f.dataType)) for f in _SCAN
    }
    no_identifier_outcome = F.when(
        scan_columns["ticket_identifier"].isNull(), "accepted_no_identifier"
    )
    return with_expensive_columns(parsed, fault=rejection_reason).select(
        "delivery_id",
        "received_at",
        F.coalesce("fault", no_identifier_outcome, F.lit("accepted")).alias("outcome"),
        *[value.alias(name) for name, value in scan_columns.items()],
        F.when(~is_valid, payload).alias("payload"),
    )


def get_accepted_deliveries(validated: DataFrame) -> DataFrame:
    """Return the deliveries that contain a valid scan."""
    return validated.filter(F.isnotnull("scan_id")).drop("payload")


def get_rejected_deliveries(validated: DataFrame) -> DataFrame:
    """Return the distinct rejected deliveries with their rejection reason and raw payload."""
    rejected = validated.filter(F.isnull("scan_id"))
    return rejected.select(
        "delivery_id", "received_at", "outcome", "payload"
    ).distinct()


def get_latest_scans(validated: DataFrame) -> DataFrame:
    """Return the latest accepted delivery for each scan."""
    return latest_per_key(
        get_accepted_deliveries(validated), ["scan_id"], DELIVERY_ORDER
    )


def with_change_status(current: DataFrame, original: DataFrame) -> DataFrame:
    """Mark each current scan as inserted, updated or unchanged relative to ``original``."""
    scan_values = F.struct(*_SCAN.names[1:])
    change_status = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == scan_values, "unchanged")
        .otherwise("updated")
    )
    joined = current.join(
        original.select("scan_id", scan_values.alias("before")), "scan_id", "left"
    )
    return joined.select(*_SCAN.names, change_status.alias("origin"))


def _parse_json(json_text: Column, schema_ddl: str) -> Column:
    """Parse the fields in ``schema_ddl``, using ``_unread`` as the corrupt record column."""
    return F.from_json(json_text, f"{schema_ddl}, _unread string", _STRICT_JSON_OPTIONS)


def _sentinel_hash(json_text: Column) -> Column:
    return F.xxhash64(json_text).cast("string")


def _parse_with_sentinels(json_text: Column) -> Column:
    """Parse the text as the middle element of an array, between two sentinels holding its hash.

    Spark stops parsing after one JSON value and ignores trailing content. Wrapping the text forces
    the parser to continue to the closing sentinel, and a payload cannot forge its own hash.
    """
    sentinel = F.concat(F.lit('{"seal":"'), _sentinel_hash(json_text), F.lit('"}'))
    envelope = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        json_text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return _parse_json(envelope, "items array<struct<seal: string>>")


def _is_single_json_object(envelope: Column, json_text: Column) -> Column:
    opening, content, closing = (F.get(envelope["items"], index) for index in range(3))
    sentinels_match = (opening["seal"] == _sentinel_hash(json_text)) & (
        closing["seal"] == opening["seal"]
    )
    return (
        sentinels_match.eqNullSafe(True)
        & content.isNotNull()
        & envelope["_unread"].isNull()
    )
