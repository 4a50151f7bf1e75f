"""The declared schemas of all input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_TEXT = StringType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TICKET_LINE_COLUMNS = {
    "ticket_line_id": _LONG,
    "transaction_id": _LONG,
    "product_id": _LONG,
    "product_type": _TEXT,
    "status": _LONG,
    "operation": _LONG,
    "price": _DOUBLE,
    "purchaser_fan_id": _LONG,
    "category_label": _TEXT,
    "category_canonical": _TEXT,
    "ticket_identifier": _TEXT,
}

# The seven source tables from the ticketing, turnstile, point-of-sale and CRM systems.
CLUB_TABLE_SCHEMAS = {
    "product_catalogue": _build_schema(
        product_id=_LONG, product_name=_TEXT, product_type=_TEXT, product_date=_TEXT
    ),
    "fan": _build_schema(fan_id=_LONG, email=_TEXT),
    "ticket_transaction": _build_schema(
        transaction_id=_LONG, status=_LONG, price=_DOUBLE, payment_date=_TEXT
    ),
    "ticket_line": _build_schema(**_TICKET_LINE_COLUMNS),
    "ticket_transfer": _build_schema(
        ticket_line_id=_LONG,
        product_id=_LONG,
        from_fan_id=_LONG,
        to_fan_id=_LONG,
        transferred_at=_TEXT,
    ),
    "access_scan": _build_schema(
        scan_id=_LONG,
        product_id=_LONG,
        ticket_identifier=_TEXT,
        scanned_at=_TEXT,
        gate=_TEXT,
    ),
    "cashless_transaction": _build_schema(
        cashless_id=_LONG,
        product_id=_LONG,
        order_reference=_TEXT,
        status=_TEXT,
        action=_TEXT,
        value_cents=_LONG,
        occurred_at=_TEXT,
    ),
}

# The club tables, the two feeds that update them, and next season's renewal outcomes.
SCHEMAS = {
    **CLUB_TABLE_SCHEMAS,
    "scan_webhook": _build_schema(delivery_id=_LONG, received_at=_TIME, payload=_TEXT),
    "ticket_line_change": _build_schema(
        change_id=_LONG, changed_at=_TIME, change_type=_TEXT, **_TICKET_LINE_COLUMNS
    ),
    "renewal_outcome": _build_schema(fan_id=_LONG, renewed=IntegerType()),
}

# ticket_transfer is the only club table without a primary key.
PRIMARY_KEYS = {
    name: schema.names[0]
    for name, schema in CLUB_TABLE_SCHEMAS.items()
    if name != "ticket_transfer"
}

# Non-key columns that must not be null.
REQUIRED_COLUMNS = {
    "product_catalogue": ("product_name", "product_type", "product_date")
}

# Each table's timestamp column, stored as a free-form string.
TIME_COLUMNS = {
    "ticket_transaction": "payment_date",
    "access_scan": "scanned_at",
    "cashless_transaction": "occurred_at",
    "ticket_transfer": "transferred_at",
}
