"""Scan and ticket line tables upserted from their change feeds.

Each row records the message that produced it, and deleted lines are kept as tombstones, so an
out-of-order message never overwrites a newer one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.operators import changes, webhooks
from turnout.operators.resolution import LINE_KEY
from turnout.sources.schemas import SCHEMAS
from turnout.sources.scratch import materialize
from turnout.sources.tables import UpsertTable
from turnout.streaming.live_table import StreamingTable


class ScanUpsertTable(StreamingTable):
    """The scan table, seeded from ``scans`` and upserted from the stream of webhook messages."""

    _REJECTED = (
        "delivery_id long, received_at timestamp_ntz, outcome string, payload string"
    )

    def __init__(self, spark: SparkSession, output: str, scans: DataFrame):
        delivery_fields = [
            SCHEMAS["scan_webhook"][name] for name in webhooks.DELIVERY_ORDER
        ]
        schema = StructType([*SCHEMAS["access_scan"], *delivery_fields])
        super().__init__(
            output, UpsertTable(spark, f"{output}/scans", schema, ["scan_id"])
        )
        self.quarantine = UpsertTable(
            spark, f"{output}/quarantine", self._REJECTED, ["delivery_id"]
        )
        self.table.seed(_add_missing_columns(scans, schema))

    def absorb(self, batch: DataFrame, version: int | None = None) -> None:
        validated = materialize(webhooks.validate_deliveries(batch))
        self.quarantine.upsert(webhooks.get_rejected_deliveries(validated), version)
        self.table.upsert_newer(
            webhooks.get_accepted_deliveries(validated),
            webhooks.DELIVERY_ORDER,
            version,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*SCHEMAS["access_scan"].names)


class TicketLineUpsertTable(StreamingTable):
    """The ticket line table, seeded from ``lines`` and upserted from the change feed.

    Update a given ``output`` either by calling ``absorb`` or from a stream, not both: the two
    number their versions independently.
    """

    def __init__(self, spark: SparkSession, output: str, lines: DataFrame):
        schema = SCHEMAS["ticket_line_change"]
        quarantine_schema = StructType(list(schema)).add("reason", "string")
        super().__init__(
            output, UpsertTable(spark, f"{output}/lines", schema, LINE_KEY)
        )
        self.quarantine = UpsertTable(
            spark, f"{output}/quarantine", quarantine_schema, ["change_id"]
        )
        self.table.seed(_add_missing_columns(lines, schema))

    def absorb(self, batch: DataFrame, version: int | None = None) -> None:
        self.quarantine.upsert(changes.find_invalid_changes(batch), version)
        self.table.upsert_newer(
            changes.filter_valid_changes(batch), changes.CHANGE_ORDER, version
        )

    def read(self) -> DataFrame:
        return changes.drop_deleted_lines(self.table.read())


def _add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    missing_columns = [name for name in schema.names if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
