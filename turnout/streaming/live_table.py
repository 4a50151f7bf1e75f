"""Base class for streaming jobs: checkpointing, an output table and exactly-once updates.

Events can arrive days late and none may be dropped, so no job uses a watermark. Jobs that need
history keep it in Parquet, which scales cheaply, rather than in executor state.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from turnout.sources.scratch import scratch_scope
from turnout.sources.tables import AppendOnlyTable, UpsertTable


class StreamingTable(ABC):
    """A table under ``output`` that is maintained by a streaming query.

    Each micro-batch is published as version ``batch_id + 1``; version 0 is reserved for seed
    data. A replayed batch is a no-op if its version is already published, so restarting on the
    same ``output`` neither loses nor duplicates rows.
    """

    output_mode = "append"

    def __init__(self, output: str, table: AppendOnlyTable | UpsertTable):
        self.output = output
        self.table = table

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame to process. Defaults to the single input stream."""
        (stream,) = streams
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent for a given version."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"30 seconds"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the updated table."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            self.absorb(batch, batch_id + 1)
