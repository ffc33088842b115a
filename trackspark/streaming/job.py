"""Base class for streaming jobs.

Each job reads with ``readStream``, applies ``transform`` and writes to warehouse tables with
``foreachBatch``. Every micro-batch has its own write label, so committed writes are skipped when
Spark replays it after a failure.

Frames can arrive days late and must still be counted exactly once, so a watermark cannot safely
evict deduplication state. State that grows with every position is therefore stored in tables,
from which each micro-batch reads only the affected matches and time ranges, in a few directories.
Spark's state store is used where the state is no larger than the result.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trackspark.schemas import TRACKING_FRAMES, TableSpec
from trackspark.sources.scratch import Scratch
from trackspark.sources.tables import FILES_PER_BATCH, stream_table
from trackspark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Spark local property holding the streaming query ID, which is stable across restarts.
QUERY_ID = "sql.streaming.queryId"
# Number of uncompacted batches that triggers incremental compaction of a table.
FOLD_AFTER = 16


class StreamJob(ABC):
    """Incrementally updates the ``target`` warehouse table from a stream of ``source`` rows."""

    source: TableSpec = TRACKING_FRAMES
    target: TableSpec
    quarantines: tuple[TableSpec, ...] = ()
    output_mode = "append"

    def __init__(
        self,
        input_dir: str,
        warehouse: Warehouse,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self.spark = warehouse.spark
        self.input_dir = input_dir
        self.files_per_batch = files_per_batch
        self.warehouse = warehouse
        self.table = warehouse.table(self.target)

    def written_tables(self) -> tuple[TableSpec, ...]:
        return (self.target, *self.quarantines)

    def open(self) -> DataFrame:
        """Return a streaming DataFrame over the input directory."""
        return stream_table(
            self.spark, self.input_dir, self.source, self.files_per_batch
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. Columns not used here are pruned from the file scan."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, scratch: Scratch, label: str) -> None:
        """Write one micro-batch of the transformed stream to the output tables."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        If ``every`` is a trigger interval such as ``"30 seconds"``, the query keeps polling for
        input. Otherwise it processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint = self.warehouse.root / "_checkpoints" / self.target.name
        return (
            self.transform(self.open())
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .option("checkpointLocation", checkpoint.path)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the target table."""
        self.start().awaitTermination()
        return self.table.read()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = f"{self.spark.sparkContext.getLocalProperty(QUERY_ID)}-{batch_id}"
        for table in map(self.warehouse.table, self.written_tables()):
            # Incremental compaction discards labels, which a replay needs to stay idempotent.
            if not table.holds(label):
                table.fold(FOLD_AFTER)
        with Scratch(self.spark) as scratch:
            self.apply(batch, scratch, label)
        log.info("%s: finished micro-batch %d", self.target.name, batch_id)
