"""Run a streaming query that writes to a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.maintenance.erasure import exclude_erased_users
from playmart.session import scratch_scope
from playmart.warehouse import Table, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains the `result` table.

    Checkpoints are stored in the warehouse under the job's name. After a failure Spark replays the
    last micro-batch, and tables that already committed it skip the write. If `result` is dropped,
    for example by a reset, the stream restarts from the beginning. Erased users' rows are excluded.

    Attributes:
        prepare: The streaming transformation. Its filters and projections are pushed down to the
            file scan.
        store: Writes one prepared micro-batch. Must write each table at most once.
    """

    name: str
    result: Table
    prepare: Callable[[DataFrame], DataFrame]
    store: Callable[[Warehouse, DataFrame], None]
    output_mode: str = "append"

    def start(
        self, stream: DataFrame, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every `interval`. If omitted, process available data and stop."""
        generation = warehouse.generation(self.result)
        checkpoint_name = f"{self.name}-{generation}" if generation else self.name

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(warehouse.spark):
                filtered_batch = exclude_erased_users(warehouse, batch)
                self.store(
                    warehouse.once(f"stream {checkpoint_name}", batch_id),
                    filtered_batch,
                )

        warehouse.create(self.result)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{warehouse.location}/_streams/{checkpoint_name}"
            )
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, stream: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Process all new data since the last checkpoint and return the result table."""
        self.start(stream, warehouse).awaitTermination()
        return warehouse.read(self.result)
