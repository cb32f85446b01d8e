"""Exactly-once streaming sink for the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barmill.sources.warehouse import Warehouse, TableWrite


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    build_writes: Callable[[DataFrame], list[TableWrite]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch's writes atomically with its batch ID.

    On restart, Spark replays the last batch unless the checkpoint records it as complete. The
    stored batch ID makes this idempotent: batches already committed to the warehouse are skipped.
    """
    checkpoint_key = f"streams/{stream_name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.mark(checkpoint_key, -1):
            warehouse.publish(*build_writes(batch), marks={checkpoint_key: batch_id})

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/{checkpoint_key}")
        .trigger(**trigger)
        .start()
    )
