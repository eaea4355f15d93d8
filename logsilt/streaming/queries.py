"""Start streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_uri: str,
    trigger_seconds: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch. A batch may be replayed after a crash.

    Without ``trigger_seconds``, the query processes all available data and then stops.
    """
    trigger = (
        {"processingTime": f"{trigger_seconds} seconds"}
        if trigger_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_uri).start()
