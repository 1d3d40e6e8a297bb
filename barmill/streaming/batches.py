"""Start streaming queries that merge micro-batches into tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barmill.sources.parquet_table import Batch

# Spark sets this local property on the micro-batch thread. The query ID is stable for the life of a checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_merge_stream(
    stream: DataFrame,
    merge_batch: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``merge_batch`` on each micro-batch, resuming from ``checkpoint``. A restart may replay the last batch.

    The query processes all available data and stops, unless given a trigger interval such as ``every="1 minute"``.
    """

    def process_batch(rows: DataFrame, batch_number: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        if not query_id:
            raise RuntimeError(
                "Spark didn't name the stream, so a repeated batch couldn't be told from a new one."
            )
        merge_batch(rows, Batch(query_id, batch_number))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
