"""Helper for starting checkpointed, resumable streaming queries."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from navforge.sources.warehouse import CHECKPOINTS, Warehouse


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, storing its checkpoint in the same warehouse as its tables.

    ``every`` is the trigger interval, such as ``"1 minute"``. If unset, the query processes available data and stops.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", warehouse.path(CHECKPOINTS, name)
    ).start()
