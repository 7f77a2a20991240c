"""Streaming sinks that write to the store with exactly-once semantics across restarts.

Without a trigger ``interval``, a query processes the available data and stops; with one, it keeps running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortforge.session import unless_set
from cohortforge.sources.store import Store
from cohortforge.streaming.state import STATE_SETTINGS


def append_rows(
    df: DataFrame,
    store: Store,
    name: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a table. The file sink's metadata log ensures that readers see a replayed batch only once."""
    writer = df.writeStream.format(store.format(name)).option(
        "path", store.location(name)
    )
    return _start_query(
        writer.partitionBy(*partition_by) if partition_by else writer,
        store,
        name,
        interval,
    )


def read_appended(store: Store, name: str, schema: str | None = None) -> DataFrame:
    """Read all committed batches written by ``append_rows``."""
    return store.load(name, [store.location(name)], schema)


def replace_totals(
    aggregates: DataFrame, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    """Write the complete aggregates as a new version after each batch. A replayed batch writes the same result."""
    writer = aggregates.writeStream.outputMode("complete").foreachBatch(
        lambda batch, _: store.write(name, batch)
    )
    return _start_query(writer, store, name, interval)


def _start_query(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session's settings when it starts.
    with unless_set(store.spark, STATE_SETTINGS):
        return configured_writer.option(
            "checkpointLocation", f"{store.location(name)}_progress"
        ).start()
