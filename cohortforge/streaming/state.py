"""Stateful stream deduplication and state store settings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# State grows with the stream, so keep it on executor disk in RocksDB and upload only each batch's changelog.
_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on ``key``, which must be a non-null integer column.

    There is no watermark because duplicates may arrive months late. Spark does no map-side combine before
    shuffling a stream by key, so each task deduplicates locally first to prevent skew from a hot key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
