"""Cache training data as blocks of NumPy arrays and aggregate over them.

An iterative fit sends its current parameters to the blocks and gets back one array whose size does not
depend on the number of rows. Tasks are stateless, so a lost executor only requires recomputing its blocks
from lineage. For a large cohort, the blocks are stored in the shared scratch directory in balanced partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.session import scratch_table

Batches = Iterable[pa.RecordBatch]

# Maximum number of partial sums combined at each node of the tree aggregation.
_FAN_IN = 16
# With fewer rows per task, scheduling overhead dominates.
ROWS_PER_TASK = 4000
# At or above this many rows per core, partition skew costs a pass more time than task startup.
REPARTITION_MIN_ROWS = 25_000

# Each array is cached and transferred as one compressed binary value. Integers and empty bins compress severalfold.
_SERIALIZED_SCHEMA = "payload binary, n_bytes bigint"
_CODEC = "zstd"


class BlockTable:
    """A table of blocks, each an array of records of ``dtype``."""

    def __init__(self, blocks_df: DataFrame, dtype: np.dtype, n_rows: int):
        self._dtype = dtype
        self._n_rows = n_rows
        self.n_bytes = n_rows * dtype.itemsize
        self._n_tasks = max(
            min(blocks_df.rdd.getNumPartitions(), n_rows // ROWS_PER_TASK), 1
        )
        self._shares = blocks_df.coalesce(self._n_tasks)

    @classmethod
    @contextmanager
    def cached(
        cls,
        df: DataFrame,
        dtype: np.dtype,
        encode: Callable[[pa.RecordBatch, np.ndarray], None],
    ) -> Iterator[BlockTable]:
        """Yield ``df`` as blocks, cached until the context exits. ``encode`` fills one block per Arrow batch."""

        def encode_batches(batches: Batches) -> Batches:
            for batch in batches:
                block = np.zeros(batch.num_rows, dtype)
                encode(batch, block)
                yield _serialize_array(block)

        blocks_df = df.mapInArrow(encode_batches, _SERIALIZED_SCHEMA).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            n_rows = (blocks_df.agg(F.sum("n_bytes")).first()[0] or 0) // dtype.itemsize
            n_cores = df.sparkSession.sparkContext.defaultParallelism
            if n_rows < n_cores * REPARTITION_MIN_ROWS:
                yield cls(blocks_df, dtype, n_rows)
            else:
                with scratch_table(
                    _repartition_round_robin(blocks_df, n_cores)
                ) as scratch_df:
                    blocks_df.unpersist()
                    yield cls(scratch_df, dtype, n_rows)
        finally:
            blocks_df.unpersist()

    @contextmanager
    def changed(
        self, dtype: np.dtype, map_fn: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[BlockTable]:
        """Yield the same records with ``map_fn`` applied per block, kept in a scratch table until the context exits."""
        input_dtype = self._dtype
        blocks_df = self._shares.mapInArrow(
            lambda batches: map(
                _serialize_array, map(map_fn, _coalesce_blocks(batches, input_dtype))
            ),
            _SERIALIZED_SCHEMA,
        )
        with scratch_table(blocks_df) as scratch_df:
            yield BlockTable(scratch_df, dtype, self._n_rows)

    def gathered(self) -> np.ndarray:
        """Collect all records to the driver as one array. The caller must check ``n_bytes`` first."""
        return np.concatenate(
            [
                np.zeros(0, self._dtype),
                *_deserialize_arrays(self._shares.toArrow().to_batches(), self._dtype),
            ]
        )

    def total(
        self, shape: tuple[int, ...], map_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum the results of ``map_fn`` over all blocks using tree aggregation."""
        dtype, n_sums = self._dtype, self._n_tasks
        sums = self._shares.mapInArrow(
            lambda batches: _serialize_sum(
                map(map_fn, _coalesce_blocks(batches, dtype))
            ),
            _SERIALIZED_SCHEMA,
        )
        while n_sums > _FAN_IN:
            n_sums = math.ceil(n_sums / _FAN_IN)
            sums = sums.repartition(n_sums).mapInArrow(
                lambda batches: _serialize_sum(_deserialize_arrays(batches)),
                _SERIALIZED_SCHEMA,
            )
        return sum(
            _deserialize_arrays(sums.toArrow().to_batches()), np.zeros(math.prod(shape))
        ).reshape(shape)

    def rows(
        self, schema: str, flat_map_fn: Callable[[np.ndarray], Iterator[dict]]
    ) -> DataFrame:
        """Build a DataFrame from the dicts of columns that ``flat_map_fn`` yields for each block."""
        dtype = self._dtype

        def flat_map_blocks(batches: Batches) -> Batches:
            for block in _coalesce_blocks(batches, dtype):
                yield pa.concat_batches(
                    [pa.record_batch(columns) for columns in flat_map_fn(block)]
                )

        return self._shares.mapInArrow(flat_map_blocks, schema)


def to_float_array(values: pa.Array) -> np.ndarray:
    """Convert a numeric Arrow column to a float64 array, with nulls as NaN."""
    return values.cast(pa.float64()).to_numpy(zero_copy_only=False)


def to_category_codes(
    values: pa.Array, levels: tuple[str, ...], unknown_code: int, null_code: int
) -> np.ndarray:
    """Encode a string column as indices into ``levels``, using the given codes for unknown values and nulls."""
    indices = pc.index_in(values, pa.array(levels, values.type)).fill_null(unknown_code)
    return pc.if_else(values.is_null(), null_code, indices).to_numpy()


def _repartition_round_robin(blocks_df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition blocks round-robin, in a deterministic order so that sums are reproducible."""
    indexed_df = blocks_df.selectExpr(
        "*",
        "spark_partition_id() AS source",
        "monotonically_increasing_id() AS block_no",
    )
    # The lower 33 bits of block_no are the block's index within its source partition.
    partition_id = F.expr(f"int((source + block_no % {2**33}) % {n_partitions})")
    return (
        indexed_df.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("block_no")
        .select(*blocks_df.columns)
    )


def _serialize_array(array: np.ndarray) -> pa.RecordBatch:
    payload = pa.compress(array.tobytes(), _CODEC, asbytes=True)
    return pa.record_batch({"payload": [payload], "n_bytes": [array.nbytes]})


def _serialize_sum(arrays: Iterable[np.ndarray]) -> Batches:
    """Yield the sum of the arrays as one serialized row, or nothing if the input is empty."""
    total = sum(arrays)
    if isinstance(total, np.ndarray):
        yield _serialize_array(total.astype(float, copy=False))


def _deserialize_arrays(
    batches: Batches, dtype: np.dtype | type = float
) -> Iterator[np.ndarray]:
    for batch in batches:
        for payload, n_bytes in zip(batch["payload"], batch["n_bytes"].to_pylist()):
            yield np.frombuffer(
                pa.decompress(payload.as_buffer(), n_bytes, _CODEC), dtype
            )


def _coalesce_blocks(batches: Batches, dtype: np.dtype) -> Iterator[np.ndarray]:
    """Deserialize a task's blocks, concatenating small ones."""
    buffer = []
    for block in _deserialize_arrays(batches, dtype):
        buffer.append(block)
        if sum(map(len, buffer)) >= ROWS_PER_TASK:
            yield block if len(buffer) == 1 else np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)
