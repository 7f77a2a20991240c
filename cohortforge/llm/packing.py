"""Pack document pieces into training sequences using best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece lengths, assuming no
attention across pieces). Pieces are assigned in descending length order, each to the sequence with the best weighted
score among those that satisfy all three limits.

The first pass packs pieces within their existing partitions, and its full sequences are final. Only the remaining
pieces, usually under 10% of the tokens, are shuffled and repacked across the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.errors import UsageError
from cohortforge.llm.memory import SMALL_ARROW_BATCH_CONF, release_memory
from cohortforge.session import materialize, unless_set

_PIECES_PER_BATCH = 512


@dataclass(frozen=True)
class PackingSettings:
    """Sequence capacities and best-fit scoring options.

    ``max_attention`` defaults to the cost of a single full-length piece. Remaining capacity and demand are normalised
    by the capacities, with ``weights`` for tokens, documents and attention. The ``score`` "norm" minimises the capacity
    left after placement, and "dot" minimises the dot product of demand and remaining capacity. The default weights
    favour fewer sequences: the document and attention capacities only break near-ties.

    A task holds about ``pool_pieces`` pieces at a time. Larger pools reduce shuffle volume but need more memory.
    """

    max_tokens: int = 1024
    max_documents: int = 128
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    score: Literal["norm", "dot"] = "norm"
    pool_pieces: int = 8192

    def __post_init__(self):
        if (
            self.capacities().min() < 1
            or self.pool_pieces < 1
            or self.score not in ("norm", "dot")
        ):
            raise UsageError(
                "Capacities and pools must be positive, and the score is 'norm' or 'dot'."
            )

    def capacities(self) -> np.ndarray:
        """Return the token, document and attention capacities of an empty sequence."""
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention])

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits an empty sequence. Longer documents must be split."""
        return min(self.max_tokens, math.isqrt(self.capacities()[2]))


def pack(pieces: DataFrame, packing: PackingSettings = PackingSettings()) -> DataFrame:
    """Assign each piece of ``length`` tokens a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Rows are pooled by position, so a large source or duplicate group cannot cause skew. Existing ``sequence_id`` and
    ``offset`` columns are replaced; others are preserved. Null lengths count as 0, and negative or oversized lengths
    raise an error. Duplicate rows are each packed, and empty input produces empty output.
    """
    piece_structs = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece")
    )
    numbered = piece_structs.withColumn("row_no", F.monotonically_increasing_id())
    schema = numbered.selectExpr("*", "0L AS sequence_id", "0L AS offset").schema
    # Both scans read the same materialized rows in the same order, so they agree on which sequences are full.
    with unless_set(pieces.sparkSession, SMALL_ARROW_BATCH_CONF):
        materialized = materialize(numbered)
        remaining = materialize(
            materialized.mapInArrow(
                partial(_pack_partition, packing=packing, full=False), schema
            )
        )
    fully_packed = materialized.mapInArrow(
        partial(_pack_partition, packing=packing, full=True), schema
    )

    n_pools = max(math.ceil(remaining.count() / packing.pool_pieces), 1)
    pools = remaining.withColumn(
        "pool", F.pmod(F.xxhash64("row_no"), F.lit(n_pools))
    ).groupBy("pool")
    repacked = pools.applyInArrow(
        lambda pool: _pack_pool(pool.sort_by("row_no"), packing)[0], schema
    )
    return fully_packed.union(repacked).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    piece_columns = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return sequences.select("sequence_id", ids, "n_tokens", *piece_columns)


def pack_best_fit(
    lengths: np.ndarray, packing: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and offset in a pool. Ties go to the earliest piece or sequence."""
    if ((lengths < 0) | (lengths > packing.longest_piece)).any():
        raise UsageError(
            f"Every piece must have 0 to {packing.longest_piece} tokens; cut longer ones first."
        )
    capacities = packing.capacities()
    scale = np.array(packing.weights) / capacities.astype(float) ** 2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    order = np.argsort(-lengths, kind="stable")
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)

    # Pieces over half the token limit each need a separate sequence. Those that fill one are excluded from the search.
    n_used = (2 * lengths > packing.max_tokens).sum()
    n_full = (lengths == packing.max_tokens).sum()
    free_capacity = np.tile(capacities, (len(lengths), 1))
    free_capacity[:n_used] -= demands[order[:n_used]]
    sequences[order[:n_used]] = np.arange(n_used)
    free_tokens = free_capacity[:, 0].astype(np.int32)

    for piece in order[n_used:].tolist():
        demand = demands[piece]
        candidates = n_full + np.flatnonzero(
            free_tokens[n_full:n_used] >= int(demand[0])
        )
        residual = free_capacity[candidates] - demand
        fits = (residual[:, 1] >= 0) & (residual[:, 2] >= 0)
        if fits.any():
            scores = (
                residual * residual
                if packing.score == "norm"
                else (residual + demand) * demand
            ) @ scale
            target = candidates[np.where(fits, scores, np.inf).argmin()]
        else:
            target, n_used = n_used, n_used + 1
        sequences[piece], offsets[piece] = (
            target,
            packing.max_tokens - free_tokens[target],
        )
        free_capacity[target] -= demand
        free_tokens[target] = free_capacity[target, 0]
    return sequences, offsets


def _pack_partition(
    batches: Iterable[pa.RecordBatch], *, packing: PackingSettings, full: bool
) -> Iterator[pa.RecordBatch]:
    """Pack each pool in a partition. Yield the pieces of full sequences if ``full`` is true, otherwise the rest."""
    for pool in _iter_pools(batches, packing.pool_pieces):
        packed, in_full_sequence = _pack_pool(pool, packing)
        yield from packed.filter(in_full_sequence == full).to_batches(_PIECES_PER_BATCH)
        del pool, packed
    release_memory()


def _iter_pools(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield tables of ``size`` rows followed by any remainder, regardless of batch boundaries."""
    pending_batches = []
    for batch in batches:
        buffer = pa.Table.from_batches([*pending_batches, batch])
        while buffer.num_rows >= size:
            yield buffer[:size]
            buffer = buffer[size:]
        pending_batches = buffer.to_batches() if buffer.num_rows else []
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _pack_pool(pool: pa.Table, packing: PackingSettings) -> tuple[pa.Table, np.ndarray]:
    """Return the packed pool and a mask of pieces in full sequences. A sequence's id is its first ``row_no``."""
    lengths = (
        pc.struct_field(pool["piece"], "length")
        .cast(pa.int64())
        .fill_null(0)
        .to_numpy()
    )
    sequences, offsets = pack_best_fit(lengths, packing)
    sequence_ids = pool["row_no"].take(
        np.unique(sequences, return_index=True)[1][sequences]
    )
    columns = {
        "piece": pool["piece"],
        "row_no": pool["row_no"],
        "sequence_id": sequence_ids,
        "offset": offsets,
    }
    return (
        pa.table(columns),
        np.bincount(sequences, lengths)[sequences] == packing.max_tokens,
    )
