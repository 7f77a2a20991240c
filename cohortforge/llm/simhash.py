"""Near-duplicate detection with SimHash (Charikar, 2002), grouping documents by fingerprint Hamming distance."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.components import connected_components
from cohortforge.llm.corpus import keep_documents, text_hash, exclude_documents
from cohortforge.llm.hamming_trie import FINGERPRINTS_PER_TASK, find_spanning_edges
from cohortforge.llm.text_blocks import (
    TextBlock,
    lengths_to_offsets,
    make_block_udf,
    segment_positions,
)
from cohortforge.operators.frames import MAX_BROADCAST_BYTES, lookup_table
from cohortforge.session import materialize


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters: ``shingle_words`` words per shingle, matching within Hamming distance ``max_distance``.

    Joins with the group and dropped-row tables use a broadcast up to ``broadcast_bytes`` and a shuffle above that.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    task_fingerprints: int = FINGERPRINTS_PER_TASK
    broadcast_bytes: int = MAX_BROADCAST_BYTES


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a text's 64-bit SimHash by bitwise majority vote over its shingles' XXH64 hashes. Tied bits are 0.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text shorter than the shingle size is treated
    as a single shingle. Text that is null or has no words gets fingerprint 0.
    """
    return make_block_udf(partial(_fingerprints, settings), "bigint")(text)


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Only distinct fingerprints are compared, so exact duplicates add no pairs. Texts that are null or have no words are
    matched like any other. Rows with a null id still connect other rows; ``component_id`` is null only if every id in
    the component is null. Other columns are ignored, and empty input gives empty output.
    """
    return _with_representatives(documents, settings).selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups``, keeping only the row with the smallest id, unchanged.

    Null ids sort last. Ties are broken by text hash, and identical rows are reduced to one copy.
    """
    duplicates_df = _with_representatives(documents, settings).filter("n_rows > 1")
    key_counts_df = materialize(
        duplicates_df.groupBy(
            "doc_id", "text_hash", (_dedup_sort_key() == F.col("leader")).alias("leads")
        ).count()
    )
    deduplicated_df = exclude_documents(
        documents,
        key_counts_df.filter("NOT leads OR count > 1"),
        settings.broadcast_bytes,
    )
    repeated_representatives_df = key_counts_df.filter("leads AND count > 1")
    if repeated_representatives_df.count() == 0:
        return deduplicated_df
    return deduplicated_df.union(
        keep_documents(
            documents, repeated_representatives_df, settings.broadcast_bytes
        ).dropDuplicates(["doc_id", "text"])
    )


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def _with_representatives(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's keys and fingerprint with its group's representative (``leader``) and size (``n_rows``)."""
    fingerprints_df = materialize(
        documents.select(
            "doc_id", text_hash(), fingerprint("text", settings).alias("fingerprint")
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(_dedup_sort_key()).alias("least"), F.count("*").alias("n")
        )
    )
    roots_df = connected_components(
        find_spanning_edges(
            distinct_df, settings.max_distance, settings.task_fingerprints
        )
    )
    components_df = roots_df.union(
        roots_df.select(F.col("root").alias("node"), "root").distinct()
    ).toDF("fingerprint", "root")

    lookup = partial(lookup_table, max_bytes=settings.broadcast_bytes)
    duplicates_df = distinct_df.join(
        lookup(components_df), "fingerprint", "left"
    ).filter("root IS NOT NULL OR n > 1")
    duplicates_df = materialize(
        duplicates_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups_df = duplicates_df.groupBy("root").agg(
        F.min("least").alias("leader"), F.sum("n").alias("n_rows")
    )
    representatives_df = duplicates_df.join(lookup(groups_df), "root").select(
        "fingerprint", "leader", "n_rows"
    )
    singleton_defaults = {
        "leader": F.coalesce("leader", _dedup_sort_key()),
        "n_rows": F.coalesce("n_rows", F.lit(1)),
    }
    return fingerprints_df.join(
        lookup(representatives_df), "fingerprint", "left"
    ).withColumns(singleton_defaults)


def _fingerprints(settings: SimHashSettings, block: TextBlock) -> pa.Array:
    words = block.split()
    data, offsets = words.spaced()
    shingle_sizes = np.minimum(words.counts, settings.shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - shingle_sizes + 1, 0)
    first_word_idx = words.bounds[:-1].repeat(n_shingles) + segment_positions(
        n_shingles
    )
    spans = map(
        slice,
        memoryview(offsets[first_word_idx]),
        memoryview(offsets[first_word_idx + shingle_sizes.repeat(n_shingles)] - 1),
    )
    shingles = map(data.tobytes().lower().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)),
        np.uint64,
        len(first_word_idx),
    )

    fingerprints = np.zeros(len(block), np.uint64)
    nonempty_idx = np.flatnonzero(n_shingles)
    starts = lengths_to_offsets(n_shingles)[nonempty_idx]
    majority_threshold = n_shingles[nonempty_idx] // 2
    for bit in range(32):
        # Count two bit positions per sum: `bit` in the low 32 bits and `bit + 32` in the high 32 bits.
        counts = np.add.reduceat(hashes >> bit & 0x1_0000_0001, starts)
        low_bit = (counts & 0xFFFF_FFFF) > majority_threshold
        high_bit = (counts >> 32) > majority_threshold
        fingerprints[nonempty_idx] |= (
            high_bit.astype(np.uint64) << 32 | low_bit
        ) << bit
    return pa.array(fingerprints.view(np.int64))
