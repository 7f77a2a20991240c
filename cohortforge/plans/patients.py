"""A merge-on-read table of each patient's latest cleaned entry, updated incrementally with each delivery.

Each delivery appends its latest entries as a delta, and readers resolve the latest entry per patient. To keep reads
cheap, deltas are compacted into one when there are too many, or into a new snapshot once they exceed a fraction of
the current snapshot's size. Delta paths are keyed by the snapshot and compacted delta they follow, so compaction
takes effect atomically and superseded deltas are never listed again.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.clinical import CLINICAL_COLUMNS, CLINICAL_TYPES, ONSET_COLUMNS
from cohortforge.operators.cleaning import Vocabulary, clean
from cohortforge.operators.frames import literal_table, lookup_table
from cohortforge.operators.ordering import with_row_number, top_per_group
from cohortforge.session import run_concurrently, wide_row_codegen
from cohortforge.sources.store import Store, get_version_name

MAX_PIECES = 32
# Rewrite the snapshot only once the deltas exceed this fraction of its size, to bound write amplification.
COMPACTION_RATIO = 0.5

_COLUMNS = (
    "patient_id",
    "edited_at",
    "entry_id",
    "centre_id",
    *ONSET_COLUMNS,
    *CLINICAL_COLUMNS,
)
_SCHEMA = (
    "patient_id bigint, edited_at timestamp, entry_id bigint, centre_id bigint, onset_date string, onset_time string, "
    + ", ".join(f"{name} {sql_type}" for name, sql_type in CLINICAL_TYPES.items())
)


class _TableLayout(NamedTuple):
    """The table's snapshot and delta paths, and the target datasets for the next delta compaction and delivery."""

    snapshot: str
    pieces: list[str]
    folds: str
    deliveries: str

    @classmethod
    def of(cls, store: Store) -> _TableLayout | None:
        if (snapshot_path := store.latest("patients")) is None:
            return None
        compacted_dataset = f"patient_changes/{get_version_name(snapshot_path)}/folded"
        compacted_path = store.latest(compacted_dataset)
        delivery_dataset = f"patient_changes/{get_version_name(snapshot_path)}/after-{get_version_name(compacted_path) or 'snapshot'}"
        return cls(
            snapshot_path,
            [*filter(None, [compacted_path]), *store.versions(delivery_dataset)],
            compacted_dataset,
            delivery_dataset,
        )


def read_patients(store: Store) -> DataFrame:
    """Read the current patient table by merging the snapshot with its deltas.

    Deduplication uses only the key and ordering columns. Full rows are not shuffled as long as the keys of
    superseded entries can be broadcast.
    """
    if (layout := _TableLayout.of(store)) is None:
        return literal_table(store.spark, [], _SCHEMA)
    snapshot_df = store.load("patients", [layout.snapshot], _SCHEMA)
    if not layout.pieces:
        return snapshot_df
    part_dfs = [
        snapshot_df,
        *(
            store.load("patient_changes", [delta_path], _SCHEMA)
            for delta_path in layout.pieces
        ),
    ]
    snapshot_df, *delta_dfs = (
        df.withColumn("part_no", F.lit(part_no)) for part_no, df in enumerate(part_dfs)
    )
    changes_df = reduce(DataFrame.union, delta_dfs)
    join_keys = ["patient_id", "part_no"]
    candidates_df = snapshot_df.join(
        changes_df.select("patient_id"), "patient_id", "left_semi"
    ).unionByName(changes_df)
    # The snapshot and each delta have at most one row per patient, so the window partitions are small.
    superseded_df = (
        with_row_number(candidates_df, ["patient_id"], [*_newest_first(), "part_no"])
        .filter("rank_no > 1")
        .select(join_keys)
    )
    return (
        snapshot_df.unionByName(changes_df)
        .join(lookup_table(superseded_df), join_keys, "left_anti")
        .selectExpr(*_COLUMNS)
    )


def merge_delivery(
    store: Store, name: str, entries: DataFrame, vocabulary: Vocabulary
) -> None:
    """Clean the raw ``entries`` and upsert them into the patient table, keeping the latest entry per patient.

    Entries are ranked by ``edited_at`` descending (nulls last), then ``entry_id`` descending, so the merge is
    idempotent and deliveries can arrive in any order. Replaying a completed delivery writes nothing.
    Entries with a null ``patient_id`` are quarantined under ``name``.
    """
    checksum = (
        F.sum(F.xxhash64(*entries.columns).cast("decimal(38, 0)"))
        .cast("string")
        .alias("checksum")
    )
    with wide_row_codegen(store.spark):
        fingerprint = (
            entries.agg(F.count("*").alias("n_rows"), checksum).first().asDict()
        )
        if store.read_note(f"delivery_receipts/{name}") == fingerprint:
            return
        latest_df = clean(
            _get_latest_entries(entries.filter("patient_id IS NOT NULL")), vocabulary
        )
        run_concurrently(
            store.spark,
            lambda: store.write(
                f"entries_without_patient/{name}", entries.filter("patient_id IS NULL")
            ),
            lambda: _append_changes(store, latest_df),
        )
        store.write_note(f"delivery_receipts/{name}", fingerprint)


def _append_changes(store: Store, changes_df: DataFrame) -> None:
    if (layout := _TableLayout.of(store)) is None:
        store.write("patients", changes_df)
        return
    delta_paths = [*layout.pieces, store.write(layout.deliveries, changes_df)]
    if sum(map(store.size, delta_paths)) > COMPACTION_RATIO * store.size(
        layout.snapshot
    ):
        store.write("patients", read_patients(store))
    elif len(delta_paths) > MAX_PIECES:
        store.write(
            layout.folds,
            _get_latest_entries(store.load("patient_changes", delta_paths, _SCHEMA)),
        )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return top_per_group(entries, ["patient_id"], _newest_first(), 1).selectExpr(
        *_COLUMNS
    )


def _newest_first() -> list[Column]:
    return [F.desc_nulls_last("edited_at"), F.desc("entry_id")]
