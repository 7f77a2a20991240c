"""Tests that patient upserts give the same result regardless of delivery batching, order or replays."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortforge.operators.cleaning import Vocabulary
from cohortforge.operators.frames import lookup_table
from cohortforge.plans import patients
from cohortforge.plans.patients import merge_delivery, read_patients
from tests.support import moment, table

LARGE_PATIENT_ID = 5_000_000


def entry(entry_id, patient_id, edited, **fields):
    return {
        "entry_id": entry_id,
        "centre_id": 1,
        "patient_id": patient_id,
        "edited_at": edited and moment(edited),
        **fields,
    }


DELIVERIES = {
    "first": [
        entry(1, 7, "2024-01-01", age="70", mrs90="3"),
        entry(9, -4, None, age="1"),
        entry(3, LARGE_PATIENT_ID, None, age="50"),
    ],
    "second": [
        entry(5, 7, "2024-03-01", age=" 71 "),
        entry(6, None, "2024-03-01"),
        entry(2, -4, "2020-01-01", age="2"),
    ],
    "third": [
        entry(4, 7, "2024-03-01", age="72"),
        entry(8, 7, "2024-02-01", age="73"),
        entry(8, 7, "2024-02-01", age="73"),
    ],
}


def merge(store, *delivery_names):
    for name in delivery_names:
        merge_delivery(
            store,
            name,
            table(store.spark, "registry_raw", DELIVERIES[name]),
            Vocabulary(),
        )


@pytest.mark.parametrize(
    "order", [("first", "second", "third"), ("third", "second", "second", "first")]
)
def test_latest_entry_replaces_entire_row(store, order):
    merge(store, *order)
    rows = (
        read_patients(store).select("patient_id", "entry_id", "age", "mrs90").collect()
    )
    assert sorted(rows) == [
        (-4, 2, 2.0, None),
        (7, 5, 71.0, None),
        (LARGE_PATIENT_ID, 3, 50.0, None),
    ]
    assert [
        row.entry_id for row in store.read("entries_without_patient/second").collect()
    ] == [6]


@pytest.fixture
def large_table(store):
    """Seed the table with patients 0 to 19,999, each with a matching entry ID and hard-to-compress text."""
    column_exprs = {
        "entry_id": "id",
        "patient_id": "id",
        "centre_id": "1L",
        "etiology": "sha2(string(id), 256)",
    }
    entries_df = store.spark.range(20_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    initial_df = table(store.spark, "registry_raw", []).unionByName(
        entries_df, allowMissingColumns=True
    )
    merge_delivery(store, "everyone", initial_df, Vocabulary())


def upsert_entries(store, delivery_name, *entries):
    merge_delivery(
        store, delivery_name, table(store.spark, "registry_raw", entries), Vocabulary()
    )


def count_rows_written(store):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(store.root).rglob("*.parquet")
    )


def read_ages(store):
    rows = read_patients(store).select("patient_id", "age").collect()
    assert len(rows) == len(dict(rows)) >= 20_000
    return {patient_id: age for patient_id, age in rows if age is not None}


def test_upsert_writes_incrementally_and_replay_is_noop(store, large_table):
    corrections = [
        entry(30_000 + patient, patient, "2024-01-01", age="60")
        for patient in (3, 9_999, LARGE_PATIENT_ID)
    ]
    stale_entry = entry(-1, 5, None, age="99")
    for _ in range(2):
        upsert_entries(store, "monday", *corrections, stale_entry)
        assert count_rows_written(store) == 20_004
    assert read_ages(store) == {3: 60, 9_999: 60, LARGE_PATIENT_ID: 60}
    upsert_entries(store, "monday", entry(50_000, 3, "2024-02-01", age="61"))
    assert read_ages(store)[3] == 61


def test_retry_after_uncommitted_receipt_is_idempotent(store, large_table):
    for _ in range(2):
        upsert_entries(store, "monday", entry(30_000, 3, "2024-01-01", age="60"))
        Path(store.latest("delivery_receipts/monday"), "_SUCCESS").unlink()
    assert read_ages(store) == {3: 60}


def test_compacts_deltas_without_rewriting_snapshot(
    store, large_table, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(patients, "MAX_PIECES", 2)
    monkeypatch.setattr(patients, "lookup_table", partial(lookup_table, max_bytes=0))
    for day in range(1, 5):
        upsert_entries(
            store,
            f"day-{day}",
            entry(30_000 + day, day % 3, f"2024-01-0{day}", age=str(day)),
        )
    assert read_ages(store) == {0: 3, 1: 4, 2: 2}
    assert (
        len(
            {
                Path(file).parent
                for file in read_patients(store).inputFiles()
                if "/intake/" in file
            }
        )
        == 3
    )
    assert count_rows_written(store) == 20_007


def test_patient_table_starts_empty(store):
    assert read_patients(store).isEmpty()


def test_read_patients_broadcasts_keys_without_shuffling_rows(
    store, large_table, capsys
):
    upsert_entries(store, "monday", entry(30_000, 3, "2024-01-01", age="60"))
    read_patients(store).explain("formatted")
    plan = capsys.readouterr().out
    assert ") BroadcastExchange\n" in plan and ") Exchange\n" not in plan
    assert read_ages(store) == {3: 60}


def test_keeps_latest_entries_when_broadcast_is_disabled(
    store, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(patients, "lookup_table", partial(lookup_table, max_bytes=0))
    merge(store, "third", "first", "second")
    rows = read_patients(store).select("patient_id", "entry_id", "age").collect()
    assert sorted(rows) == [(-4, 2, 2.0), (7, 5, 71.0), (LARGE_PATIENT_ID, 3, 50.0)]
