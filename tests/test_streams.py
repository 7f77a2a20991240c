"""Test exactly-once streaming counts across micro-batches, late duplicates, restarts and batch replays."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest
from cohortforge.operators.cleaning import Vocabulary
from cohortforge.sources.tables import read_stream
from cohortforge.streaming import intake, serving
from cohortforge.streaming.state import STATE_SETTINGS
from tests.support import NAN, moment, table


def run_with_restarts(store, table_name, batches, start_query):
    """Restart the query for each input batch, simulating a crash just before the previous batch was committed."""
    input_dir = f"{store.root}/inbox"
    for rows in batches:
        if commits := sorted(
            Path(store.root).glob("streams/*_progress/commits/[0-9]*")
        ):
            commits[-1].unlink()
            commits[-1].with_name(f".{commits[-1].name}.crc").unlink(missing_ok=True)
        table(store.spark, table_name, rows).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        start_query(
            read_stream(store.spark, input_dir, table_name, files_per_batch=1)
        ).awaitTermination()


def test_export_ingestion_accounts_for_every_record(store):
    # Synthetic files: one with a record for each ingestion outcome, a duplicate of it, and two with no records.
    csv_text = "Scan,IVT given,onset_to_ivt_min,onset_to_puncture_min\nelf,,,\n9,no,99,10\n9,yes,99,10\n9\n"
    files = [
        {"file_id": file_id, "centre_id": 3, "csv_text": content}
        for file_id, content in enumerate([csv_text, None, "Scan\n", csv_text])
    ]
    mappings = {"Scan": "aspects"}, Vocabulary({"elf": "11"})
    run_with_restarts(
        store,
        "export_files",
        [files[:2], files[2:]],
        lambda stream: intake.take_in_exports(stream, *mappings, store),
    )
    assert sorted(intake.read_export_counts(store).collect()) == [
        (0, 3, 4, 1, 2, 1),
        (1, 3, 0, 0, 0, 0),
        (2, 3, 0, 0, 0, 0),
        (3, 3, 4, 1, 2, 1),
    ]
    records_df = (
        store.spark.read.parquet(store.location("streamed_records"))
        .filter("file_id = 3")
        .orderBy("record_no")
    )
    assert [row.reason for row in records_df.collect()] == [
        "aspects_gt10",
        None,
        "ivt_gt_puncture",
        "wrong_cell_count",
    ]


def test_late_entries_are_counted_in_utc_event_month(store, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    common_fields = {"centre_id": 1, "received_at": moment("2024-06-15")}
    january_entry = {
        "entry_id": 1,
        "edited_at": moment("2024-01-31 23:30"),
        **common_fields,
    }
    undated_entry = {"entry_id": 2, "aspects": "11", "nihss_7d": "50", **common_fields}
    late_entry = {"entry_id": 3, "edited_at": moment("2024-01-01"), **common_fields}
    batches = [
        [january_entry, undated_entry, january_entry],
        [late_entry],
        [undated_entry, january_entry],
    ]
    run_with_restarts(
        store,
        "registry_raw",
        batches,
        lambda stream: intake.count_exclusions(stream, Vocabulary(), store),
    )
    assert sorted(store.read("exclusion_counts").collect()) == [
        (1, datetime.date(2024, 1, 1), "kept", 2),
        (1, datetime.date(2024, 6, 1), "aspects_gt10", 1),
    ]
    assert list(Path(store.root).glob("streams/*_progress/state/**/*.changelog"))
    assert all(store.spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_model_monitor_counts_each_valid_test_prediction_once(spark, store):
    predictions = [
        (1, 0.5, "test"),
        (0, 0.8, "test"),
        (0, 0.2, "test"),
        (1, 0.9, "train"),
        (2, 0.9, "test"),
        (1, NAN, "test"),
    ]
    rows = [
        {
            "prediction_id": prediction_id,
            "model_id": 4,
            "scored_at": moment("2024-02-29"),
            "y_true": label,
            "y_pred_proba": probability,
            "dataset": dataset,
        }
        for prediction_id, (label, probability, dataset) in enumerate(predictions)
    ]
    models_df = table(spark, "risk_models", [])
    run_with_restarts(
        store,
        "predictions",
        [rows[:2], rows],
        lambda stream: serving.monitor_models(stream, models_df, store),
    )
    expected_metrics = (
        3,
        1,
        1,
        1,
        0,
        pytest.approx(1 / 3),
        pytest.approx(0.5),
        pytest.approx(0.31),
    )
    assert store.read("monthly_performance").collect() == [
        (4, datetime.date(2024, 2, 1), *expected_metrics)
    ]
