"""Test running the study pipeline end to end, job by job, and resuming after an interruption."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from cohortforge.errors import MissingDatasetError, UsageError
from cohortforge.plans import cohorts, intake, quality, reporting, study
from cohortforge.plans.sql import load_statement
from cohortforge.sources.store import Store
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)


def test_full_study_matches_jobs_run_individually(spark, tiny_dir, store):
    full_summary = collect_by_key(study.full_study_run(spark, tiny_dir), "dataset")
    ready_rows = collect_rows(cohorts.prepare_registry(spark, tiny_dir))
    is_test = [
        (row["onset_year"] or 0) > 2022
        for row in ready_rows
        if row["mrs90"] is not None
    ]
    assert {name: row["n_rows"] for name, row in full_summary.items()} == {
        "clean": len(read_stored_rows(tiny_dir, "registry_raw")),
        **dict.fromkeys(["valid", "validated", "ready", "split"], len(ready_rows)),
        "train": is_test.count(False),
        **dict.fromkeys(["test", "test_predictions"], is_test.count(True)),
        "baseline_smd": 47,
    }
    assert {
        name for name, row in full_summary.items() if row["roc_auc"] is not None
    } == {"train", "test"}

    jobs = (*study.DEFAULT_JOBS, "calibration", "reporting")
    for job in jobs:
        study.run_study(store, tiny_dir, [job])
    assert_same_rows(
        collect_rows(study.study_summary(store)), list(full_summary.values())
    )
    assert_same_rows(collect_rows(store.read("ready")), ready_rows)
    test_auc = store.read("calibration_metrics").filter("dataset = 'test'").first().auc
    assert test_auc == pytest.approx(full_summary["test"]["roc_auc"])
    resume_actions = study.run_study(store, tiny_dir, jobs, resume=True)
    assert set(resume_actions.values()) == {"reused"}

    report = {
        int(sheet.partition("_")[0]): df
        for sheet, df in store.read_bundle("study_report").items()
    }
    assert [report[sheet_no].count() for sheet_no in range(1, 11)] == [
        6,
        3,
        93,
        96,
        8,
        3,
        4,
        3,
        30,
        4,
    ]
    assert_same_rows(
        collect_rows(report[1]), collect_rows(reporting.cohort_flow(spark, tiny_dir))
    )
    assert {row.n for row in report[8].collect()} == {full_summary["test"]["n_rows"]}
    importances = [
        row.mean_abs_contribution for row in report[9].orderBy("rank_no").collect()
    ]
    assert importances == sorted(importances, reverse=True)


def test_study_learns_synthetic_signal_and_preserves_duplicate_entries(
    spark, invented_dir
):
    summary = collect_by_key(study.full_study_run(spark, invented_dir), "dataset")
    ready_rows = run_sql(invented_dir, load_statement("prepare_registry")).to_pylist()
    assert (
        summary["split"]["n_rows"]
        == len(ready_rows)
        > len({row["entry_id"] for row in ready_rows})
    )
    assert summary["train"]["n_rows"] + summary["test"]["n_rows"] == sum(
        row["mrs90"] is not None for row in ready_rows
    )
    assert summary["test"]["roc_auc"] > 0.75


def test_interrupted_run_resumes_without_raw_registry(spark, tiny_dir, store):
    reference_store = Store(spark)
    study.run_study(reference_store, tiny_dir, study.COHORT_STAGES)
    study.run_study(store, tiny_dir, ["clean", "valid"])
    Path(
        store.write("validated", reference_store.read("validated").limit(10)),
        "_SUCCESS",
    ).unlink()

    actions = study.run_study(
        store, "/no/such/folder", study.COHORT_STAGES, resume=True
    )
    assert list(actions.values()) == ["reused", "reused", "built", "built", "built"]
    summary = collect_by_key(study.stage_summary(store, actions), "stage_name")
    for name in study.COHORT_STAGES:
        assert_same_rows(
            collect_rows(store.read(name)), collect_rows(reference_store.read(name))
        )
        assert summary[name]["n_rows"] == reference_store.read(name).count()
    assert set(
        study.run_study(
            store, "/no/such/folder", study.COHORT_STAGES, resume=True
        ).values()
    ) == {"reused"}


def test_stored_cleaning_log_matches_standalone_report(spark, tiny_dir, store):
    study.run_study(store, tiny_dir, ["clean", "cleaning_log"])
    report_df = intake.cleaning_log(spark, tiny_dir)
    assert_same_rows(
        collect_rows(store.read("cleaning_log", report_df.schema)),
        collect_rows(report_df),
    )
    assert_same_rows(
        collect_rows(store.read("clean")),
        collect_rows(intake.clean_registry(spark, tiny_dir)),
    )


def test_stage_is_rebuilt_when_upstream_is_newer(tiny_dir, store):
    study.run_study(store, tiny_dir, ["clean", "valid"])
    study.run_study(store, tiny_dir, ["clean"])
    assert study.run_study(store, tiny_dir, ["clean", "valid"], resume=True) == {
        "clean": "reused",
        "valid": "built",
    }


def test_standalone_jobs_on_same_store_do_not_invalidate_stages(spark, tiny_dir, store):
    study.run_study(store, tiny_dir, study.COHORT_STAGES)
    for standalone_job in (
        quality.exclude_invalid_cases,
        quality.validate_and_fix,
        cohorts.temporal_split,
    ):
        standalone_job(spark, tiny_dir, store)
    assert set(
        study.run_study(store, tiny_dir, study.COHORT_STAGES, resume=True).values()
    ) == {"reused"}

    actions = study.run_study(
        store, tiny_dir, study.COHORT_STAGES, resume=True, last_train_year=2020
    )
    assert [name for name, action in actions.items() if action == "built"] == ["split"]
    assert (
        store.read("split")
        .filter("split = 'test'")
        .selectExpr("min(onset_year)")
        .first()[0]
        == 2021
    )


def test_externally_written_table_is_not_reused_or_read_downstream(tiny_dir, store):
    study.run_study(store, tiny_dir, ["clean", "valid", "validated"])
    n_rows = store.read("validated").count()
    store.write("valid", store.read("valid").limit(3))
    with pytest.raises(
        UsageError, match="Stage 'valid' did not write the stored valid"
    ):
        study.run_study(store, tiny_dir, ["validated"])
    actions = study.run_study(
        store, tiny_dir, ["clean", "valid", "validated"], resume=True
    )
    assert (
        list(actions.values()) == ["reused", "built", "built"]
        and store.read("validated").count() == n_rows
    )


def test_stage_is_rebuilt_when_source_registry_changes(
    spark, tiny_dir, tmp_path, store
):
    study.run_study(store, tiny_dir, ["clean"])
    other_dir = write_tables(
        spark,
        tmp_path / "other",
        registry_raw=read_stored_rows(tiny_dir, "registry_raw")[:5],
    )
    assert study.run_study(store, other_dir, ["clean"], resume=True) == {
        "clean": "built"
    }


def test_job_raises_on_missing_input_dataset(tiny_dir, store):
    with pytest.raises(MissingDatasetError, match="'split' has no finished version"):
        study.run_study(store, tiny_dir, ["baseline"])


def test_run_study_rejects_unknown_job(tiny_dir, store):
    with pytest.raises(ValueError, match="Unknown jobs: cleening"):
        study.run_study(store, tiny_dir, ["cleening"])
