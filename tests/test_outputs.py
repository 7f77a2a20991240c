"""Tests for the side outputs written by the reporting and data quality jobs."""

from __future__ import annotations

import csv
import json
from pathlib import Path

from cohortforge.clinical import REGISTRY_FIELDS
from cohortforge.plans import evaluation, profiles, quality, reporting
from tests.support import (
    assert_same_rows,
    collect_by_key,
    moment,
    collect_rows,
    read_stored_rows,
    write_tables,
)


def read_json_lines(store, dataset):
    return [
        json.loads(line)
        for file in Path(store.latest(dataset)).glob("*.json")
        for line in file.read_text().splitlines()
    ]


def test_exports_violating_records_per_rule(spark, tmp_path, store):
    cases = [
        {
            "record_id": 1,
            "centre_id": 1,
            "aspects": 11.0,
            "onset_to_ivt_min": 90.0,
            "onset_to_puncture_min": 80.0,
        },
        {"record_id": 2, "centre_id": 1, "aspects": 12.0},
        {"record_id": 3, "centre_id": 1, "aspects": 10.0, "patient_id": 5},
    ]
    summary = quality.export_violation_lists(
        spark, write_tables(spark, tmp_path, case_records=cases), store
    ).collect()
    ids_by_rule = {
        rule_dir.name.removeprefix("rule_name="): sorted(
            row["record_id"]
            for file in rule_dir.glob("*.csv")
            for row in csv.DictReader(file.read_text().splitlines())
        )
        for rule_dir in Path(store.latest("violation_lists")).glob("rule_name=*")
    }
    assert ids_by_rule == {
        "aspects_gt10": ["1", "2"],
        "duplicate_patient_id": ["1", "2"],
        "ivt_gt_puncture": ["1"],
    }
    assert len(summary) == 8 and all(
        row.n_offenders == len(ids_by_rule.get(row.rule_name, [])) for row in summary
    )


def test_audit_is_written_standalone_and_in_data_profile(spark, tiny_dir, store):
    n_rows = quality.audit_report(spark, tiny_dir, store).count()
    (audit,), (profile,) = read_json_lines(store, "audit_report"), read_json_lines(
        store, "data_profile"
    )
    assert profile["audit"] == audit and audit.pop("columns") == list(REGISTRY_FIELDS)
    assert sum(map(len, audit.values())) + len(profile["data_quality"]) == n_rows


def test_baseline_table_counts_every_level(spark, tiny_dir, store):
    profiles.baseline_by_split(spark, tiny_dir, store)
    baseline_df = store.read("baseline_table")
    levels_df = baseline_df.filter("kind = 'level'").selectExpr(
        "variable", "int(train_n) + int(test_n) AS n"
    )
    totals_df = levels_df.groupBy("variable").sum()
    assert [total for _, total in totals_df.collect()] == [500] * 16
    assert (
        baseline_df.filter("kind != 'level'").count()
        == store.read("baseline_smd").count()
        == 47
    )


def test_exclude_invalid_cases_is_idempotent(spark, tiny_dir, tmp_path, store):
    valid = collect_rows(quality.exclude_invalid_cases(spark, tiny_dir, store))
    assert min(
        row["rows_left"] for row in read_json_lines(store, "case_exclusion_log")
    ) == len(valid)
    assert_same_rows(
        collect_rows(
            quality.exclude_invalid_cases(
                spark, write_tables(spark, tmp_path, case_records=valid)
            )
        ),
        valid,
    )


def test_report_bundle_is_reproducible(spark, each_tiny_dir, store):
    first, second = (
        collect_by_key(reporting.report_bundle(spark, each_tiny_dir, store), "sheet")
        for _ in range(2)
    )
    assert first == second and [row["sheet_no"] for row in first.values()] == list(
        range(1, 11)
    )
    for sheet, report in (
        ("1_cohort_flow", reporting.cohort_flow),
        ("10_dca_summary", evaluation.decision_curve_summary),
    ):
        expected = collect_rows(report(spark, each_tiny_dir))
        assert_same_rows(
            collect_rows(
                spark.read.parquet(f"{store.latest('report_bundle')}/{sheet}")
            ),
            expected,
        )
        assert (first[sheet]["n_rows"], first[sheet]["n_columns"]) == (
            len(expected),
            len(expected[0]),
        )
    assert store.latest("baseline_by_outcome")
    assert len(read_json_lines(store, "model_spec")) == len(
        read_stored_rows(each_tiny_dir, "risk_models")
    )


def test_flattens_deeply_nested_model_specs(spark, tmp_path, store):
    params = {
        "a": {"b": {"c": {"d": 1e-7, "e": {}}}, "none": None},
        "text": 'é"\n',
        "on": False,
        "big": 10**30,
        "list": [1, {"x": None}],
    }
    # Synthetic specs, including truncated and non-object JSON.
    json_specs = [
        json.dumps(params),
        None,
        '{"a": 1',
        "[1]",
        '"text"',
        "{}",
        '{"a": NaN}',
        '{"a": 1} trailing',
        "",
    ]
    models = [
        {
            "model_id": model_id,
            "trained_at": moment("2024-01-01"),
            "features": ["sex", "age"],
            "cal_b": 0.5,
            "spec_json": spec_json,
        }
        for model_id, spec_json in enumerate(json_specs)
    ]
    actual = {model_id: {} for model_id in range(len(json_specs))}
    for row in reporting.model_spec_table(
        spark, write_tables(spark, tmp_path, risk_models=models), store
    ).collect():
        values = [
            row.number_value,
            row.text_value,
            row.list_length,
            row.list_json and json.loads(row.list_json),
        ]
        actual[row.model_id][row.spec_key] = (
            row.value_type,
            *(value for value in values if value is not None),
        )

    common = {
        "feature_list_used": ("list", 2, ["sex", "age"]),
        "monotone_constraints": ("list", 2, [0, -1]),
        "logistic_calibration.a": ("number", 0),
        "logistic_calibration.b": ("number", 0.5),
    }
    assert actual.pop(0) == common | {
        "params.a.b.c.d": ("number", 1e-7),
        "params.a.none": ("null",),
        "params.text": ("string", 'é"\n'),
        "params.on": ("boolean", "false"),
        "params.big": ("number", 1e30),
        "params.list": ("list", 2, [1, {"x": None}]),
    }
    assert actual == dict.fromkeys(actual, common)
    assert {
        spec["model_id"]: spec["params"]
        for spec in read_json_lines(store, "model_spec")
    }[0] == params


def test_writes_decision_curves_to_single_sorted_csv(spark, tiny_dir, store):
    curves_df = evaluation.decision_curve(spark, tiny_dir, store)
    (file,) = Path(store.latest("logged_decision_curves")).glob("*.csv")
    rows = [line.split(",") for line in file.read_text().splitlines()[1:]]
    assert [(int(row[0]), float(row[1])) for row in rows] == sorted(
        collect_by_key(curves_df, "model_id", "threshold")
    )
