"""Test reports on ties, nulls and boundary values against hand-computed results. All rows are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest

from cohortforge.clinical import CLINICAL_TYPES
from cohortforge.plans import cohorts, evaluation, explanations, profiles, quality
from tests.support import NAN, collect_by_key, write_tables

TIME_COLUMNS = ("onset_to_ivt_min", "onset_to_puncture_min", "onset_to_recan_min")
VALIDATED_COLUMNS = (*TIME_COLUMNS, "aspects", "mrs_before", "mrs90", "nihss_7d")
BOUNDARY_CASES = [
    (60, 60, 60, 10, 0, 6, 42),
    (90, 80, 70, 10.5, 2.5, 7, 99.5),
    (NAN, 80, None, 0.5, NAN, -1, 99),
    (None, None, 5, -0.5, None, None, NAN),
]


def rows(columns, values, id_column="record_id", **defaults):
    return [
        {id_column: row_id, **defaults, **dict(zip(columns, row))}
        for row_id, row in enumerate(values)
    ]


def approx_rows(expected):
    return [pytest.approx(row) for row in expected]


@pytest.fixture
def run(spark, tmp_path):
    return lambda report, **tables: report(
        spark, write_tables(spark, tmp_path, **tables)
    )


def test_fix_rules_are_evaluated_on_original_values(run):
    assert sorted(
        run(
            quality.validate_and_fix,
            case_records=rows(VALIDATED_COLUMNS, BOUNDARY_CASES),
        ).collect()
    ) == [
        (0, 60, 60, 60, 10, 0, 6, 42, False, 0),
        (1, 90, None, None, None, None, None, None, True, 6),
        (2, None, 80, None, 0.5, None, None, 99, True, 1),
        (3, None, None, 5, None, None, None, None, False, 1),
    ]


def test_violation_log_reports_observed_value(run):
    violations_df = run(
        quality.violation_log, case_records=rows(VALIDATED_COLUMNS, BOUNDARY_CASES)
    )
    assert sorted(
        violations_df.select("record_id", "rule_name", "observed").collect()
    ) == [
        (1, "aspects_out_of_range", 10.5),
        (1, "ivt_gt_puncture", 80),
        (1, "mrs90_out_of_range", 7),
        (1, "mrs_before_out_of_range", 2.5),
        (1, "nihss7d_blanked_gt_99", 99.5),
        (1, "nihss7d_flag_gt_42", 99.5),
        (1, "puncture_gt_recan", 70),
        (2, "mrs90_out_of_range", -1),
        (2, "nihss7d_flag_gt_42", 99),
        (3, "aspects_out_of_range", -0.5),
    ]


def test_offender_share_includes_violations_outside_top_20(run):
    times = [(11, 10, None)] * 21 + [
        (50, 10, 10),
        (10, 10, 9),
        (9, 10, 11),
        (NAN, 10, None),
        (99, None, 1),
    ]
    violations_df = run(
        quality.time_order_offenders, case_records=rows(TIME_COLUMNS, times)
    )
    assert sorted(
        violations_df.select(
            "rule_name", "rank_no", "record_id", "delta_min", "offender_share"
        ).collect()
    ) == [
        ("ivt_gt_puncture", 1, 21, 40, 22 / 24),
        *(
            ("ivt_gt_puncture", record_id + 2, record_id, 1, 22 / 24)
            for record_id in range(19)
        ),
        ("puncture_gt_recan", 1, 22, 1, 1 / 3),
    ]


def test_duplicate_patients_are_numbered_with_nulls_last(run):
    day = date(2020, 1, 1)
    cases = [
        (7, None, "01:00"),
        (7, day, None),
        (7, day, "9:00"),
        (7, day, "10:00"),
        (7, day, "10:00"),
        (8, day, None),
    ]
    cases += [(None, None, None), (None, day, None)]
    duplicates_df = run(
        quality.duplicate_patients,
        case_records=rows(("patient_id", "onset_date", "onset_time"), cases),
    )
    assert sorted(
        duplicates_df.select("record_id", "n_records", "seq_no").collect()
    ) == [
        (0, 5, 5),
        (1, 5, 4),
        (2, 5, 3),
        (3, 5, 1),
        (4, 5, 2),
        (6, 2, 2),
        (7, 2, 1),
    ]


def test_conflicts_require_both_fields_and_exact_string_match(run):
    columns = (
        "occlusion_site",
        "hemisphere",
        "ivt_given",
        TIME_COLUMNS[0],
        "thrombolytics",
        "ivt_different_hospital",
    )
    cases = [
        ("BA", "Left", 0, 0, "Lytic A", ""),
        ("ba", "Posterior circulation", 0, NAN, "No finding", "No finding"),
        ("PCA", "Posterior circulation", None, 60, "Lytic A", "North"),
        ("VA", None, 1, 60, "Lytic A", "North"),
        (None, "Posterior circulation", 0, None, None, None),
    ]
    conflicts_df = run(quality.cross_field_conflicts, case_records=rows(columns, cases))
    assert sorted(conflicts_df.select("record_id", "rule_name").collect()) == [
        (0, "drug_without_ivt"),
        (0, "hospital_without_ivt"),
        (0, "posterior_site_other_side"),
        (0, "time_without_ivt"),
        (1, "other_site_posterior_side"),
    ]


def test_category_mapping_breaks_ties_by_lowest_code(run):
    explanation_rows = [
        (0, [0, 3]),
        (0, [0, 3]),
        (1, [0, 2]),
        (1, [0, 2]),
        (1, [0, 9]),
        (1, [0, NAN]),
        (1, [0]),
        (1, None),
    ]
    explanation_rows += [
        (2, [0, 1]),
        (99, [0, 1]),
        (0, [0, 3], "test"),
        (0, [0, 3], "train", 2),
    ]
    columns = ("record_id", "feature_values", "dataset", "model_id")
    mapping_df = run(
        cohorts.category_mapping,
        case_records=rows(
            ("etiology",), [("Embolic",), ("Embolic",), (None,)], sex="Male"
        ),
        risk_models=[{"model_id": 1, "features": ["sex", "etiology"]}],
        explanations=rows(
            columns, explanation_rows, "explanation_id", dataset="train", model_id=1
        ),
    )
    assert mapping_df.collect() == [(1, "etiology", "Embolic", 2, 2, 5)]


def test_yearly_drift_compares_each_year_with_all_prior_years(run):
    cases = [
        (2019, 60, "Female"),
        (2019, 62, "Male"),
        (2020, 64, "Male"),
        (2020, NAN, "Male"),
    ]
    cases += [
        (2022, 64, "Female"),
        (2022, 66, "Male"),
        (2022, 68, None),
        (None, 5, "Male"),
    ]
    dated_cases = [(year and date(year, 6, 1), *rest) for year, *rest in cases]
    report_df = run(
        profiles.yearly_drift,
        case_records=rows(("onset_date", "age", "sex"), dated_cases),
    )
    drift = {
        key: tuple(row.values())[2:]
        for key, row in collect_by_key(report_df, "onset_year", "variable").items()
    }
    assert len(drift) == 2 * 30
    assert drift[2020, "age"] == (2, 1, 0, 1 / 2, None)
    assert drift[2022, "age"] == pytest.approx((3, 3, 1 / 4, 0, (62 - 66) / 2))
    # Both levels have the same absolute difference; the tie goes to "Female", which sorts first.
    assert drift[2022, "sex"] == pytest.approx(
        (4, 2, 0, 1 / 3, (1 / 4 - 1 / 2) / math.sqrt((3 / 16 + 1 / 4) / 2))
    )
    assert drift[2022, "bmi"] == (0, 0, 1, 1, 0)


def test_age_equal_to_cutoff_is_in_older_subgroup(run):
    prediction_rows = [
        (0, 1, 0.8),
        (1, 1, 0.5),
        (1, 1, 0.5),
        (2, 0, 0.5),
        (2, 0, 0.2),
        (3, 0, 0.4),
        (99, 1, 0.1),
    ]
    prediction_rows += [(1, 2, 0.5), (1, 1, NAN), (1, 1, 1.5), (1, 1, 0.9, "train")]
    columns = ("record_id", "y_true", "y_pred_proba", "dataset")
    report_df = run(
        evaluation.subgroup_performance,
        case_records=rows(("age",), [(49.9,), (50,), (60,), (NAN,)]),
        predictions=rows(
            columns, prediction_rows, "prediction_id", dataset="test", model_id=1
        ),
    )
    known_age = (5, 0.6, 0.5, 0.83 / 5, 5 / 6)
    unknown_age = (2, 0.5, 0.25, 0.97 / 2, 0)
    expected = [
        (50, "<50", 1, 1, 0.8, 0.04, None),
        (50, "unknown", *unknown_age),
        (50, "≥50", 4, 0.5, 0.425, 0.1975, 0.75),
    ]
    expected += [
        row
        for cutoff in (75, 80, 85)
        for row in (
            (cutoff, f"<{cutoff}", *known_age),
            (cutoff, "unknown", *unknown_age),
        )
    ]
    assert sorted(row[1:] for row in report_df.collect()) == approx_rows(expected)


def fold(phase, round_no, fold_no, *scores):
    return rows(
        ("y_true", "y_pred_proba"),
        scores,
        phase=phase,
        round_no=round_no,
        fold_no=fold_no,
    )


def make_trial_rows(trial_no, *scores, n_folds=5):
    return [
        row
        for fold_no in range(n_folds)
        for row in fold("tune", trial_no, fold_no, *scores)
    ]


TUNING_ROWS = [
    *make_trial_rows(0, (1, 0.5), (0, 0.5)),
    *make_trial_rows(1, (1, 1.0), (0, 0.0), n_folds=4),
    *make_trial_rows(2, (1, 1.0)),
    *make_trial_rows(3, (1, None), (0, NAN)),
    *make_trial_rows(5, (1, 0.8), (0, 0.2)),
    *make_trial_rows(4, (1, 0.8), (0, 0.2)) * 2,
]


def test_leaderboard_ranks_only_complete_trials_and_breaks_ties_by_earliest(run):
    leaderboard = sorted(
        map(
            tuple, run(evaluation.tuning_leaderboard, fold_scores=TUNING_ROWS).collect()
        )
    )
    assert leaderboard == approx_rows(
        [(1, 4, 1, 0.04, 0.97), (2, 5, 1, 0.04, 0.97), (3, 0, 0.5, 0.25, 0.3125)]
    )


def test_cv_summary_weights_folds_equally(run):
    repeat_rows = fold("repeat", 0, 0, (1, 0.8), (0, 0.2)) * 3 + fold(
        "repeat", 1, 0, (1, 0.5)
    )
    summary = sorted(
        run(evaluation.cv_summary, fold_scores=TUNING_ROWS + repeat_rows).collect()
    )
    assert [row[:4] for row in summary] == approx_rows(
        [
            ("auc", 1, 1, 0),
            ("brier", 2, (0.04 + 0.25) / 2, 0.21 / math.sqrt(2)),
            (
                "log_loss",
                2,
                -math.log(0.8 * 0.5) / 2,
                math.log(0.8 / 0.5) / math.sqrt(2),
            ),
        ]
    )
    assert [row[4:] for row in summary] == approx_rows([(1, 2, 6, 4, 0.97)] * 3)


def test_dependence_breaks_importance_ties_by_feature_name(run):
    explanation_rows = [
        ([1, 70], [2, -1, 99]),
        ([1, 70], [-2, 3]),
        ([1, NAN], [2, 2]),
        ([1], [2, -2]),
        ([1, 80], [NAN, None]),
    ]
    explanation_rows += [(None, None), ([1, 70], [50, 0], "train")]
    columns = ("feature_values", "contributions", "dataset")
    dependence_df = run(
        explanations.contribution_dependence,
        risk_models=[{"model_id": 1, "features": ["bmi", "age"]}],
        explanations=rows(
            columns, explanation_rows, "explanation_id", dataset="test", model_id=1
        ),
    )
    assert dependence_df.orderBy("feature_value").collect() == [
        (1, "age", None, 2, 0, -2, 2),
        (1, "age", 70, 2, 1, -1, 3),
    ]


def test_missingness_treats_any_string_as_present_and_nan_as_missing(run):
    complete_row = {
        name: "" if dtype == "string" else 0 for name, dtype in CLINICAL_TYPES.items()
    }
    cases = [
        complete_row,
        complete_row | {"sex": None, "age": NAN},
        complete_row | {"sex": None, "age": None, "tici": "N/A"},
        {},
    ]
    assert sorted(run(profiles.missingness_patterns, case_records=cases).collect()) == [
        ("", 0, 1, 0.25),
        (",".join(sorted(CLINICAL_TYPES)), 45, 1, 0.25),
        ("age,sex", 2, 2, 0.5),
    ]
