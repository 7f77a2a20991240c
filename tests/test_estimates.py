"""Tests that approximate reports stay within their documented error bounds."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from cohortforge.clinical import REGISTRY_FIELDS
from cohortforge.operators.calibration import estimated_curve
from cohortforge.operators.metrics import estimated_ranking_metrics, ranking_metrics
from cohortforge.operators.profile import distinct_profile
from cohortforge.plans import evaluation, inputs
from cohortforge.plans.intake import approx_column_profile
from cohortforge.plans.profiles import approx_plausible_ranges
from tests.support import collect_by_key, collect_rows, read_stored_rows


@pytest.fixture
def hard_scores(spark):
    """Generate score distributions that fixed-width binning or sampling approximates poorly."""
    random_df = spark.range(0, 60_000, 1, 5).selectExpr(
        "id", "rand(1) AS u", "rand(2) AS v"
    )
    return random_df.selectExpr(
        "stack(6, 'smooth', int(v < u), u, 'narrow', int(v < u), 0.5 + u * 1e-9, 'tiny', int(v < u), pow(u, 200), "
        "'tied', int(v < u), round(u, 1), 'rare', int(v < u / 5000), 1 - (1 - u) / 1000, "
        "IF(id < 3, 'few', 'one class'), int(id = 1), u) AS (model_id, y_true, y_pred_proba)"
    )


def assert_rank_is_close(values, estimate, quantile):
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def assert_metrics_are_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        assert (row["n"], row["n_good"]) == (exact[group]["n"], exact[group]["n_good"])
        assert row["roc_auc"] == pytest.approx(exact[group]["roc_auc"], abs=0.0002)
        assert row["average_precision"] == pytest.approx(
            exact[group]["average_precision"], abs=0.004
        )


def assert_curve_fits(curve_df, scores_df):
    groups = defaultdict(list)
    for row in collect_rows(scores_df):
        groups[row["model_id"]].append((row["y_pred_proba"], row["y_true"]))
    bins = collect_by_key(curve_df, "model_id", "bin_no")
    assert len(bins) == 10 * len(groups)
    for model_id, rows in groups.items():
        scores, labels = np.array(rows).T
        edges = [bins[model_id, bin_no]["upper_edge"] for bin_no in range(10)]
        assert edges == sorted(edges) and edges[-1] == scores.max()
        for bin_no, edge in enumerate(edges):
            assert_rank_is_close(scores, edge, (bin_no + 1) / 10)
            in_bin = np.searchsorted(edges, scores) == bin_no
            bin_row = bins[model_id, bin_no]
            means = (
                pytest.approx([scores[in_bin].mean(), labels[in_bin].mean()])
                if in_bin.any()
                else [None, None]
            )
            assert (bin_row["n"], bin_row["n_rows"]) == (len(rows), in_bin.sum())
            assert [bin_row["mean_predicted"], bin_row["observed_fraction"]] == means


def test_approx_ranking_metrics_on_logged_predictions(spark, each_dir):
    reports = (evaluation.approx_ranking_metrics, evaluation.evaluate_predictions)
    assert_metrics_are_close(
        *(
            collect_by_key(report(spark, each_dir), "model_id", "dataset")
            for report in reports
        )
    )


def test_approx_ranking_metrics_on_edge_case_distributions(hard_scores):
    operators = (estimated_ranking_metrics, ranking_metrics)
    assert_metrics_are_close(
        *(
            collect_by_key(operator(hard_scores, ["model_id"]), "model_id")
            for operator in operators
        )
    )


def test_approx_calibration_curve_on_logged_predictions(spark, each_dir):
    assert_curve_fits(
        evaluation.approx_calibration_curve(spark, each_dir),
        inputs.predictions(spark, each_dir, "test"),
    )


def test_approx_calibration_curve_on_edge_case_distributions(hard_scores):
    assert_curve_fits(estimated_curve(hard_scores, ["model_id"]), hard_scores)


def test_approx_quantiles_are_within_rank_tolerance(spark, each_dir):
    train = inputs.records(spark, each_dir, "train").toArrow()
    estimates = collect_by_key(
        approx_plausible_ranges(spark, each_dir), "variable", "quantile_level"
    )
    assert len(estimates) == 14 * 5
    for (variable, quantile), row in estimates.items():
        values = train[variable].drop_null().to_numpy()
        assert row["n_present"] == len(values)
        assert_rank_is_close(values, row["estimate"], quantile)


def test_approx_column_profile_matches_raw_registry(spark, each_dir):
    rows = read_stored_rows(each_dir, "registry_raw")
    profile = collect_by_key(approx_column_profile(spark, each_dir), "variable")
    assert list(profile) == list(REGISTRY_FIELDS)
    for name, stats in profile.items():
        values = [row[name] for row in rows]
        distinct = len(set(values) - {None})
        assert (stats["n_rows"], stats["n_null"], stats["few_levels"]) == (
            len(rows),
            values.count(None),
            distinct <= 10,
        )
        assert stats["distinct_estimate"] == pytest.approx(distinct, rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_and_partitioning(spark):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id",
        "repeat('x', id % 10) AS ten",
        "repeat('x', id % 11) AS eleven",
        "string(NULL) AS void",
    )
    original_profile, duplicated_profile = (
        collect_by_key(
            distinct_profile(input_df, df.columns).drop("n_rows", "n_null"), "variable"
        )
        for input_df in (df, df.union(df).repartition(5))
    )
    assert original_profile == duplicated_profile
    assert [stats["few_levels"] for stats in original_profile.values()] == [
        False,
        True,
        False,
        True,
    ]
