"""Tests that recalibration converges to the same minimum as a nested-bisection reference solver."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from cohortforge.plans import evaluation, inputs
from tests.support import collect_by_key, pairwise_auc, collect_rows


def find_root(increasing_fn, bound):
    low, high = -bound, bound
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (low, mid) if increasing_fn(mid) > 0 else (mid, high)
    return low


def fit_recalibration_by_bisection(labels, probabilities):
    y = np.array(labels)
    q = np.clip(probabilities, 1e-15, 1 - 1e-15)
    if len(set(labels)) < 2:
        return None, None
    logits = np.log(q / (1 - q))

    def compute_residuals(intercept, slope):
        return np.exp(-np.logaddexp(0, -(intercept + slope * logits))) - y

    def solve_intercept(slope):
        return find_root(
            lambda intercept: compute_residuals(intercept, slope).sum(), 1e5
        )

    slope = find_root(
        lambda slope: compute_residuals(solve_intercept(slope), slope) @ logits + slope,
        1e3,
    )
    return solve_intercept(slope), slope


def test_recalibration_on_out_of_fold_predictions_matches_reference(
    spark, each_dir, store
):
    groups = defaultdict(list)
    for row in collect_rows(inputs.predictions(spark, each_dir, "oof")):
        groups[row["model_id"]].append((row["y_true"], row["y_pred_proba"]))
    fitted = collect_by_key(
        evaluation.recalibration_fit(spark, each_dir, store), "model_id"
    )
    assert fitted.keys() == groups.keys()
    assert store.read("logged_recalibrations").count() == len(groups)
    for model_id, rows in groups.items():
        expected = (model_id, len(rows), *fit_recalibration_by_bisection(*zip(*rows)))
        assert tuple(fitted[model_id].values()) == pytest.approx(expected, abs=1e-7)


def test_performance_summary_before_and_after_stored_recalibration(spark, each_dir):
    groups = defaultdict(list)
    for row in collect_rows(
        inputs.read_calibrated_predictions(spark, each_dir, "train", "test")
    ):
        groups[row["model_id"], row["dataset"]].append(
            (row["y_true"], row["y_pred_proba"])
        )
        groups[row["model_id"], f"{row['dataset']}_calibrated"].append(
            (row["y_true"], row["proba_good"])
        )
    summary = collect_by_key(
        evaluation.performance_summary(spark, each_dir), "model_id", "dataset"
    )
    assert summary.keys() == groups.keys()
    for group, rows in groups.items():
        y, q = np.array(rows).T
        q = np.clip(q, 1e-15, 1 - 1e-15)
        auc = pairwise_auc(y, q) if 0 < y.mean() < 1 else None
        log_loss = -np.log(np.where(y == 1, q, 1 - q)).mean()
        expected = (
            *group,
            len(y),
            auc,
            ((q - y) ** 2).mean(),
            log_loss,
            *fit_recalibration_by_bisection(y, q),
        )
        assert tuple(summary[group].values()) == pytest.approx(expected, abs=1e-7)
