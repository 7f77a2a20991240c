"""Test that folds and samples are balanced, randomized and independent of input order."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortforge.operators.sampling import FoldScheme, draw_sample, with_folds
from cohortforge.plans import inputs
from cohortforge.plans.cohorts import explanation_sample, stratified_folds
from tests.support import collect_by_key


def assert_balanced(folds_and_labels, n_folds):
    assert {fold for fold, _ in folds_and_labels} <= set(range(n_folds))
    for labels in ({0}, {1}, {0, 1}):
        counts = Counter(fold for fold, label in folds_and_labels if label in labels)
        assert np.ptp([counts[fold] for fold in range(n_folds)]) <= 1


def test_stratified_folds_produces_20_balanced_uncorrelated_repeats(spark, each_dir):
    train_labels = dict(
        inputs.records(spark, each_dir, "train").select("record_id", "y_true").collect()
    )
    folds_by_repeat = defaultdict(dict)
    for (record_id, repeat_no), row in collect_by_key(
        stratified_folds(spark, each_dir), "record_id", "repeat_no"
    ).items():
        assert row["y_true"] == train_labels[record_id]
        folds_by_repeat[repeat_no][record_id] = row["fold_no"]
    assert sorted(folds_by_repeat) == list(range(20))
    for folds in folds_by_repeat.values():
        assert folds.keys() == train_labels.keys()
        assert_balanced(
            [(fold, train_labels[record_id]) for record_id, fold in folds.items()], 10
        )
    correlations = np.corrcoef(
        [
            list(train_labels),
            *(
                [folds[record_id] for record_id in train_labels]
                for folds in folds_by_repeat.values()
            ),
        ]
    )
    standard_error = len(train_labels) ** -0.5
    assert np.abs(correlations - np.eye(21)).max() < 4.7 * standard_error


@pytest.mark.parametrize(
    ("n_poor", "n_good"), [(0, 0), (1, 0), (3, 4), (0, 13), (17, 28), (20_003, 9_998)]
)
def test_folds_are_balanced_for_any_class_sizes(spark, n_poor, n_good):
    records_df = spark.range(n_poor + n_good).selectExpr(
        "id AS record_id", f"int(id >= {n_poor}) AS y_true"
    )
    schemes = [FoldScheme(10), FoldScheme(2), FoldScheme(5, repeat_no=3)]
    rows = with_folds(records_df, schemes).collect()
    assert len(rows) == n_poor + n_good
    for index, scheme in enumerate(schemes):
        assert_balanced(
            [(row.folds[index], row.y_true) for row in rows], scheme.n_folds
        )


def test_folds_and_samples_are_independent_of_partitioning(spark, like_a_cluster):
    records_df = spark.range(999).selectExpr(
        "id AS record_id", "int(id < 400) AS y_true"
    )
    for transform in (
        lambda df: with_folds(df, [FoldScheme(10)]),
        lambda df: draw_sample(df, 50),
    ):
        assert collect_by_key(
            transform(records_df.coalesce(1)), "record_id"
        ) == collect_by_key(transform(records_df.repartition(7)), "record_id")


def test_duplicate_records_are_assigned_to_same_fold(spark):
    records_df = spark.range(900).selectExpr(
        "greatest(id, 300) AS record_id", "int(id < 600) AS y_true"
    )
    folds_df = with_folds(records_df, [FoldScheme(5)])
    assert folds_df.count() == 900
    assert folds_df.distinct().count() == 600


def test_explanation_sample_is_drawn_from_full_training_set(spark, each_dir):
    train_labels = dict(
        inputs.records(spark, each_dir, "train").select("record_id", "y_true").collect()
    )
    sample = collect_by_key(explanation_sample(spark, each_dir), "record_id")
    assert sorted(row["sample_no"] for row in sample.values()) == list(range(1, 301))
    assert all(
        (row["y_true"], row["n_population"])
        == (train_labels[record_id], len(train_labels))
        for record_id, row in sample.items()
    )
    assert 0.4 < np.mean(np.array(list(sample)) < np.median(list(train_labels))) < 0.6


def test_sample_size_above_population_returns_all_rows(spark):
    assert draw_sample(spark.range(7).toDF("record_id"), 300).count() == 7


def test_fold_assignment_avoids_higher_order_functions(spark, capsys):
    folds_df = with_folds(
        spark.range(100).selectExpr("id AS record_id", "int(id % 2) AS y_true"),
        [FoldScheme(5), FoldScheme(10)],
    )
    folds_df.explain("formatted")
    assert folds_df.columns == ["record_id", "y_true", "folds"]
    assert "lambdafunction" not in capsys.readouterr().out
