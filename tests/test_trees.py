"""Test tree model scores and Shapley values against a reference implementation."""

from __future__ import annotations

import random

import numpy as np
import pytest
from cohortforge.errors import MissingColumnsError
from cohortforge.models.trees import Node, TreeModel
from cohortforge.operators.frames import literal_table
from tests import slow_trees
from tests.support import moment, collect_rows, table

NUMERIC_COLUMNS = ("a", "b", "c", "d", "e")
SCHEMA = "a double, b double, c int, d double, e double, colour string, unused double"


def random_tree(rng, max_depth):
    nodes = []

    def build_subtree(remaining_depth):
        position = len(nodes)
        nodes.append(Node(leaf_value=rng.gauss(0, 1), cover=rng.randint(1, 500)))
        if remaining_depth and rng.random() < 0.8:
            feature = rng.choice([*NUMERIC_COLUMNS, "colour"])
            categorical_split = {
                "left_levels": rng.sample(["red", "Red", "green", ""], rng.randrange(3))
            }
            split = (
                categorical_split
                if feature == "colour"
                else {"threshold": float(rng.randrange(4))}
            )
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            cover = nodes[left].cover + nodes[right].cover
            missing_left = rng.random() < 0.5
            nodes[position] = Node(
                feature,
                missing_left=missing_left,
                left_pos=left,
                right_pos=right,
                cover=cover,
                **split,
            )
        return position

    build_subtree(max_depth)
    return nodes


@pytest.mark.parametrize("n_records", [1, 70])
def test_deep_trees_match_reference_with_repeated_features_nulls_and_unseen_levels(
    spark, n_records
):
    rng = random.Random(n_records)
    trees = [random_tree(rng, depth) for depth in (0, 1, 2, 4, 7, 8)]
    model = TreeModel(1, ["unused", "colour", *NUMERIC_COLUMNS], -0.25, trees)
    rows = [
        (
            *rng.choices([None, 0, 1, 2, 3, 4], k=5),
            rng.choice([None, "red", "green", "", "new"]),
            1.0,
        )
        for _ in range(n_records)
    ]
    for record in collect_rows(
        model.explain(model.score(literal_table(spark, rows, SCHEMA).coalesce(1)))
    ):
        assert record["log_odds"] == pytest.approx(
            slow_trees.log_odds(model, record), abs=1e-12
        )
        assert record["contributions"] == pytest.approx(
            list(slow_trees.shapley_values(model, record).values()), abs=1e-12
        )
        assert model.base_value + sum(record["contributions"]) == pytest.approx(
            record["log_odds"], abs=1e-12
        )


def test_model_without_trees_returns_base_score(spark):
    model = TreeModel(1, ["id"], 0.0, [])
    row = model.explain(model.score(spark.range(3))).first()
    assert (row.y_pred_proba, row.y_pred_label, row.contributions) == (0.5, 1, [0.0])


def test_score_fails_fast_on_missing_feature_column(spark):
    with pytest.raises(
        MissingColumnsError, match="model 7 lacks required columns: weight"
    ):
        TreeModel(7, ["id", "weight"], 0.0, []).score(spark.range(3))


def test_load_selects_latest_model_and_breaks_ties_by_highest_id(spark):
    training_dates = {9: "2020-01-01", 2: "2024-01-01", 5: "2024-01-01"}
    model_rows = [
        {
            "model_id": model_id,
            "trained_at": moment(day),
            "features": [],
            "base_score": 0.0,
        }
        for model_id, day in training_dates.items()
    ]
    assert (
        TreeModel.load(
            table(spark, "risk_models", model_rows), table(spark, "model_trees", [])
        ).model_id
        == 5
    )
