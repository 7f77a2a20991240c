"""Tests that batched logistic regression matches individual Spark ML fits without leaking held-out records."""

from __future__ import annotations

import numpy as np
import pytest

from cohortforge.models.additive import AdditiveModel, Term
from cohortforge.operators.frames import literal_table
from cohortforge.operators.metrics import fold_metrics


@pytest.fixture(scope="module")
def records(spark):
    random_df = spark.range(0, 3000, 1, 3).selectExpr(
        "id AS record_id",
        "randn(1) * 3 AS helpful",
        "rand(2) * 100 AS harmful",
        "IF(rand(3) < 0.2, NULL, randn(4) + 5) AS free",
        "CASE WHEN id % 500 = 0 THEN string(id) WHEN id % 3 = 0 THEN 'north' WHEN id % 7 > 0 THEN 'south' END AS ward",
        "rand(5) AS luck",
    )
    log_odds = "helpful / 3 + harmful / 100 - coalesce(free - 5, 1) + IF(ward = 'north', 0, -1)"
    return random_df.selectExpr(
        "*",
        "int(free IS NULL) AS free_missing",
        f"int(luck < 1 / (1 + exp(-({log_odds})))) AS y_true",
    )


def collect_probabilities(scored_df):
    return dict(scored_df.select("record_id", "y_pred_proba").collect())


def test_scores_levels_containing_sql_special_characters(spark):
    # Synthetic category levels that exercise SQL escaping and injection.
    levels = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "\\u0041",
        "50\\%",
        "two\nlines",
        "' OR ''='",
    ]
    weights = {level: float(index) for index, level in enumerate(levels, start=1)}
    model = AdditiveModel(0.0, [Term("ward", 0, 1.0, 0.0, level_weights=weights)])
    wards_df = literal_table(
        spark, [(level,) for level in [*levels, "A", None]], "ward string"
    )
    assert dict(
        model.score(wards_df).select("ward", "log_odds").collect()
    ) == weights | {"A": 0, None: 0}
