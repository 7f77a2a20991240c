"""Model explainability jobs based on logged feature contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.operators import contributions
from cohortforge.operators.cohort import join_case_columns
from cohortforge.plans import inputs
from cohortforge.plans.jobs import job
from cohortforge.sources.tables import read_table

FEATURES_PER_MODEL = 30
FEATURES_PER_RECORD = 20


def _read_test_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "explanations").filter("dataset = 'test'")


@job
def contribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean absolute contribution per model, separately for train and test."""
    explanations = read_table(spark, data_dir, "explanations")
    importances = contributions.mean_abs_contributions(
        explanations, inputs.models(spark, data_dir), ["dataset"]
    )
    return importances.select(
        "model_id", "dataset", "feature", "n_values", "mean_abs_contribution"
    )


@job
def contribution_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's 30 most important features on the test set."""
    importances = contributions.mean_abs_contributions(
        _read_test_explanations(spark, data_dir), inputs.models(spark, data_dir)
    )
    top_features = contributions.rank_features(importances, ["model_id"]).filter(
        f"rank_no <= {FEATURES_PER_MODEL}"
    )
    return top_features.select(
        "model_id", "rank_no", "feature", "mean_abs_contribution"
    )


@job
def contribution_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features separately for test cases below and at or above each of four age cutoffs."""
    explanations = join_case_columns(
        _read_test_explanations(spark, data_dir),
        inputs.cases(spark, data_dir),
        ["age"],
        "inner",
    )
    return contributions.mean_abs_contributions_by_age(
        explanations, inputs.models(spark, data_dir)
    )


@job
def strongest_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest contributions of each logged explanation, with their feature values."""
    explanations = read_table(spark, data_dir, "explanations")
    top_contributions = contributions.top_k_contributions_with_values(
        explanations, inputs.models(spark, data_dir), FEATURES_PER_RECORD
    )
    return top_contributions.select(
        "explanation_id",
        "rank_no",
        "record_id",
        "feature",
        "feature_value",
        "contribution",
    )


@job
def contribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the contribution of each model's most important feature varies with its value."""
    return contributions.compute_top_feature_dependence(
        _read_test_explanations(spark, data_dir), inputs.models(spark, data_dir)
    )
