"""Assign integer codes to category levels, and recover the codes used by a stored model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.constants import typed_literal
from cohortforge.operators.cohort import SPLITS, join_case_columns
from cohortforge.operators.frames import aggregate_per_variable
from cohortforge.operators.ordering import running_totals


def assign_category_codes(cohort_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each variable's levels in code-point order, with train and test counts.

    The cardinality of free text grows with the row count, so levels are numbered across range partitions.
    """
    count_exprs = [
        F.count_if(F.col("split") == split).alias(f"n_{split}") for split in SPLITS
    ]
    levels_df = aggregate_per_variable(
        cohort_df, variables, "string", ["value"], *count_exprs
    ).filter("value IS NOT NULL")
    indexed_df = running_totals(
        levels_df.withColumn("levels", F.lit(1)), ["variable"], ["value"], ["levels"]
    )
    return indexed_df.selectExpr(
        "variable",
        "value AS level_text",
        "int(levels_before) AS code",
        "n_train",
        "n_test",
    )


def recover_category_codes(
    explanations_df: DataFrame,
    cases: DataFrame,
    models_df: DataFrame,
    variables: Sequence[str],
) -> DataFrame:
    """Return the most frequent code in the logged inputs per model, variable and label. Ties go to the smallest code."""
    variable_names = typed_literal(variables, "array<string>")
    positions = F.transform(
        variable_names, lambda name: F.array_position("features", name).cast("int") - 1
    )
    joined_df = explanations_df.join(
        models_df.select("model_id", positions.alias("positions")), "model_id"
    )
    codes_sql = (
        "transform(positions, position -> nanvl(get(feature_values, position), NULL))"
    )
    codes_df = joined_df.selectExpr("model_id", "record_id", f"{codes_sql} AS code")
    labelled_df = join_case_columns(codes_df, cases, variables, "inner").select(
        "model_id",
        variable_names.alias("variable"),
        F.array(*variables).alias("raw_label"),
        "code",
    )
    pairs_df = labelled_df.selectExpr(
        "model_id", "inline(arrays_zip(variable, raw_label, code))"
    ).dropna()
    group_cols = ["model_id", "variable", "raw_label"]
    code_counts_df = pairs_df.groupBy(*group_cols, "code").agg(F.count("*").alias("n"))
    return code_counts_df.groupBy(*group_cols).agg(
        F.expr("min_by(code, struct(-n, code)) AS code"),
        F.max("n").alias("n_votes"),
        F.sum("n").alias("n_pairs"),
    )
