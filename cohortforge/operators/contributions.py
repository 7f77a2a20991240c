"""Summaries of per-record feature contributions.

``explanations_df`` has a ``model_id`` and a ``contributions`` array, aligned by position with that model's
``features`` in ``models_df``. Null, NaN and extra elements are skipped, as are unknown models.
Contributions are aggregated by position, and feature names are joined only after aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.clinical import AGE_BIN_EDGES
from cohortforge.operators.cohort import explode_age_groups
from cohortforge.operators.frames import lookup_table
from cohortforge.operators.ordering import desc_rounded, with_row_number


def _explode_feature_names(models_df: DataFrame) -> DataFrame:
    return models_df.select(
        "model_id", F.posexplode("features").alias("position", "feature")
    )


def _element_at_position(array_col: str) -> Column:
    """Return the array element at ``position``, or null if it is NaN or out of bounds."""
    return F.expr(f"nanvl(get({array_col}, position), NULL)")


def mean_abs_contributions(
    explanations_df: DataFrame, models_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``position``, ``n_values`` and ``mean_abs_contribution`` per model, group and feature."""
    exploded_df = explanations_df.select(
        "model_id", *by, F.posexplode("contributions").alias("position", "contribution")
    )
    grouped = exploded_df.filter(
        "contribution IS NOT NULL AND NOT isnan(contribution)"
    ).groupBy("model_id", *by, "position")
    means_df = grouped.agg(
        F.count("*").alias("n_values"),
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
    )
    return means_df.join(_explode_feature_names(models_df), ["model_id", "position"])


def rank_features(means_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rank each group's features by descending mean absolute contribution, breaking ties by name."""
    return with_row_number(
        means_df, by, [desc_rounded("mean_abs_contribution"), "feature"]
    )


def mean_abs_contributions_by_age(
    explanations_df: DataFrame,
    models_df: DataFrame,
    cutoffs: Sequence[int] = AGE_BIN_EDGES,
) -> DataFrame:
    """Rank mean absolute contributions below and at or above each age cutoff, skipping rows with a null ``age``.

    Contributions are pre-aggregated per age band, so only the partial sums are replicated for each cutoff.
    """
    when_clauses = " ".join(
        f"WHEN age >= {cutoff} THEN {cutoff}"
        for cutoff in sorted(cutoffs, reverse=True)
    )
    # Prepend a null sentinel so every explanation is counted once, regardless of its array contents.
    exploded_df = explanations_df.filter("age IS NOT NULL").selectExpr(
        "model_id",
        f"CASE {when_clauses} ELSE {min(cutoffs) - 1} END AS band",
        "posexplode(array_prepend(coalesce(contributions, array()), double(NULL))) AS (slot, contribution)",
    )
    abs_contribution = F.expr("abs(nanvl(contribution, NULL))")
    band_sums_df = exploded_df.groupBy(
        "model_id", "band", (F.col("slot") - 1).alias("position")
    ).agg(
        F.count("*").alias("n_entries"),
        F.count(abs_contribution).alias("n_values"),
        F.sum(abs_contribution).alias("total"),
    )
    group_cols = ["model_id", "age_cut", "age_group"]
    means_df = (
        band_sums_df.select("*", explode_age_groups(F.col("band"), cutoffs))
        .groupBy(*group_cols, "position")
        .agg(
            F.expr("sum(n_entries) AS n_entries"),
            F.expr("try_divide(sum(total), sum(n_values)) AS mean_abs_contribution"),
        )
    )
    with_counts_df = means_df.withColumn(
        "n_patients",
        F.expr(f"max(n_entries) OVER (PARTITION BY {', '.join(group_cols)})"),
    )
    features_df = with_counts_df.filter("mean_abs_contribution IS NOT NULL").join(
        _explode_feature_names(models_df), ["model_id", "position"]
    )
    return rank_features(
        features_df.select(
            *group_cols, "feature", "n_patients", "mean_abs_contribution"
        ),
        group_cols,
    )


def top_k_contributions(
    explanations_df: DataFrame, k: int, decimals: int | None = None
) -> DataFrame:
    """Explode each row into its top ``k`` contributions by magnitude, adding ``rank_no``, ``position`` and ``contribution``.

    Ties go to the lower position. If ``decimals`` is set, magnitudes are rounded before ranking. Arrays are sorted
    within each row to avoid a shuffle.
    """
    magnitude_sql = (
        "abs(amount)" if decimals is None else f"rint(abs(amount) * 1e{decimals})"
    )
    entries_sql = f"transform(contributions, (amount, position) -> struct(-{magnitude_sql} AS weakness, position, amount))"
    top_k_sql = f"slice(sort_array(filter({entries_sql}, entry -> entry.weakness <= 0)), 1, {k})"
    return explanations_df.selectExpr(
        "*", f"posexplode({top_k_sql}) AS (place, entry)"
    ).selectExpr(
        *explanations_df.columns,
        "place + 1 AS rank_no",
        "entry.position",
        "entry.amount AS contribution",
    )


def top_k_contributions_with_values(
    explanations_df: DataFrame, models_df: DataFrame, k: int
) -> DataFrame:
    """Apply ``top_k_contributions`` to logged explanations, adding ``feature`` and ``feature_value``."""
    joined_df = explanations_df.join(
        models_df.select("model_id", "features"), "model_id"
    )
    truncated_df = joined_df.withColumn(
        "contributions", F.slice("contributions", 1, F.size("features"))
    )
    feature_exprs = {
        "feature": F.get("features", "position"),
        "feature_value": _element_at_position("feature_values"),
    }
    return top_k_contributions(truncated_df, k).withColumns(feature_exprs)


def compute_top_feature_dependence(
    explanations_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    """Aggregate the signed contributions of each model's top-ranked feature by feature value."""
    top_features_df = rank_features(
        mean_abs_contributions(explanations_df, models_df), ["model_id"]
    ).filter("rank_no = 1")
    joined_df = explanations_df.join(
        lookup_table(top_features_df.select("model_id", "position", "feature")),
        "model_id",
    )
    contributions_df = joined_df.withColumns(
        {
            "feature_value": _element_at_position("feature_values"),
            "contribution": _element_at_position("contributions"),
        }
    )
    return summarize_contributions(
        contributions_df, ["model_id", "feature", "feature_value"]
    )


def summarize_contributions(
    contributions_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the count, mean, minimum and maximum of non-null ``contribution`` values per group."""
    return (
        contributions_df.filter("contribution IS NOT NULL")
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_values"),
            F.avg("contribution").alias("mean_contribution"),
            F.min("contribution").alias("min_contribution"),
            F.max("contribution").alias("max_contribution"),
        )
    )
