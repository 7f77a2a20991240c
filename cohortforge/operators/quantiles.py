"""Exact and approximate quantiles for multiple columns at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.constants import typed_literal, sql_double
from cohortforge.operators.frames import aggregate_per_variable, fill_missing_keys
from cohortforge.operators.ordering import running_totals

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def value_counts(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per ``variable`` and distinct ``value``, including null."""
    return aggregate_per_variable(
        df, variables, "double", ["value"], F.count("*").alias("n")
    )


def cumulative_value_counts(counts: DataFrame) -> DataFrame:
    """Return the non-null rows of ``value_counts`` with ``n_before`` and ``n_total`` added.

    Unlike Spark's built-in ``percentile``, this does not collect all distinct values of a column in one task.
    """
    return running_totals(
        counts.filter("value IS NOT NULL"), ["variable"], ["value"], ["n"]
    )


def quantiles_from_counts(
    counts: DataFrame, levels: Mapping[str, float], *aggregates: Column
) -> DataFrame:
    """Compute exact quantiles from ``value_counts`` output, omitting variables with no non-null values."""
    quantiles = [
        _interpolate_quantile(level).alias(name) for name, level in levels.items()
    ]
    return (
        cumulative_value_counts(counts)
        .groupBy("variable")
        .agg(F.sum("n").alias("n_present"), *quantiles, *aggregates)
    )


def exact_quantiles(
    df: DataFrame,
    variables: Sequence[str],
    levels: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per variable with ``n_present`` and a linearly interpolated quantile for each name in ``levels``.

    Any additional ``aggregates`` are computed over the distinct values.
    """
    summary = quantiles_from_counts(value_counts(df, variables), levels, *aggregates)
    return fill_missing_keys(summary, "variable", variables, zeros=["n_present"])


def _interpolate_quantile(level: float) -> Column:
    position = f"(n_total - 1) * {sql_double(level)}"
    lower, upper = (
        f"max(IF(n_before <= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"max({position} - floor({position}))"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
    )


def approx_quantiles(
    df: DataFrame, variables: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Estimate one quantile per variable and level, in a single scan that shuffles only per-task sketches."""
    levels_array = typed_literal(levels, "array<double>")
    estimates = F.percentile_approx("value", list(levels), SKETCH_ACCURACY).alias(
        "estimates"
    )
    summary = aggregate_per_variable(
        df, variables, "double", [], F.count("value").alias("n_present"), estimates
    )
    filled_df = fill_missing_keys(summary, "variable", variables, zeros=["n_present"])
    return filled_df.select(
        "*", F.posexplode(levels_array).alias("position", "quantile_level")
    ).selectExpr(
        "variable", "quantile_level", "n_present", "estimates[position] AS estimate"
    )


def trimmed_ranges(
    df: DataFrame, variables: Sequence[str], tail_fraction: float = 0.01
) -> DataFrame:
    """Return each variable's median, trimmed range and whether it is binary (0/1). Zero-width ranges are widened."""
    levels = {
        "lowest": 0,
        "low": tail_fraction,
        "median_value": 0.5,
        "high": 1 - tail_fraction,
        "highest": 1,
    }
    summary = exact_quantiles(
        df, variables, levels, F.expr("bool_and(value IN (0, 1)) AS is_binary")
    )
    return summary.selectExpr(
        "variable",
        "n_present",
        "coalesce(is_binary, false) AS is_binary",
        "CASE WHEN low != high THEN low WHEN lowest != highest THEN lowest ELSE lowest - 1 END AS low_value",
        "median_value",
        "CASE WHEN low != high THEN high WHEN lowest != highest THEN highest ELSE highest + 1 END AS high_value",
    )
