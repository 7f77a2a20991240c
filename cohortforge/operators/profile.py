"""Column profiling: null counts, category frequencies, distinct counts, summary statistics and histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.constants import typed_literal, quoted, sql_string_literal
from cohortforge.operators.frames import (
    literal_table,
    aggregate_per_variable,
    aggregate_to_rows,
    fill_missing_keys,
)
from cohortforge.operators.ordering import top_per_group
from cohortforge.operators.quantiles import exact_quantiles

# 2**14 HyperLogLog registers give distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def null_counts(
    df: DataFrame, variables: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``n_null`` per group and variable, using a single aggregation with one count per column."""
    non_null_counts = F.expr(
        f"array({', '.join(f'count({quoted(name)})' for name in variables)})"
    )
    totals = df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), non_null_counts.alias("present")
    )
    counts_by_variable = F.map_from_arrays(
        typed_literal(variables, "array<string>"), "present"
    )
    long_df = totals.select(
        *group_cols,
        "n_rows",
        F.explode(counts_by_variable).alias("variable", "n_present"),
    )
    return long_df.selectExpr(
        *group_cols, "variable", "n_rows", "n_rows - n_present AS n_null"
    )


def gap_patterns(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return every observed combination of null ``variables``, however rare, with its count and share of all rows.

    Rows are grouped by a null bitmask, so the column names are only decoded once per pattern.
    """
    names = sorted(variables)
    chunks = [names[start : start + 63] for start in range(0, len(names), 63)]
    masks = (
        " + ".join(
            f"IF({quoted(name)} IS NULL, {2**bit}L, 0L)"
            for bit, name in enumerate(chunk)
        )
        for chunk in chunks
    )
    counts = df.groupBy(
        *(F.expr(mask).alias(f"mask_{i}") for i, mask in enumerate(masks))
    ).count()
    name_exprs = (
        f"IF(getbit(mask_{i // 63}, {i % 63}) = 1, {sql_string_literal(name)}, NULL)"
        for i, name in enumerate(names)
    )
    return counts.select(
        F.expr(f"concat_ws(',', {', '.join(name_exprs)})").alias("missing_columns"),
        F.expr(" + ".join(f"bit_count(mask_{i})" for i in range(len(chunks)))).alias(
            "n_missing"
        ),
        F.col("count").alias("n_records"),
        (F.col("count") / df.select(F.count("*")).scalar()).alias("record_share"),
    )


def level_counts(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return ``n_records`` per variable and ``level_text``. Null counts as its own level."""
    counts = aggregate_per_variable(
        df, variables, "string", ["value"], F.count("*").alias("n_records")
    )
    return counts.withColumnRenamed("value", "level_text")


def top_levels_from_counts(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` levels per variable from ``level_counts``, breaking ties by code point with nulls last."""
    return top_per_group(
        counts, ["variable"], [F.desc("n_records"), F.asc_nulls_last("level_text")], k
    )


def top_levels(df: DataFrame, variables: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent levels of each variable, with their share of all rows."""
    share = F.col("n_records") / df.select(F.count("*")).scalar()
    top_df = top_levels_from_counts(level_counts(df, variables), k)
    return top_df.select(
        "variable", "rank_no", "level_text", "n_records", share.alias("record_share")
    )


def token_counts(
    df: DataFrame, variables: Sequence[str], tokens: Sequence[str]
) -> DataFrame:
    """Count the cells, rows and columns that contain an exact match for each token."""
    rows = df.selectExpr(f"array({', '.join(map(quoted, variables))}) AS cells")
    matches = rows.select(
        "cells", F.posexplode("cells").alias("position", "token")
    ).filter(F.col("token").isin(*tokens))
    counts = matches.groupBy("token").agg(
        F.count("*").alias("n_cells"),
        F.expr("count_if(array_position(cells, token) = position + 1) AS n_records"),
        F.size(F.collect_set("position")).alias("n_columns"),
    )
    return fill_missing_keys(
        counts, "token", tokens, zeros=["n_cells", "n_records", "n_columns"]
    )


def presence_crosstab(df: DataFrame, flag_col: str, value_col: str) -> DataFrame:
    """Return the non-null count, null count and non-null rate of ``value_col`` for ``flag_col`` values 0 and 1."""
    flags_df = df.select(
        F.col(flag_col).alias("flag"), F.col(value_col).isNotNull().alias("present")
    )
    aggregates = {
        value: {
            "n_with": f"count_if(flag = {value} AND present)",
            "n_without": f"count_if(flag = {value} AND NOT present)",
        }
        for value in ("0", "1")
    }
    rate = F.expr("try_divide(n_with, n_with + n_without)")
    return aggregate_to_rows(flags_df, flag_col, aggregates).withColumns(
        {flag_col: F.col(flag_col).cast("int"), "present_rate": rate}
    )


def describe(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per variable."""
    levels = {"min_value": 0, "q25": 0.25, "q50": 0.5, "q75": 0.75, "max_value": 1}
    moments = aggregate_per_variable(
        df,
        variables,
        "double",
        [],
        F.expr("count_if(value IS NULL) AS n_missing"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("sd"),
    )
    summary = (
        exact_quantiles(df, variables, levels)
        .join(moments, "variable", "left")
        .fillna(0, ["n_missing"])
    )
    return summary.select(
        "variable", "n_present", "n_missing", "mean_value", "sd", *levels
    )


class Bins(NamedTuple):
    """``n_bins`` equal-width bins from ``low`` to ``high``; the last bin includes ``high``."""

    n_bins: int
    low: float
    high: float


def bins_from_range(df: DataFrame, variable: str, n_bins: int) -> dict[str, Bins]:
    """Build bins for ``histograms`` from a column's min and max. Return an empty dict if it has no non-null values."""
    low, high = df.agg(F.min(variable), F.max(variable)).first()
    if low is None:
        return {}
    margin = 0.5 if low == high else 0.0
    return {variable: Bins(n_bins, low - margin, high + margin)}


def histograms(df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    """Count rows per variable and bin, including empty bins. Out-of-range values are ignored."""
    binned_df = df.select(
        *(
            F.when(
                F.col(name).between(low, high),
                F.least(F.floor(k * (F.col(name) - low) / (high - low)), F.lit(k - 1)),
            ).alias(name)
            for name, (k, low, high) in bins.items()
        )
    )
    counts = aggregate_per_variable(
        binned_df, list(bins), "int", ["value"], F.count("*").alias("n_records")
    )
    edges = [
        (
            name,
            bin_no,
            low + bin_no * (high - low) / k,
            low + (bin_no + 1) * (high - low) / k,
        )
        for name, (k, low, high) in bins.items()
        for bin_no in range(k)
    ]
    edges_df = literal_table(
        df.sparkSession,
        edges,
        "variable string, bin_no int, bin_low double, bin_high double",
    )
    histogram_df = edges_df.join(
        counts.withColumnRenamed("value", "bin_no"), ["variable", "bin_no"], "left"
    )
    return histogram_df.fillna(0, ["n_records"])


def distinct_profile(
    df: DataFrame, variables: Sequence[str], max_levels: int = 10
) -> DataFrame:
    """Return exact null counts, approximate distinct counts and an exact low-cardinality flag per column.

    A column is flagged if it has at most ``max_levels`` distinct values. The first scan builds a HyperLogLog
    sketch per column. Only columns with a low estimated cardinality are then counted exactly.
    """

    def build_stats_sql(name: str) -> str:
        # Hash first so that empty strings are counted. The self-union avoids the estimator that depends on row order.
        sketch = f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {_SKETCH_BITS})"
        return f"struct(count_if({name} IS NULL), hll_sketch_estimate(hll_union({sketch}, {sketch})))"

    n_rows, *column_stats = df.selectExpr(
        "count(*)", *(build_stats_sql(quoted(name)) for name in variables)
    ).first()
    n_null = {name: stats[0] for name, stats in zip(variables, column_stats)}
    n_distinct = {name: stats[1] for name, stats in zip(variables, column_stats)}
    if low_cardinality_cols := [
        name for name in variables if n_distinct[name] <= 2 * max_levels
    ]:
        exact_counts = (
            level_counts(df, low_cardinality_cols)
            .groupBy("variable")
            .agg(F.count("level_text"))
        )
        n_distinct |= dict(exact_counts.collect())
    return literal_table(
        df.sparkSession,
        [
            (
                name,
                n_rows,
                n_null[name],
                n_distinct[name],
                n_distinct[name] <= max_levels,
            )
            for name in variables
        ],
        "variable string, n_rows bigint, n_null bigint, distinct_estimate bigint, few_levels boolean",
    )
