"""Compare groups of cases using standardised mean differences (SMD).

Cases are aggregated once into per-group moments and level counts. Comparisons such as "each centre
against all others" are then derived from those summaries without rescanning the cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.operators.frames import (
    materialize_as_literal,
    aggregate_per_variable,
    fill_missing_keys,
)
from cohortforge.operators.ordering import sort_for_export
from cohortforge.session import run_concurrently, materialize

# Levels whose absolute SMDs are within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """The count, mean and sum of squared deviations of a group's values, as columns."""

    n: Column
    mean: Column
    squares: Column

    @classmethod
    def named(cls, prefix: str) -> Moments:
        """Reference the moments in the columns ``<prefix>_n``, ``<prefix>_mean`` and ``<prefix>_squares``."""
        return cls(*(F.col(f"{prefix}_{field}") for field in cls._fields))

    @classmethod
    def of(cls, value: Column) -> Moments:
        """Build the aggregate expressions for a column's moments.

        A constant column gets exactly zero variance, which determines whether an SMD is defined.
        """
        is_constant = F.min(value) == F.max(value)
        mean = F.when(is_constant, F.min(value)).otherwise(F.avg(value))
        return cls(
            F.count(value),
            mean,
            F.when(is_constant, 0.0).otherwise(F.var_pop(value) * F.count(value)),
        )

    def aliased(self, prefix: str) -> list[Column]:
        """Alias the columns to the names that ``named`` expects."""
        return [
            column.alias(f"{prefix}_{field}")
            for field, column in zip(self._fields, self)
        ]

    @property
    def sd(self) -> Column:
        """The sample standard deviation, or null for fewer than two values."""
        return F.when(self.n > 1, F.sqrt(self.squares / (self.n - 1)))

    def described(self, prefix: str) -> list[Column]:
        """Return the count, mean and standard deviation as report columns."""
        return [
            self.n.alias(f"{prefix}_n"),
            self.mean.alias(f"{prefix}_mean"),
            self.sd.alias(f"{prefix}_sd"),
        ]

    def merged(self, other: Moments) -> Moments:
        """Merge the moments of two groups using the parallel variance algorithm of Chan, Golub and LeVeque."""
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = F.try_divide(other.n, n)
        sum_squares = self.squares + other.squares + delta * delta * self.n * weight
        return Moments(
            n,
            F.coalesce(self.mean + delta * weight, self.mean, other.mean),
            F.coalesce(sum_squares, self.squares, other.squares),
        )

    def pooled_before(self, order: Column) -> Moments:
        """Pool the moments of all groups of the same variable that precede this one in ``order``.

        Sums are centred on the first group's mean and nothing is subtracted from a grand total, so an
        outlier in the current group or a later one cannot affect the result.
        """
        window = Window.partitionBy("variable").orderBy(order)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        origin = F.first(self.mean, ignorenulls=True).over(window)
        offset = self.mean - origin
        n = F.coalesce(F.sum(self.n).over(preceding), F.lit(0))
        shift = F.try_divide(F.sum(self.n * offset).over(preceding), n)
        shifted_sum_squares = F.sum(self.squares + self.n * offset * offset).over(
            preceding
        )
        return Moments(
            n, origin + shift, F.abs(shifted_sum_squares - n * shift * shift)
        )


def smd_of_means(first: Moments, second: Moments) -> Column:
    """Compute the SMD of two means: 0 if neither group varies, otherwise null if either standard deviation is null."""
    first_sd, second_sd = first.sd, second.sd
    pooled_sd = F.sqrt((first_sd * first_sd + second_sd * second_sd) / 2)
    return F.when(
        (first_sd > 0) | (second_sd > 0),
        F.try_divide(first.mean - second.mean, pooled_sd),
    ).otherwise(0.0)


def smd_of_proportions(
    first_n: str, first_total: str, second_n: str, second_total: str
) -> Column:
    """Compute the SMD of two proportions. An empty group has proportion 0, and a zero denominator gives 0."""
    p = F.coalesce(F.try_divide(first_n, first_total), F.lit(0.0))
    q = F.coalesce(F.try_divide(second_n, second_total), F.lit(0.0))
    return F.coalesce(
        F.try_divide(p - q, F.sqrt((p * (1 - p) + q * (1 - q)) / 2)), F.lit(0.0)
    )


def level_balance(
    df: DataFrame, group_col: str, labels: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Return both groups' counts and ``level_smd`` per variable and level. The null level has a null SMD."""
    first_n, second_n = (f"{label}_n" for label in labels)
    count_exprs = [
        F.count_if(F.col(group_col) == label).alias(f"{label}_n") for label in labels
    ]
    counts = materialize(
        aggregate_per_variable(df, variables, "string", ["value"], *count_exprs)
    )
    not_null = F.col("value").isNotNull()
    totals = (
        counts.filter(not_null)
        .groupBy("variable")
        .agg(F.sum(first_n).alias("all_1"), F.sum(second_n).alias("all_2"))
    )
    smd = F.when(not_null, smd_of_proportions(first_n, "all_1", second_n, "all_2"))
    # Safe to broadcast: one row per variable.
    joined = counts.join(F.broadcast(totals), "variable", "left")
    return joined.select(
        "variable",
        F.col("value").alias("level_text"),
        first_n,
        second_n,
        smd.alias("level_smd"),
    )


def _largest_level_smd(
    levels: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the signed ``level_smd`` of largest magnitude as ``smd``. Ties go to the first level by code point."""
    non_null_levels = levels.filter("level_text IS NOT NULL")
    max_abs_smd = non_null_levels.groupBy(*by).agg(
        F.max(F.abs("level_smd")).alias("largest")
    )
    candidate_level = F.when(
        F.abs("level_smd") >= F.col("largest") - _TIE_TOLERANCE, F.col("level_text")
    )
    # Safe to broadcast: one row per variable, or per variable and calendar year.
    joined = non_null_levels.join(F.broadcast(max_abs_smd), list(by))
    return joined.groupBy(*by).agg(
        F.min_by("level_smd", candidate_level).alias("smd"), *aggregates
    )


class GroupComparison(NamedTuple):
    """A two-group comparison with one ``summary`` row per variable and the ``levels`` of categorical variables."""

    summary: DataFrame
    levels: DataFrame

    def table(self) -> DataFrame:
        """Build a baseline characteristics table with one row per variable and one row of kind ``level`` per level."""
        levels = self.levels.withColumnRenamed("level_smd", "smd").withColumn(
            "kind", F.lit("level")
        )
        return sort_for_export(
            self.summary.unionByName(levels, allowMissingColumns=True),
            "variable",
            "level_text",
        )


def compare_groups(
    df: DataFrame,
    group_col: str,
    labels: Sequence[str],
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> GroupComparison:
    """Compare the rows where ``group_col`` equals ``labels[0]`` with those where it equals ``labels[1]``."""
    numeric_stats, levels = run_concurrently(
        df.sparkSession,
        lambda: materialize_as_literal(
            _numeric_balance(df, group_col, labels, numeric)
        ),
        lambda: level_balance(df, group_col, labels, categorical),
    )
    count_cols = [f"{label}_n" for label in labels]
    categorical_stats = _largest_level_smd(
        levels, ["variable"], *(F.sum(name).alias(name) for name in count_cols)
    )
    combined = numeric_stats.unionByName(categorical_stats, allowMissingColumns=True)
    kind = F.when(F.col("variable").isin(list(categorical)), "categorical").otherwise(
        "numeric"
    )
    summary = fill_missing_keys(
        combined, "variable", [*numeric, *categorical], zeros=count_cols
    )
    summary = summary.withColumn(
        "smd", F.when(F.greatest(*count_cols) == 0, 0.0).otherwise(F.col("smd"))
    )
    return GroupComparison(
        materialize_as_literal(
            summary.select("variable", kind.alias("kind"), *numeric_stats.columns[1:])
        ),
        levels,
    )


def _numeric_balance(
    df: DataFrame, group_col: str, labels: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Return both groups' count, mean and standard deviation, and their ``smd``, for each variable."""
    group_flag = F.when(F.col(group_col) == labels[0], True).when(
        F.col(group_col) == labels[1], False
    )
    flagged = df.withColumn("is_first", group_flag)
    moments = Moments.named("own")
    is_first = F.col("is_first")
    per_group = aggregate_per_variable(
        flagged,
        variables,
        "double",
        ["is_first"],
        *Moments.of(F.col("value")).aliased("own"),
    )
    first, second = (
        Moments(*(F.max(F.when(in_group, col)) for col in moments))
        for in_group in (is_first, ~is_first)
    )
    smd = smd_of_means(first, second).alias("smd")
    return per_group.groupBy("variable").agg(
        *first.described(labels[0]), *second.described(labels[1]), smd
    )


def compare_one_vs_rest(
    df: DataFrame, group_col: str, variables: Sequence[str]
) -> DataFrame:
    """Compare numeric variables between each group (``own_*`` columns) and all other rows (``rest_*``).

    The window functions process one summary row per group, regardless of group size.
    """
    own, lower, higher, rest = map(Moments.named, ("own", "lower", "higher", "rest"))
    summary = aggregate_per_variable(
        df, variables, "double", [group_col], *Moments.of(F.col("value")).aliased("own")
    )
    pooled = summary.select(
        "*",
        *own.pooled_before(F.asc(group_col)).aliased("lower"),
        *own.pooled_before(F.desc(group_col)).aliased("higher"),
    )
    return pooled.select("*", *lower.merged(higher).aliased("rest")).select(
        group_col,
        "variable",
        *own.described("own"),
        *rest.described("rest"),
        smd_of_means(own, rest).alias("smd"),
    )


def compare_with_prior_years(
    df: DataFrame, year_col: str, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Compare each calendar year after the first with all prior years combined, including missing-value rates."""
    dated = df.filter(F.col(year_col).isNotNull())
    combined = _numeric_balance_by_year(dated, year_col, numeric).unionByName(
        _categorical_balance_by_year(dated, year_col, categorical)
    )
    return combined.filter("earlier_rows > 0").selectExpr(
        year_col,
        "variable",
        "earlier_n",
        "year_n",
        "(earlier_rows - earlier_n) / earlier_rows AS earlier_missing",
        "(year_rows - year_n) / year_rows AS year_missing",
        "smd",
    )


def _sum_over_prior_years(value_col: str, year_col: str, *by: str) -> Column:
    preceding = (
        Window.partitionBy(*by)
        .orderBy(year_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(preceding), F.lit(0))


def _numeric_balance_by_year(
    df: DataFrame, year_col: str, variables: Sequence[str]
) -> DataFrame:
    current = Moments.named("year")
    prior = Moments.named("earlier")
    moments = Moments.of(F.col("value")).aliased("year")
    summary = aggregate_per_variable(
        df, variables, "double", [year_col], F.count("*").alias("year_rows"), *moments
    )
    pooled = summary.select(
        "*",
        _sum_over_prior_years("year_rows", year_col, "variable").alias("earlier_rows"),
        *current.pooled_before(F.asc(year_col)).aliased("earlier"),
    )
    smd = smd_of_means(prior, current).alias("smd")
    return pooled.select(
        "variable", year_col, "year_rows", "year_n", "earlier_rows", "earlier_n", smd
    )


def _categorical_balance_by_year(
    df: DataFrame, year_col: str, variables: Sequence[str]
) -> DataFrame:
    counts = materialize(
        aggregate_per_variable(
            df, variables, "string", ["value", year_col], F.count("*").alias("n")
        )
    )
    totals = counts.groupBy("variable", year_col).agg(
        F.sum("n").alias("year_rows"), F.expr("sum(IF(value IS NULL, 0, n)) AS year_n")
    )
    prior_totals = {
        f"earlier_{suffix}": _sum_over_prior_years(
            f"year_{suffix}", year_col, "variable"
        )
        for suffix in ("rows", "n")
    }
    totals = materialize(totals.withColumns(prior_totals))

    # A level also needs an SMD for years in which it does not occur. The history array and the
    # broadcast totals stay small, with one entry per calendar year.
    history = F.collect_list(F.struct(F.col(year_col).alias("year"), "n")).alias(
        "history"
    )
    levels = counts.groupBy("variable", F.col("value").alias("level_text")).agg(history)
    yearly = levels.join(F.broadcast(totals), "variable").selectExpr(
        "*",
        f"aggregate(history, 0L, (total, past) -> total + IF(past.year < {year_col}, past.n, 0)) AS level_earlier",
        f"aggregate(history, 0L, (total, past) -> total + IF(past.year = {year_col}, past.n, 0)) AS level_now",
    )
    level_smds = yearly.withColumn(
        "level_smd",
        smd_of_proportions("level_earlier", "earlier_n", "level_now", "year_n"),
    )
    return totals.join(
        _largest_level_smd(level_smds, ["variable", year_col]),
        ["variable", year_col],
        "left",
    ).fillna(0, ["smd"])
