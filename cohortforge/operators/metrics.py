"""Ranking, classification and calibration metrics for predicted probabilities, computed per group.

All operators take a table with ``y_true`` (1 for a good outcome) and ``y_pred_proba``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions.constants import sql_string_literal
from cohortforge.functions.probability import log_loss, predicted_label, squared_error
from cohortforge.operators.frames import lookup_table, require_columns
from cohortforge.operators.ordering import running_totals

# The approximation bins scores into grid cells, except in cells with more than this fraction of a group's positives.
# This bounds the AUC error by fraction / 2 and the average precision error by fraction * (2 - ln fraction).
_GRID_CELLS = 2**16
_DENSE_CELL_FRACTION = 1 / 2500


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a label of 0 or 1 and a probability in [0, 1]."""
    require_columns(scores, ["y_true", "y_pred_proba"], "The score table")
    return scores.filter("y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1")


def label_weighted_mean(metric_fn: Callable[[Column], Column]) -> Column:
    """Build a ``ranking_metrics`` aggregate that averages ``metric_fn(label)``, weighted by the label counts."""
    n_good, n_poor = F.col("good"), F.col("poor")
    return F.sum(n_good * metric_fn(F.lit(1)) + n_poor * metric_fn(F.lit(0))) / F.sum(
        n_good + n_poor
    )


def loss_aggregates(
    probability_col: str = "y_pred_proba", suffix: str = ""
) -> list[Column]:
    """Build the Brier score and log loss aggregates for ``ranking_metrics``."""
    loss_fns = {"brier": squared_error, "log_loss": log_loss}
    return [
        label_weighted_mean(partial(loss_fn, F.col(probability_col))).alias(
            name + suffix
        )
        for name, loss_fn in loss_fns.items()
    ]


def ranking_metrics(
    scores: DataFrame,
    by: Sequence[str],
    *aggregates: Column,
    rank_by: str = "y_pred_proba",
) -> DataFrame:
    """Compute ``n``, ``n_good``, exact ``roc_auc`` and ``average_precision``, and any extra ``aggregates`` per group.

    Rows are pre-aggregated per distinct ``rank_by`` value, so ties add no cost, then ranked across range partitions,
    so no task has to sort a whole group. Ties get half weight in the AUC, and precision is not interpolated.
    ``aggregates`` run on the pre-aggregated rows: the ``good`` and ``poor`` counts and their shared probabilities.
    """
    probability_cols = [
        name
        for name in ("y_pred_proba", "proba_good")
        if name in scores.columns and name != rank_by
    ]
    counts_df = scores.groupBy(*by, rank_by).agg(
        F.expr("count_if(y_true = 1) AS good"),
        F.expr("count_if(y_true = 0) AS poor"),
        *(F.max(name).alias(name) for name in probability_cols),
    )
    cumulative_df = running_totals(counts_df, by, [F.desc(rank_by)], ["good", "poor"])
    precision_sql = "(good_before + good) / (good_before + good + poor_before + poor)"
    return cumulative_df.groupBy(*by).agg(
        F.expr("sum(good + poor) AS n"),
        F.expr("sum(good) AS n_good"),
        F.expr(
            "try_divide(sum(poor * (good_before + good / 2)), double(sum(good)) * sum(poor)) AS roc_auc"
        ),
        F.expr(
            f"try_divide(sum(good * ({precision_sql})), sum(good)) AS average_precision"
        ),
        *aggregates,
    )


def evaluate(
    scores: DataFrame,
    by: Sequence[str],
    *aggregates: Column,
    rank_by: str = "y_pred_proba",
) -> DataFrame:
    """Compute ``ranking_metrics`` plus accuracy and F1 at a 0.5 threshold, the Brier score and the log loss."""
    prediction = predicted_label(F.col("y_pred_proba"))
    tp_fraction = label_weighted_mean(lambda label: prediction * label)
    error_rate = label_weighted_mean(lambda label: F.abs(prediction - label))
    accuracy = label_weighted_mean(
        lambda label: (prediction == label).cast("int")
    ).alias("accuracy")
    f1 = F.coalesce(
        F.try_divide(2 * tp_fraction, 2 * tp_fraction + error_rate), F.lit(0.0)
    ).alias("f1")
    return ranking_metrics(
        scores, by, accuracy, f1, *loss_aggregates(), *aggregates, rank_by=rank_by
    )


def fold_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute row counts, ``auc``, ``brier`` and ``log_loss`` for each held-out cross-validation fold."""
    return (
        ranking_metrics(scores, by, *loss_aggregates())
        .drop("average_precision")
        .withColumnRenamed("roc_auc", "auc")
    )


def subgroup_metrics(
    scores: DataFrame, by: Sequence[str], subgroups: Mapping[str, str]
) -> DataFrame:
    """Compute ``n``, event rate, AUC, and the mean and Brier score of ``proba_good`` per group and non-empty ``subgroup``.

    Subgroups are named SQL conditions and may overlap. Each gets its own counts in one aggregation, ranked only once.
    """
    count_exprs = [
        F.expr(f"count_if(({condition}) AND y_true = {label}) AS {outcome}_{index}")
        for index, condition in enumerate(subgroups.values())
        for label, outcome in enumerate(("poor", "good"))
    ]
    counts_df = scores.groupBy(*by, "y_pred_proba").agg(
        F.max("proba_good").alias("p"), *count_exprs
    )
    cumulative_df = running_totals(
        counts_df,
        by,
        ["y_pred_proba"],
        [f"poor_{index}" for index in range(len(subgroups))],
    )

    def build_metrics_sql(index: int, name: str) -> str:
        good = f"good_{index}"
        poor = f"poor_{index}"
        n = f"sum(good_{index} + poor_{index})"
        return (
            f"struct({sql_string_literal(name)} AS subgroup, {n} AS n, try_divide(sum({good}), {n}) AS event_rate, "
            f"try_divide(sum(({good} + {poor}) * p), {n}) AS mean_predicted, "
            f"try_divide(sum({good} * (1 - p) * (1 - p) + {poor} * p * p), {n}) AS brier, "
            f"try_divide(sum({good} * ({poor}_before + {poor} / 2)), double(sum({good})) * sum({poor})) AS auc)"
        )

    metrics_array = F.expr(
        f"array({', '.join(build_metrics_sql(*indexed_name) for indexed_name in enumerate(subgroups))})"
    ).alias("lines")
    return (
        cumulative_df.groupBy(*by)
        .agg(metrics_array)
        .select(*by, F.inline("lines"))
        .filter("n > 0")
    )


def estimated_ranking_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ``ranking_metrics`` within 0.0002 (AUC) and 0.004 (average precision), binning scores to shuffle less.

    Dense grid cells keep their exact scores, so the bounds hold for any distribution. The result is deterministic.
    """
    binned_df = scores.withColumn("cell", F.floor(F.col("y_pred_proba") * _GRID_CELLS))
    cell_counts_df = binned_df.filter("y_true = 1").groupBy(*by, "cell").count()
    # Window partitions are bounded: a group has at most one row per grid cell.
    n_good = F.sum("count").over(Window.partitionBy(*by))
    density_df = cell_counts_df.withColumn(
        "crowded", F.col("count") > n_good * _DENSE_CELL_FRACTION
    )
    flagged_df = binned_df.join(
        lookup_table(density_df.filter("crowded").drop("count")), [*by, "cell"], "left"
    )
    approx_score = F.when(F.col("crowded"), F.col("y_pred_proba")).otherwise(
        F.col("cell") / _GRID_CELLS
    )
    return ranking_metrics(flagged_df.withColumn("y_pred_proba", approx_score), by)
