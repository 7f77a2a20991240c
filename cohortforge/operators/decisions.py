"""Threshold metrics and decision curve analysis for calibrated probabilities (``proba_good``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions.constants import typed_literal

DECISION_THRESHOLDS = (0.3, 0.5, 0.7)
CURVE_THRESHOLDS = tuple(percent / 100 for percent in range(5, 80, 5))
SUMMARY_THRESHOLDS = (0.2, 0.3, 0.4, 0.5)

# Floating-point error from a log-odds round trip can push a probability that equals a threshold just below it.
TOLERANCE = 1e-12


def confusion_counts(
    scores: DataFrame, by: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute ``n``, ``tp``, ``fp``, ``tn`` and ``fn`` per group and threshold.

    Rows are pre-aggregated by the number of thresholds they meet, so only the counts are replicated per threshold.
    """
    sorted_thresholds = sorted(thresholds)
    bin_sql = " + ".join(
        f"int(proba_good >= {threshold - TOLERANCE!r}D)"
        for threshold in sorted_thresholds
    )
    bin_counts_df = scores.groupBy(*by, F.expr(bin_sql).alias("reached")).agg(
        F.expr("count_if(y_true = 1) AS good"), F.expr("count_if(y_true = 0) AS poor")
    )
    exploded_df = bin_counts_df.select(
        "*",
        F.posexplode(typed_literal(sorted_thresholds, "array<double>")).alias(
            "position", "threshold"
        ),
    )
    return exploded_df.groupBy(*by, "threshold").agg(
        F.expr("sum(good + poor) AS n"),
        F.expr("sum(IF(reached > position, good, 0)) AS tp"),
        F.expr("sum(IF(reached > position, poor, 0)) AS fp"),
        F.expr("sum(IF(reached > position, 0, poor)) AS tn"),
        F.expr("sum(IF(reached > position, 0, good)) AS fn"),
    )


def compute_threshold_metrics(
    scores: DataFrame,
    by: Sequence[str],
    thresholds: Sequence[float] = DECISION_THRESHOLDS,
) -> DataFrame:
    """Compute confusion counts and classification rates. A rate is null if its denominator is zero."""
    return confusion_counts(scores, by, thresholds).selectExpr(
        "*",
        "try_divide(tp, tp + fn) AS sensitivity",
        "try_divide(tn, tn + fp) AS specificity",
        "try_divide(tp, tp + fp) AS ppv",
        "try_divide(tn, tn + fn) AS npv",
        "(tp + tn) / n AS accuracy",
        "(tp + fp) / n AS proportion_positive",
    )


def net_benefit(
    scores: DataFrame, by: Sequence[str], thresholds: Sequence[float] = CURVE_THRESHOLDS
) -> DataFrame:
    """Compute the decision curve (Vickers and Elkin) for the model and the treat-all and treat-none strategies."""
    threshold_odds = "threshold / (1 - threshold)"
    return confusion_counts(scores, by, thresholds).selectExpr(
        *by,
        "threshold",
        "n",
        f"tp / n - fp / n * {threshold_odds} AS net_benefit_model",
        f"(tp + fn) / n - (fp + tn) / n * {threshold_odds} AS net_benefit_all",
        "0D AS net_benefit_none",
    )


def summarize_decision_curve(
    curve_df: DataFrame,
    by: Sequence[str],
    thresholds: Sequence[float] = SUMMARY_THRESHOLDS,
) -> DataFrame:
    """Return the decision curve at ``thresholds``, with the range where the model outperforms both baselines."""
    net_benefit_gain = F.col("net_benefit_model") - F.greatest(
        "net_benefit_all", "net_benefit_none"
    )
    useful_threshold = F.when(net_benefit_gain > TOLERANCE, F.col("threshold"))
    group_window = Window.partitionBy(*by)
    with_range_df = curve_df.drop("n").withColumns(
        {
            "useful_low": F.min(useful_threshold).over(group_window),
            "useful_high": F.max(useful_threshold).over(group_window),
            "n_useful": F.count(useful_threshold).over(group_window).cast("int"),
        }
    )
    return with_range_df.filter(
        F.round("threshold", 3).isin([round(threshold, 3) for threshold in thresholds])
    )
