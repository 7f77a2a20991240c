"""Apply stored recalibrations and compare predicted with observed rates for many groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.probability import clip, recalibrate
from cohortforge.operators.frames import lookup_table
from cohortforge.operators.metrics import fold_metrics
from cohortforge.operators.ordering import running_totals
from cohortforge.operators.quantiles import SKETCH_ACCURACY
from cohortforge.operators.recalibration import fit_recalibration
from cohortforge.session import run_concurrently


def with_stored_calibration(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``proba_good``, the probability after applying the model's stored recalibration, if any."""
    joined = predictions.join(
        models.select("model_id", "cal_a", "cal_b"), "model_id", "left"
    )
    calibrated = recalibrate(F.col("y_pred_proba"), F.col("cal_a"), F.col("cal_b"))
    return joined.withColumn("proba_good", calibrated).drop("cal_a", "cal_b")


def stack_raw_and_calibrated(calibrated: DataFrame) -> DataFrame:
    """Unpivot each row into a raw and a calibrated ``variant``. The latter uses ``proba_good`` as ``y_pred_proba``."""
    id_cols = [
        name
        for name in calibrated.columns
        if name not in ("y_pred_proba", "proba_good")
    ]
    renamed = calibrated.withColumnsRenamed(
        {"y_pred_proba": "raw", "proba_good": "calibrated"}
    )
    return renamed.unpivot(id_cols, ["raw", "calibrated"], "variant", "y_pred_proba")


def evaluate_performance(calibrated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute discrimination and calibration metrics per group and ``dataset``, before and after recalibration.

    Recalibrated results are labelled ``<dataset>_calibrated``. An intercept of 0 and a slope of 1 mean
    that the probabilities need no further correction.
    """
    variants = stack_raw_and_calibrated(calibrated).select(
        *by,
        F.expr("IF(variant = 'raw', dataset, dataset || '_calibrated') AS dataset"),
        "y_true",
        clip(F.col("y_pred_proba")).alias("y_pred_proba"),
    )
    keys = [*by, "dataset"]
    metrics, calibration_fits = run_concurrently(
        calibrated.sparkSession,
        lambda: fold_metrics(variants, keys),
        lambda: fit_recalibration(variants, keys),
    )
    coefficients = calibration_fits.selectExpr(
        *keys, "cal_a AS cal_intercept", "cal_b AS cal_slope"
    )
    return metrics.drop("n_good").join(coefficients, keys)


def quantile_calibration_curve(
    scores: DataFrame, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean prediction and observed rate per exact quantile bin. Tied scores share a bin."""
    grouped = scores.groupBy(*by, F.col("y_pred_proba").alias("score"))
    running = running_totals(
        grouped.agg(F.count("*").alias("n"), F.sum("y_true").alias("good")),
        by,
        ["score"],
        ["n"],
    )
    # A bin edge is below a score if and only if its index falls within the rows preceding that score.
    edges_below = " + ".join(
        f"int({k} * (n_total - 1) DIV {n_bins} < n_before)" for k in range(1, n_bins)
    )
    return running.groupBy(*by, F.expr(edges_below).alias("bin_no")).agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(n * score) / sum(n) AS mean_predicted"),
        F.expr("sum(good) / sum(n) AS observed_fraction"),
    )


def estimated_curve(
    scores: DataFrame, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the calibration curve from approximate quantiles, including empty bins.

    Scans the input twice and shuffles only aggregates.
    """
    inner_edges = F.percentile_approx(
        "y_pred_proba", [k / n_bins for k in range(1, n_bins)], SKETCH_ACCURACY
    )
    upper_edges = F.array_append(inner_edges, F.max("y_pred_proba"))
    edges = lookup_table(
        scores.groupBy(*by).agg(F.count("*").alias("n"), upper_edges.alias("edges"))
    )
    bin_no = F.expr(
        " + ".join(f"int(edges[{k}] < y_pred_proba)" for k in range(n_bins))
    )
    binned = scores.join(edges, list(by)).groupBy(*by, bin_no.alias("bin_no"))
    bin_stats = binned.agg(
        F.count("*").alias("n_rows"),
        F.avg("y_pred_proba").alias("mean_predicted"),
        F.avg("y_true").alias("observed_fraction"),
    )
    all_bins = edges.select(
        *by, "n", F.posexplode("edges").alias("bin_no", "upper_edge")
    )
    metric_cols = ("n", "upper_edge", "n_rows", "mean_predicted", "observed_fraction")
    merged = all_bins.unionByName(bin_stats, allowMissingColumns=True).groupBy(
        *by, "bin_no"
    )
    return merged.agg(*(F.max(name).alias(name) for name in metric_cols)).fillna(
        0, ["n_rows"]
    )
