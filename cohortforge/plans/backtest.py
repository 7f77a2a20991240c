"""Expanding-window backtest: evaluate how a model retrained annually would have performed in each past year."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.functions.probability import recalibrate
from cohortforge.models.selection import TUNING_CV_SPLIT
from cohortforge.models.training import Fit, fold_fits
from cohortforge.models.validation import out_of_fold
from cohortforge.operators.cohort import select_labelled_features
from cohortforge.operators.frames import collect_bounded, literal_table
from cohortforge.operators.metrics import (
    loss_aggregates,
    ranking_metrics,
    label_weighted_mean,
)
from cohortforge.plans import inputs
from cohortforge.plans.jobs import job
from cohortforge.plans.model_reports import recalibration_line
from cohortforge.plans.modelling import Recipe
from cohortforge.session import (
    run_concurrently,
    materialize,
    scratch_table,
    wide_row_codegen,
)

# Each year requires a separate model fit. Exceeding this limit raises an error.
MAX_YEARS = 1000
MIN_CLASS_RECORDS = 5

_SCORES_SCHEMA = "onset_year int, y_true int, y_pred_proba double"


@job
def backtest_by_year(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Fit and recalibrate on all data before each onset year, then evaluate that year against an admission NIHSS baseline.

    Undated cases are always included in training. No model is fitted for a year with too few prior cases of either class.
    """
    dataset = select_labelled_features(
        inputs.cohort(spark, data_dir, parallel=True), "onset_year"
    )
    with wide_row_codegen(spark), scratch_table(dataset) as records:
        prior_counts = _prior_class_counts_by_year(records)
        eligible_years = [
            year
            for year, (n_poor, n_good) in prior_counts.items()
            if min(n_poor, n_good) >= MIN_CLASS_RECORDS
        ]
        results = run_concurrently(
            spark,
            *(
                partial(_backtest_year, records, year, recipe)
                for year in eligible_years
            ),
            at_once=5,
        )
        baseline_scores = records.selectExpr(
            "onset_year",
            "y_true",
            "coalesce(-admission_nihss, double('-inf')) AS mildness",
        )
        baseline_metrics = ranking_metrics(
            baseline_scores, ["onset_year"], rank_by="mildness"
        )

        scores = reduce(
            DataFrame.union,
            (year_scores for _, year_scores in results),
            literal_table(spark, [], _SCORES_SCHEMA),
        )
        mean_predicted = label_weighted_mean(lambda _: F.col("y_pred_proba")).alias(
            "mean_predicted"
        )
        model_metrics = ranking_metrics(
            scores, ["onset_year"], mean_predicted, *loss_aggregates()
        )
        calibration_params = {
            year: params for year, (params, _) in zip(eligible_years, results)
        }
        rows = [
            (year, sum(counts), *calibration_params.get(year, (None, None)))
            for year, counts in prior_counts.items()
        ]
        report = (
            literal_table(
                spark,
                rows,
                "onset_year int, n_train bigint, cal_a double, cal_b double",
            )
            .join(
                baseline_metrics.selectExpr(
                    "onset_year", "n", "n_good", "roc_auc AS baseline_auc"
                ),
                "onset_year",
            )
            .join(
                model_metrics.drop("n", "n_good").withColumnRenamed("roc_auc", "auc"),
                "onset_year",
                "left",
            )
        )
        count_cols = ("n_train", "n", "n_good")
        metric_cols = ("mean_predicted", "auc", "brier", "log_loss", "baseline_auc")
        return materialize(
            report.select("onset_year", *count_cols, "cal_a", "cal_b", *metric_cols)
        )


def _prior_class_counts_by_year(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Return the (poor, good) outcome counts before each onset year, skipping the earliest year."""
    counts = collect_bounded(
        records.groupBy("onset_year", "y_true").count(),
        2 * MAX_YEARS,
        "The list of onset years",
    )

    def count_before(year: int, label: int) -> int:
        return sum(
            n
            for onset_year, y_true, n in counts
            if y_true == label and (onset_year is None or onset_year < year)
        )

    years = sorted({row.onset_year for row in counts} - {None})
    return {year: (count_before(year, 0), count_before(year, 1)) for year in years[1:]}


def _backtest_year(
    records: DataFrame, year: int, recipe: Recipe
) -> tuple[tuple[float, float], DataFrame]:
    """Train on earlier and undated cases, and return the recalibration parameters and calibrated scores for ``year``."""
    with recipe.trainer(
        records.filter(f"onset_year IS NULL OR onset_year < {year}"), [TUNING_CV_SPLIT]
    ) as trainer:
        final_fit, *cv_fits = trainer.solve(
            [Fit(recipe.defaults), *fold_fits(recipe.defaults, [TUNING_CV_SPLIT])]
        )
        _, cal_a, cal_b = recalibration_line(out_of_fold(trainer, cv_fits))
    scores = final_fit.model().score(records.filter(f"onset_year = {year}"))
    calibrated_proba = recalibrate(F.col("y_pred_proba"), cal_a, cal_b).alias(
        "y_pred_proba"
    )
    return (cal_a, cal_b), materialize(
        scores.select("onset_year", "y_true", calibrated_proba)
    )
