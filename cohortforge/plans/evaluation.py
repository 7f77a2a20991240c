"""Jobs that evaluate models from logged predictions: discrimination, calibration and clinical utility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.clinical import AGE_BIN_EDGES
from cohortforge.functions.probability import predicted_label
from cohortforge.models.selection import TUNING_CV_SPLIT
from cohortforge.operators import calibration, decisions, metrics, trials
from cohortforge.operators.cohort import SPLITS, join_case_columns
from cohortforge.operators.ordering import sort_for_export
from cohortforge.operators.recalibration import fit_recalibration
from cohortforge.plans import inputs
from cohortforge.plans.jobs import job
from cohortforge.session import materialize
from cohortforge.sources.store import Store
from cohortforge.sources.tables import read_table

MODEL_KEYS = ("model_id",)
MODEL_DATASET_KEYS = ("model_id", "dataset")
FOLD_KEYS = ("phase", "round_no", "fold_no")


@job
def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, average precision, accuracy, F1, Brier score and log loss per model and dataset."""
    return metrics.evaluate(inputs.predictions(spark, data_dir), MODEL_DATASET_KEYS)


@job
def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision within fixed error bounds, without sorting all scores."""
    return metrics.estimated_ranking_metrics(
        inputs.predictions(spark, data_dir), MODEL_DATASET_KEYS
    )


@job
def recalibration_fit(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Fit each model's recalibration on its out-of-fold predictions, and store the parameters as JSON."""
    recalibrations = fit_recalibration(
        inputs.predictions(spark, data_dir, "oof"), MODEL_KEYS
    )
    parameters = sort_for_export(
        recalibrations.withColumnRenamed("n", "n_train"), *MODEL_KEYS
    )
    return (store or Store(spark)).keep("logged_recalibrations", parameters)


@job
def recalibration_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged score to calibrated probabilities of a good and a poor outcome, or null if it is invalid."""
    raw_proba = F.col("y_pred_proba")
    predictions = read_table(spark, data_dir, "predictions").withColumn(
        "y_pred_proba", F.when(raw_proba.between(0, 1), raw_proba)
    )
    return calibration.with_stored_calibration(
        predictions, inputs.models(spark, data_dir)
    ).select(
        "prediction_id",
        "model_id",
        "proba_good",
        (1 - F.col("proba_good")).alias("proba_poor"),
        predicted_label(raw_proba).alias("y_pred_label"),
    )


@job
def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's discrimination and calibration on train and test, before and after recalibration."""
    return calibration.evaluate_performance(
        inputs.read_calibrated_predictions(spark, data_dir, *SPLITS), MODEL_KEYS
    )


@job
def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed rates by decile of each model's test predictions."""
    variants = calibration.stack_raw_and_calibrated(
        inputs.read_calibrated_predictions(spark, data_dir, "test")
    )
    return calibration.quantile_calibration_curve(variants, [*MODEL_KEYS, "variant"])


@job
def approx_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's raw calibration curve from approximate deciles, without sorting the scores."""
    return calibration.estimated_curve(
        inputs.predictions(spark, data_dir, "test"), MODEL_KEYS
    )


@job
def threshold_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and rates of each model's calibrated test predictions at thresholds 0.3, 0.5 and 0.7."""
    return decisions.compute_threshold_metrics(
        inputs.read_calibrated_predictions(spark, data_dir, "test"), MODEL_KEYS
    )


@job
def decision_curve(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compare each model's net benefit with treat-all and treat-none at 15 thresholds, and store the curves as CSV."""
    curves = decisions.net_benefit(
        inputs.read_calibrated_predictions(spark, data_dir, "test"), MODEL_KEYS
    )
    return (store or Store(spark)).keep(
        "logged_decision_curves", sort_for_export(curves, *MODEL_KEYS, "threshold")
    )


@job
def decision_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's net benefit at four key thresholds and the threshold range in which it is beneficial."""
    curves = decisions.net_benefit(
        inputs.read_calibrated_predictions(spark, data_dir, "test"), MODEL_KEYS
    )
    return decisions.summarize_decision_curve(curves, MODEL_KEYS)


@job
def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's discrimination and calibration across age subgroups of the test set."""
    predictions = inputs.read_calibrated_predictions(spark, data_dir, "test")
    scores = join_case_columns(predictions, inputs.cases(spark, data_dir), ["age"])
    age_filters = {
        f"{symbol}{cutoff}": f"age {op} {cutoff}"
        for cutoff in AGE_BIN_EDGES
        for symbol, op in (("<", "<"), ("≥", ">="))
    }
    metrics_df = metrics.subgroup_metrics(
        scores, MODEL_KEYS, age_filters | {"unknown": "age IS NULL"}
    )
    cutoff_sql = f"explode(IF(subgroup = 'unknown', array{AGE_BIN_EDGES}, array(int(substr(subgroup, 2))))) AS age_cut"
    return metrics_df.selectExpr(
        *MODEL_KEYS,
        cutoff_sql,
        "subgroup AS age_group",
        "n",
        "event_rate",
        "mean_predicted",
        "brier",
        "auc",
    )


@job
def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out metrics for every fold of a logged hyperparameter search and its repeated cross-validation."""
    return metrics.fold_metrics(
        metrics.filter_valid_scores(read_table(spark, data_dir, "fold_scores")),
        FOLD_KEYS,
    )


@job
def tuning_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five completed trials of a logged search, ranked by AUC minus a Brier score penalty."""
    scores = metrics.filter_valid_scores(
        read_table(spark, data_dir, "fold_scores")
    ).filter("phase = 'tune'")
    return _best_trials(metrics.fold_metrics(scores, FOLD_KEYS))


@job
def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a logged repeated cross-validation by mean and spread, together with the best trial."""
    scores = read_table(spark, data_dir, "fold_scores")
    fold_metrics_df = materialize(
        metrics.fold_metrics(metrics.filter_valid_scores(scores), FOLD_KEYS)
    )
    best_trial = (
        _best_trials(fold_metrics_df)
        .filter("rank_no = 1")
        .select(F.struct("trial_no", "objective"))
        .scalar()
    )
    n_trials = (
        scores.filter("phase = 'tune'")
        .selectExpr("int(count(DISTINCT round_no))")
        .scalar()
    )
    summary = trials.metric_spread(
        fold_metrics_df.filter("phase = 'repeat'").withColumnRenamed(
            "round_no", "repeat_no"
        )
    )
    return summary.withColumns(
        {
            "n_trials": n_trials,
            "best_trial": best_trial["trial_no"],
            "best_value": best_trial["objective"],
        }
    )


def _best_trials(fold_metrics_df: DataFrame) -> DataFrame:
    tuning_metrics = fold_metrics_df.filter("phase = 'tune'").withColumnRenamed(
        "round_no", "trial_no"
    )
    return trials.leaderboard(tuning_metrics, TUNING_CV_SPLIT.n_folds)
