"""Jobs that build the study report tables, individually or as a bundle."""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.functions.probability import recalibrate
from cohortforge.models.storage import load_model
from cohortforge.models.trees import get_latest_model
from cohortforge.operators import decisions, documentation
from cohortforge.operators.cohort import compute_cohort_flow, model_ready
from cohortforge.operators.frames import literal_table
from cohortforge.operators.quality import EXCLUSION_FIELDS
from cohortforge.operators.trials import metric_spread
from cohortforge.plans import evaluation, explanations, inputs, profiles
from cohortforge.plans.jobs import job
from cohortforge.plans.model_reports import CONTRIBUTION_SUMMARY, RECALIBRATION
from cohortforge.plans.modelling import stored_settings
from cohortforge.session import run_concurrently
from cohortforge.sources.store import Store


@job
def cohort_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries at each stage from raw registry to observed outcome, for the flow diagram."""
    return compute_cohort_flow(
        inputs.read_cleaned_entries(spark, data_dir, (*EXCLUSION_FIELDS, "mrs90"))
    )


@job
def outcome_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases with a valid 90-day outcome, overall and per split."""
    return documentation.outcome_counts(inputs.cohort(spark, data_dir))


@job
def missingness_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each variable's missing rate, overall and per split, and how a model handles its missing values."""
    return documentation.missingness(inputs.cohort(spark, data_dir))


@job
def predictor_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data dictionary for the model-ready table, flagging the variables used by the current model."""
    model = get_latest_model(inputs.models(spark, data_dir))
    model_ready_df = model_ready(inputs.cases(spark, data_dir))
    return documentation.variable_dictionary(
        model_ready_df, model.features if model else []
    )


@job
def model_spec_table(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write each model's nested specification as JSON, and return it flattened into key-value rows."""
    return _publish_specifications(
        inputs.models(spark, data_dir), store or Store(spark)
    )


@job
def report_bundle(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Build the ten report tables from the input tables, publish them as one bundle and return their dimensions.

    A rerun replaces the whole bundle atomically. The baseline by outcome is written as a separate dataset.
    """
    store = store or Store(spark)
    report_jobs = {
        "1_cohort_flow": cohort_flow,
        "2_outcome_availability": outcome_availability,
        "3_missingness": missingness_by_split,
        "4_predictor_dictionary": predictor_dictionary,
        "5_model_spec": partial(model_spec_table, store=store),
        "6_cv_summary": evaluation.cv_summary,
        "7_performance_summary": evaluation.performance_summary,
        "8_threshold_performance": evaluation.threshold_performance,
        "9_contribution_top30": explanations.contribution_top30,
        "10_dca_summary": evaluation.decision_curve_summary,
    }
    sheet_builders = {
        sheet: partial(build, spark, data_dir) for sheet, build in report_jobs.items()
    }
    bundle_dir, _ = run_concurrently(
        spark,
        lambda: store.write_bundle("report_bundle", sheet_builders),
        lambda: profiles.baseline_by_outcome(spark, data_dir, store),
    )

    def get_sheet_size(sheet_no: int, sheet: str) -> tuple[str, int, int, int]:
        sheet_df = store.load("report_bundle", [f"{bundle_dir}/{sheet}"])
        return sheet, sheet_no, sheet_df.count(), len(sheet_df.columns)

    sizes = run_concurrently(
        spark,
        *(
            partial(get_sheet_size, sheet_no, sheet)
            for sheet_no, sheet in enumerate(sheet_builders, 1)
        ),
    )
    return literal_table(
        spark, sizes, "sheet string, sheet_no int, n_rows bigint, n_columns int"
    )


def publish_study_report(store: Store) -> None:
    """Publish the ten report tables for the cohort and recalibrated model that a study run wrote to ``store``."""
    spark = store.spark
    features = load_model(store).features
    cohort_df = store.read("split")
    calibration, (family, hyperparams) = store.read(
        "recalibration", RECALIBRATION
    ).first(), stored_settings(store)
    model_df = literal_table(
        spark,
        [
            (
                1,
                features,
                calibration.cal_a,
                calibration.cal_b,
                json.dumps({"family": family, **asdict(hyperparams)}),
            )
        ],
        "model_id bigint, features array<string>, cal_a double, cal_b double, spec_json string",
    )
    calibrated_proba = recalibrate(
        F.col("y_pred_proba"), calibration.cal_a, calibration.cal_b
    )
    test_df = store.read("test_predictions").withColumn("proba_good", calibrated_proba)
    top_features_df = store.read("contribution_summary", CONTRIBUTION_SUMMARY).filter(
        f"split = 'test' AND rank_no <= {explanations.FEATURES_PER_MODEL}"
    )
    sheet_builders = {
        "1_cohort_flow": lambda: compute_cohort_flow(store.read("clean")),
        "2_outcome_availability": lambda: documentation.outcome_counts(cohort_df),
        "3_missingness": lambda: documentation.missingness(cohort_df),
        "4_predictor_dictionary": lambda: documentation.variable_dictionary(
            store.read("ready"), features
        ),
        "5_model_spec": lambda: _publish_specifications(model_df, store),
        "6_cv_summary": lambda: metric_spread(store.read("fold_metrics")),
        "7_performance_summary": lambda: store.read("calibration_metrics"),
        "8_threshold_performance": lambda: decisions.compute_threshold_metrics(
            test_df, []
        ),
        "9_contribution_top30": lambda: top_features_df.select(
            "rank_no", "feature", "mean_abs_contribution"
        ),
        "10_dca_summary": lambda: decisions.summarize_decision_curve(
            decisions.net_benefit(test_df, []), []
        ),
    }
    run_concurrently(
        spark,
        lambda: store.write_bundle("study_report", sheet_builders),
        lambda: profiles.publish_outcome_baseline(store.read("train"), store),
    )


def _publish_specifications(models_df: DataFrame, store: Store) -> DataFrame:
    specs_df = documentation.specifications(models_df)
    store.write("model_spec", specs_df)
    return documentation.flatten(specs_df)
