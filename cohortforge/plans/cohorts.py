"""Jobs that build the study cohort and the modelling datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.clinical import (
    CATEGORICAL_PREDICTORS,
    EXPLANATION_SAMPLE_SIZE,
    LAST_TRAIN_YEAR,
    NUMERIC_PREDICTORS,
    PREDICTORS,
)
from cohortforge.models.selection import VALIDATION_CV_SPLITS
from cohortforge.operators.codes import assign_category_codes, recover_category_codes
from cohortforge.operators.cohort import model_ready, join_case_columns, with_split
from cohortforge.operators.defaults import as_defaults, fill_gaps, typical_values
from cohortforge.operators.quality import EXCLUSION_RULES, repair
from cohortforge.operators.rules import exclude
from cohortforge.operators.sampling import draw_sample, with_folds
from cohortforge.plans import inputs
from cohortforge.plans.jobs import job
from cohortforge.sources.store import Store
from cohortforge.sources.tables import read_table


@job
def prepare_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model-ready table from raw entries in one pass: clean, exclude, repair and flag missing values."""
    return model_ready(
        repair(exclude(inputs.read_cleaned_entries(spark, data_dir), EXCLUSION_RULES))
    )


@job
def temporal_split(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    last_train_year: int = LAST_TRAIN_YEAR,
) -> DataFrame:
    """Assign each case to the train or test split by onset year, and store the result."""
    return (store or Store(spark)).keep(
        "split_cases", with_split(inputs.cases(spark, data_dir), last_train_year)
    )


@job
def modeling_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split, label and 63 pre-treatment features for every case with a known outcome."""
    return inputs.records(spark, data_dir).withColumnRenamed("y_true", "mrs90_good")


@job
def attach_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the patient ID and current split to each logged prediction, and flag whether it matches a case."""
    predictions = read_table(spark, data_dir, "predictions")
    return join_case_columns(
        predictions, inputs.cohort(spark, data_dir), ["patient_id", "split"]
    ).selectExpr(
        "prediction_id",
        "model_id",
        "record_id",
        "dataset",
        "split IS NOT NULL AS matched",
        "patient_id",
        "split",
    )


@job
def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign integer codes to the levels of each categorical predictor, consistently across train and test."""
    return assign_category_codes(
        inputs.records(spark, data_dir), CATEGORICAL_PREDICTORS
    )


@job
def category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each stored model's category encoding from its logged training inputs."""
    explanations = read_table(spark, data_dir, "explanations").filter(
        "dataset = 'train'"
    )
    variables = [name for name in CATEGORICAL_PREDICTORS if name != "sex"]
    return recover_category_codes(
        explanations,
        inputs.cases(spark, data_dir),
        inputs.models(spark, data_dir),
        variables,
    )


@job
def training_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's imputation value (median or mode) from the training set."""
    return typical_values(
        inputs.records(spark, data_dir, "train"),
        NUMERIC_PREDICTORS,
        CATEGORICAL_PREDICTORS,
    )


@job
def fill_missing_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing predictors for all cases, using defaults computed from the training set only."""
    defaults = as_defaults(training_defaults(spark, data_dir))
    imputed_df = fill_gaps(inputs.cases(spark, data_dir), PREDICTORS, defaults)
    return imputed_df.selectExpr("record_id", "n_filled", *PREDICTORS)


@job
def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training cases to 10 folds stratified by outcome, for each of 20 repeats."""
    folds_df = with_folds(
        inputs.records(spark, data_dir, "train", parallel=True), VALIDATION_CV_SPLITS
    )
    return folds_df.select(
        "record_id", F.posexplode("folds").alias("repeat_no", "fold_no"), "y_true"
    )


@job
def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 300 training cases whose feature contributions are compared with those of the test set."""
    train_df = inputs.records(spark, data_dir, "train").select("record_id", "y_true")
    population_size = train_df.select(F.count("*")).scalar().alias("n_population")
    return draw_sample(train_df, EXPLANATION_SAMPLE_SIZE).select(
        "sample_no", "record_id", "y_true", population_size
    )
