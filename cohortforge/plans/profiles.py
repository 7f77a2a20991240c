"""Cohort profiling jobs: univariate distributions and comparisons between groups of cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.clinical import (
    BINARY_COLUMNS,
    CATEGORICAL_COLUMNS,
    CATEGORICAL_PREDICTORS,
    CLINICAL_COLUMNS,
    CONTINUOUS_PREDICTORS,
    CONTINUOUS_COLUMNS,
    NUMERIC_FEATURES,
    NUMERIC_PREDICTORS,
    ONSET_COLUMNS,
    INTERACTION_TERMS,
)
from cohortforge.operators import balance, profile, quantiles
from cohortforge.operators.cohort import SPLITS, validate_label
from cohortforge.operators.frames import require_columns
from cohortforge.operators.ordering import desc_rounded, with_row_number
from cohortforge.plans import inputs
from cohortforge.plans.jobs import job
from cohortforge.session import run_concurrently
from cohortforge.sources.store import Store

MAIN_CATEGORIES = (
    "etiology",
    "procedure_type",
    "anesthesia",
    "ivt_different_hospital",
    "sex",
    "hemisphere",
    "occlusion_site",
)
MAIN_MEASURES = (
    "age",
    "aspects",
    "bmi",
    "cholesterol",
    "glycemia",
    "nihss_7d",
    "mrs90",
)
SEVERITY_BINS = dict.fromkeys(
    ("admission_nihss", "nihss_24h", "nihss_7d"),
    profile.Bins(n_bins=22, low=0.0, high=44.0),
)


@job
def category_top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent levels of the main categorical columns, including missing values."""
    return profile.top_levels(inputs.cases(spark, data_dir), MAIN_CATEGORIES, k=15)


@job
def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quartiles for the main numeric columns."""
    return profile.describe(inputs.cases(spark, data_dir), MAIN_MEASURES)


@job
def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the NIHSS scores (two-point bins) and ASPECTS (11 bins over its observed range)."""
    cases_df = inputs.cases(spark, data_dir)
    return profile.histograms(
        cases_df,
        {**SEVERITY_BINS, **profile.bins_from_range(cases_df, "aspects", n_bins=11)},
    )


@job
def plausible_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric predictor's training median and 1st to 99th percentile range, for form input limits."""
    return quantiles.trimmed_ranges(
        inputs.records(spark, data_dir, "train"), NUMERIC_PREDICTORS
    )


@job
def approx_plausible_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and 1st/99th percentiles of each continuous feature in one training set scan."""
    train_df = inputs.records(spark, data_dir, "train")
    return quantiles.approx_quantiles(
        train_df,
        (*CONTINUOUS_PREDICTORS, *INTERACTION_TERMS),
        (0.01, 0.25, 0.5, 0.75, 0.99),
    )


@job
def baseline_by_split(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compare every variable between train and test, and rank them by standardised mean difference."""
    return publish_baseline(inputs.cohort(spark, data_dir), store or Store(spark))


def publish_baseline(cohort: DataFrame, store: Store) -> DataFrame:
    """Write a split cohort's baseline table and ranked standardised mean differences as CSV."""
    require_columns(cohort, ["split"], "The cohort")
    comparison = balance.compare_groups(
        cohort,
        "split",
        SPLITS,
        (*CONTINUOUS_COLUMNS, *BINARY_COLUMNS),
        (*ONSET_COLUMNS, *CATEGORICAL_COLUMNS),
    )
    summary_df = with_row_number(
        comparison.summary, [], [desc_rounded(F.abs("smd")), "variable"], "smd_rank"
    )
    run_concurrently(
        store.spark,
        lambda: store.write("baseline_table", comparison.table()),
        lambda: store.write(
            "baseline_smd", summary_df.select("smd_rank", "variable", "smd")
        ),
    )
    return summary_df


@job
def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per missingness pattern to show which clinical columns are missing together."""
    return profile.gap_patterns(inputs.cases(spark, data_dir), CLINICAL_COLUMNS)


@job
def baseline_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each categorical level in train and test, and report its imbalance."""
    return balance.level_balance(
        inputs.cohort(spark, data_dir), "split", SPLITS, CATEGORICAL_COLUMNS
    )


@job
def baseline_by_outcome(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Compare every model feature between good and poor outcomes in the training set, and write the table as CSV."""
    return publish_outcome_baseline(
        inputs.records(spark, data_dir, "train"), store or Store(spark)
    )


def publish_outcome_baseline(train_df: DataFrame, store: Store) -> DataFrame:
    """Write the baseline table by outcome for the given labelled records as CSV."""
    labelled_df = train_df.withColumn(
        "outcome", F.when(validate_label("y_true") == 1, "good").otherwise("poor")
    )
    comparison = balance.compare_groups(
        labelled_df,
        "outcome",
        ("good", "poor"),
        NUMERIC_FEATURES,
        CATEGORICAL_PREDICTORS,
    )
    store.write("baseline_by_outcome", comparison.table())
    return comparison.summary


@job
def centre_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find centres with an unusual case mix using a one-vs-rest comparison of their predictors."""
    comparison_df = balance.compare_one_vs_rest(
        inputs.cases(spark, data_dir), "centre_id", NUMERIC_PREDICTORS
    )
    return comparison_df.withColumnsRenamed(
        {f"own_{stat}": f"centre_{stat}" for stat in ("n", "mean", "sd")}
    )


@job
def yearly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each onset year's predictors with all earlier years, to help choose the train/test cutoff."""
    cohort_df = inputs.cohort(spark, data_dir)
    return balance.compare_with_prior_years(
        cohort_df, "onset_year", NUMERIC_PREDICTORS, CATEGORICAL_PREDICTORS
    )
