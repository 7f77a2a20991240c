"""Shared readers for the input tables used by many jobs.

``parallel`` repartitions a small table across all cores, which helps before expensive per-row transformations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.clinical import REGISTRY_FIELDS
from cohortforge.functions.text import YES_NO
from cohortforge.models.trees import TreeModel
from cohortforge.operators.calibration import with_stored_calibration
from cohortforge.operators.cleaning import Vocabulary, clean
from cohortforge.operators.cohort import (
    select_labelled_features,
    filter_split,
    with_split,
)
from cohortforge.operators.frames import nan_to_null, repartition_if_small
from cohortforge.operators.metrics import filter_valid_scores
from cohortforge.sources.tables import read_map, read_table, get_table_fingerprint


def read_raw_entries(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = REGISTRY_FIELDS
) -> DataFrame:
    """Read the ID columns and the given fields from the raw registry table."""
    return repartition_if_small(read_table(spark, data_dir, "registry_raw")).selectExpr(
        "entry_id", "centre_id", *fields
    )


def read_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Read the registry's value mappings and yes/no tokens.

    The optional ``yes_no_tokens`` table extends the default tokens. Mapping a token to null disables it.
    """
    overrides = (
        read_map(spark, data_dir, "yes_no_tokens")
        if get_table_fingerprint(spark, data_dir, "yes_no_tokens")
        else {}
    )
    yes_no = YES_NO | {
        token.lower(): is_yes for token, is_yes in overrides.items() if token
    }
    return Vocabulary(read_map(spark, data_dir, "value_map"), yes_no)


def read_cleaned_entries(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = REGISTRY_FIELDS
) -> DataFrame:
    """Read the ID columns and the given fields from the raw registry table and clean them."""
    return clean(
        read_raw_entries(spark, data_dir, fields), read_vocabulary(spark, data_dir)
    )


def cases(spark: SparkSession, data_dir: str, parallel: bool = False) -> DataFrame:
    """Read the typed case records, replacing NaN with null."""
    cases_df = read_table(spark, data_dir, "case_records")
    return nan_to_null(repartition_if_small(cases_df) if parallel else cases_df)


def cohort(spark: SparkSession, data_dir: str, parallel: bool = False) -> DataFrame:
    """Read the cases and add the ``onset_year`` and ``split`` columns."""
    return with_split(cases(spark, data_dir, parallel))


def records(
    spark: SparkSession, data_dir: str, split: str | None = None, parallel: bool = False
) -> DataFrame:
    """Return the features and label for cases with an outcome, optionally filtered to one ``split``."""
    cohort_df = cohort(spark, data_dir, parallel)
    return select_labelled_features(
        filter_split(cohort_df, split) if split else cohort_df
    )


def predictions(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Read logged predictions with a valid label and probability, optionally filtered to ``datasets``."""
    valid_df = filter_valid_scores(read_table(spark, data_dir, "predictions"))
    return valid_df.filter(F.col("dataset").isin(*datasets)) if datasets else valid_df


def read_calibrated_predictions(
    spark: SparkSession, data_dir: str, *datasets: str
) -> DataFrame:
    """Read ``predictions`` and add ``proba_good``, the probability after each model's stored recalibration."""
    return with_stored_calibration(
        predictions(spark, data_dir, *datasets), models(spark, data_dir)
    )


def models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of stored models, replacing NaN with null."""
    return nan_to_null(read_table(spark, data_dir, "risk_models"))


def load_current_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """Load the current model from the model store."""
    return TreeModel.load(
        models(spark, data_dir), read_table(spark, data_dir, "model_trees")
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prognosis form requests, deduplicated by ``request_id``."""
    return read_table(spark, data_dir, "form_requests").dropDuplicates(["request_id"])
