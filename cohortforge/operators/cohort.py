"""Build the study cohort from validated cases: temporal train/test split, features and outcome label."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.clinical import (
    CLINICAL_COLUMNS,
    FEATURES,
    LAST_TRAIN_YEAR,
    MRS_GRADES,
    PREDICTORS,
    INTERACTION_TERMS,
    MAX_GOOD_OUTCOME_MRS,
    indicator,
)
from cohortforge.functions.constants import typed_literal, sql_string_literal
from cohortforge.functions.dates import parse_iso_date
from cohortforge.operators.frames import (
    with_sql_columns,
    require_columns,
    aggregate_to_rows,
)
from cohortforge.operators.quality import EXCLUSION_RULES
from cohortforge.operators.rules import first_violated_rule

SPLITS = ("train", "test")
HAS_OUTCOME = f"mrs90 IN {MRS_GRADES}"

# Stages of the cohort flow diagram: name, description and SQL predicate for the included rows.
_COHORT_FLOW_STAGES = (
    ("raw_registry", "Entries delivered by the centres.", "true"),
    ("cleaned", "Entries with translated and typed values.", "true"),
    ("valid", "Entries without impossible times or scores.", "kept"),
    ("validated", "Valid entries with wrong values blanked.", "kept"),
    ("split_annotated", "Validated entries labelled as train or test.", "kept"),
    (
        "mrs90_observed",
        "Labelled entries whose outcome at day 90 is known.",
        f"kept AND {HAS_OUTCOME}",
    ),
)


def with_onset_year(cases: DataFrame) -> DataFrame:
    """Add ``onset_year`` from a date or string ``onset_date``; null if the date is missing or unparseable."""
    require_columns(cases, ["onset_date"], "The cohort")
    onset = F.col("onset_date")
    is_string = dict(cases.dtypes)["onset_date"] == "string"
    return cases.withColumn(
        "onset_year", F.year(parse_iso_date(onset) if is_string else onset)
    )


def with_split(cases: DataFrame, last_train_year: int = LAST_TRAIN_YEAR) -> DataFrame:
    """Add ``onset_year`` and ``split``. Cases without a parseable date default to train, regardless of their actual year."""
    split = F.when(F.col("onset_year") > last_train_year, "test").otherwise("train")
    return with_onset_year(cases).withColumn("split", split)


def undated_entries(
    entries: DataFrame, last_train_year: int = LAST_TRAIN_YEAR
) -> DataFrame:
    """Count entries that default to train because they lack a parseable onset date, and how many have an outcome."""
    extracted_year = "try_cast(regexp_extract(onset_date, '(?<![0-9])((?:19|20)[0-9]{2})', 1) AS int)"
    is_unparseable = "onset_year IS NULL AND onset_date IS NOT NULL"
    conditions = {
        "missing": "onset_date IS NULL",
        "unreadable": is_unparseable,
        "unreadable_naming_test_year": f"{is_unparseable} AND {extracted_year} > {last_train_year}",
    }
    row_aggregates = {
        reason: {
            "n_entries": f"count_if({condition})",
            "n_with_outcome": f"count_if({condition} AND {HAS_OUTCOME})",
        }
        for reason, condition in conditions.items()
    }
    return aggregate_to_rows(with_onset_year(entries), "onset_date_is", row_aggregates)


def filter_split(
    cases: DataFrame, split: str, last_train_year: int = LAST_TRAIN_YEAR
) -> DataFrame:
    """Return the train or test cases of a table with typed dates, using a filter that supports predicate pushdown."""
    onset = F.col("onset_date")
    cutoff_date = datetime.date(last_train_year, 12, 31)
    return cases.filter(
        {"train": onset.isNull() | (onset <= cutoff_date), "test": onset > cutoff_date}[
            split
        ]
    )


def with_missing_indicators(
    cases: DataFrame, columns: Sequence[str] = CLINICAL_COLUMNS
) -> DataFrame:
    """Add a missing-value indicator for each of ``columns`` present in the table."""
    return with_sql_columns(
        cases,
        {
            indicator(name): f"int({name} IS NULL)"
            for name in columns
            if name in cases.columns
        },
    )


def with_interactions(cases: DataFrame) -> DataFrame:
    """Add the interaction features, which are null if any factor is null."""
    return with_sql_columns(
        cases,
        {name: " * ".join(factors) for name, factors in INTERACTION_TERMS.items()},
    )


def with_derived_features(cases: DataFrame) -> DataFrame:
    """Add the predictors' missing-value indicators and interaction features."""
    require_columns(cases, PREDICTORS, "The cohort")
    return with_interactions(with_missing_indicators(cases, PREDICTORS))


def model_ready(validated: DataFrame) -> DataFrame:
    """Return the validated cohort with ``onset_year`` and all missing-value indicators. No values are imputed."""
    return with_missing_indicators(
        with_onset_year(validated.drop("nihss_7d_flag", "n_blanked"))
    )


def select_labelled_features(cohort_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ids, ``split``, ``y_true`` (1 for a good outcome), features and ``extra_cols`` for cases with an outcome."""
    require_columns(
        cohort_df, ["record_id", "patient_id", "split", "mrs90"], "The cohort"
    )
    features_df = with_derived_features(cohort_df.filter(HAS_OUTCOME))
    label_sql = f"int(mrs90 <= {MAX_GOOD_OUTCOME_MRS}) AS y_true"
    return features_df.selectExpr(
        "record_id", "patient_id", "split", label_sql, *FEATURES, *extra_cols
    )


def validate_label(label_col: str) -> Column:
    """Cast the label column to an integer, failing the job with a clear error for any value other than 0 or 1."""
    message = F.format_string(
        "The label %s must be 0 or 1, not %s", F.lit(label_col), label_col
    )
    return F.when(F.col(label_col).isin(0, 1), F.col(label_col).cast("int")).otherwise(
        F.raise_error(message)
    )


def join_case_columns(
    log_df: DataFrame, cases: DataFrame, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``columns`` from ``cases`` to the log on ``record_id``.

    Both sides can be large, so there is no join hint. Only the join key and requested columns of ``cases`` are
    shuffled, and adaptive query execution handles skewed record ids in the log.
    """
    require_columns(log_df, ["record_id"], "The log")
    require_columns(cases, ["record_id", *columns], "The cohort")
    return log_df.join(cases.select("record_id", *columns), "record_id", how)


def explode_age_groups(age: Column, cutoffs: Sequence[int]) -> Column:
    """Generate one row per cutoff with ``age_cut`` and ``age_group``, e.g. ``<50``, ``≥50`` or ``unknown``."""

    def build_age_group(cutoff: Column) -> Column:
        prefix = F.when(age < cutoff, "<").when(age >= cutoff, "≥")
        label = F.coalesce(F.concat(prefix, cutoff.cast("string")), F.lit("unknown"))
        return F.struct(cutoff.alias("age_cut"), label.alias("age_group"))

    return F.inline(F.transform(typed_literal(cutoffs, "array<int>"), build_age_group))


def compute_cohort_flow(cleaned_df: DataFrame) -> DataFrame:
    """Count the cleaned entries remaining at each stage of the study, in a single scan."""
    stage_aggregates = {
        name: {
            "step_no": str(step_no),
            "description": sql_string_literal(description),
            "n_patients": f"count_if({condition})",
        }
        for step_no, (name, description, condition) in enumerate(
            _COHORT_FLOW_STAGES, start=1
        )
    }
    flagged_df = cleaned_df.withColumn(
        "kept", first_violated_rule(EXCLUSION_RULES).isNull()
    )
    return aggregate_to_rows(flagged_df, "step_name", stage_aggregates).select(
        "step_no", "step_name", "description", "n_patients"
    )
