"""Data quality jobs that detect, exclude and repair invalid data in the typed cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortforge.clinical import CATEGORICAL_COLUMNS, ONSET_COLUMNS, PREDICTORS
from cohortforge.operators import quality, rules
from cohortforge.operators.audit import audit, build_audit_document
from cohortforge.operators.profile import presence_crosstab, token_counts
from cohortforge.plans import inputs
from cohortforge.plans.jobs import job
from cohortforge.session import run_concurrently, materialize
from cohortforge.sources.store import Store

# Null placeholder strings that cleaning should have removed.
RESIDUAL_NULL_TOKENS = ("None", "none", "NONE", "NaN", "nan", "N/A", "NA", "?", " ")
TOP_K_VIOLATIONS = 20


@job
def exclude_invalid_cases(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Drop cases with invalid times or scores, and write the valid cohort and a per-rule exclusion log."""
    store, cases = store or Store(spark), inputs.cases(spark, data_dir)
    valid_df, _ = run_concurrently(
        spark,
        lambda: store.keep(
            "valid_cases", rules.exclude(cases, quality.EXCLUSION_RULES)
        ),
        lambda: store.write(
            "case_exclusion_log", rules.waterfall(cases, quality.EXCLUSION_RULES)
        ),
    )
    return valid_df


@job
def exclusion_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count excluded cases by the first rule they violate, with cumulative and remaining counts."""
    return rules.waterfall(inputs.cases(spark, data_dir), quality.EXCLUSION_RULES)


@job
def validate_and_fix(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Set out-of-order times and out-of-range scores to null and write the repaired cohort. No cases are dropped."""
    repaired_df = (store or Store(spark)).keep(
        "validated_cases", quality.repair(inputs.cases(spark, data_dir))
    )
    rule_columns = dict.fromkeys(
        name for rule in quality.REPAIR_RULES for name in rule.columns
    )
    return repaired_df.selectExpr(
        "record_id", *rule_columns, "nihss_7d_flag", "n_blanked"
    )


@job
def violation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per case and violated time-order or range rule, with the invalid value."""
    return list_violations(inputs.cases(spark, data_dir))


def list_violations(cases: DataFrame) -> DataFrame:
    """Build the violation log for a typed cohort."""
    observed_col = rules.violation_operand(quality.VALIDATION_RULES).alias("observed")
    return rules.violations(cases, quality.VALIDATION_RULES).select(
        "rule_name", "record_id", "patient_id", observed_col
    )


@job
def time_order_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest violations of each time-order rule, with the rule's violation rate."""
    top_violations_df = rules.top_order_violations(
        inputs.cases(spark, data_dir),
        quality.TIME_ORDER_RULES,
        "record_id",
        TOP_K_VIOLATIONS,
    )
    return top_violations_df.selectExpr(
        "rule_name",
        "rank_no",
        "record_id",
        "patient_id",
        "first_min",
        "second_min",
        "delta_min",
        "offender_share",
    )


@job
def duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all cases with a duplicate ``patient_id``, numbered in order of onset."""
    cases = inputs.cases(spark, data_dir).select(
        "record_id", "patient_id", "centre_id", *ONSET_COLUMNS
    )
    return quality.find_duplicate_patients(cases)


@job
def cross_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cases whose occlusion site and hemisphere conflict, or that have IVT details when IVT was not given."""
    conflicts_df = rules.violations(
        inputs.cases(spark, data_dir),
        quality.SITE_CONFLICT_RULES + quality.IVT_CONFLICT_RULES,
    )
    return conflicts_df.select("record_id", "rule_name", "centre_id")


@job
def ivt_time_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by whether IVT was given and whether its time was recorded."""
    crosstab_df = presence_crosstab(
        inputs.cases(spark, data_dir), "ivt_given", "onset_to_ivt_min"
    )
    return crosstab_df.withColumnsRenamed(
        {"n_with": "n_with_time", "n_without": "n_without_time"}
    )


@job
def residual_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null placeholder strings remaining in a typed cohort."""
    return token_counts(
        inputs.cases(spark, data_dir),
        ("onset_time", *CATEGORICAL_COLUMNS),
        RESIDUAL_NULL_TOKENS,
    )


@job
def export_violation_lists(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the failing cases as CSV, partitioned by violated rule, and return the violation counts per rule."""
    store = store or Store(spark)
    rule_columns = dict.fromkeys(
        name for rule in quality.CENTRE_RULES for name in rule.columns
    )
    with_counts_df = quality.with_patient_counts(inputs.cases(spark, data_dir))
    cases = with_counts_df.selectExpr(
        "record_id", "patient_id", "centre_id", *ONSET_COLUMNS, *rule_columns
    )
    store.write(
        "violation_lists",
        rules.violations(cases, quality.CENTRE_RULES),
        partition_by=["rule_name"],
    )
    return rules.violation_counts(cases, quality.CENTRE_RULES)


@job
def audit_report(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Profile the unmodified cases: shape, highest missingness, outcomes, logic errors and rule violations."""
    return publish_audit(inputs.cases(spark, data_dir), store or Store(spark))


def publish_audit(cases: DataFrame, store: Store) -> DataFrame:
    """Audit a typed cohort and write the result as JSON, both with and without the rule violations."""
    report_df = materialize(audit(cases))
    document_df = build_audit_document(report_df)
    run_concurrently(
        store.spark,
        lambda: store.write("audit_report", document_df.select("audit.*")),
        lambda: store.write("data_profile", document_df),
    )
    return report_df


@job
def centre_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per centre with its delivered and excluded counts and the completeness of retained entries."""
    fields = dict.fromkeys(
        ("patient_id", *PREDICTORS, *quality.EXCLUSION_FIELDS, "mrs90")
    )
    return quality.centre_scorecard(
        inputs.read_cleaned_entries(spark, data_dir, list(fields))
    )
