"""Data quality rules and cross-row checks for the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.clinical import (
    MRS_GRADES,
    NO_FINDING,
    POSTERIOR_SIDE,
    POSTERIOR_SITES,
    PREDICTORS,
)
from cohortforge.operators.frames import with_sql_columns, lookup_table
from cohortforge.operators.ordering import running_totals
from cohortforge.operators.rules import (
    Rule,
    filter_applicable_rules,
    at_most,
    blank,
    first_violated_rule,
    in_order,
    one_of,
    within,
)

TIME_ORDER_RULES = (
    in_order("ivt_gt_puncture", "onset_to_ivt_min", "onset_to_puncture_min"),
    in_order("puncture_gt_recan", "onset_to_puncture_min", "onset_to_recan_min"),
)

# Impossible values that exclude a case from the study. Each exclusion is attributed to the first violated rule.
EXCLUSION_RULES = (
    *TIME_ORDER_RULES,
    at_most("aspects_gt10", "aspects", 10),
    at_most("nihss_24h_gt42", "nihss_24h", 42),
    at_most("nihss_7d_gt42", "nihss_7d", 42),
)

# Raw fields needed to evaluate exclusions. Cleaning uses ivt_given to decide whether the IVT time applies.
EXCLUSION_FIELDS = (
    "ivt_given",
    *dict.fromkeys(name for rule in EXCLUSION_RULES for name in rule.columns),
)

# Invalid values are set to null without dropping the case. A suspect day-7 NIHSS score is only flagged.
REPAIR_RULES = (
    *TIME_ORDER_RULES,
    within("aspects_out_of_range", "aspects", 0, 10),
    one_of("mrs_before_out_of_range", "mrs_before", MRS_GRADES),
    one_of("mrs90_out_of_range", "mrs90", MRS_GRADES),
    at_most("nihss7d_blanked_gt_99", "nihss_7d", 99),
)
SUSPECT_SEVERITY_RULE = at_most("nihss7d_flag_gt_42", "nihss_7d", 42)
VALIDATION_RULES = (*REPAIR_RULES, SUSPECT_SEVERITY_RULE)

# Cross-field consistency checks.
SITE_CONFLICT_RULES = (
    Rule(
        "posterior_site_other_side",
        f"occlusion_site IN {POSTERIOR_SITES} AND hemisphere != '{POSTERIOR_SIDE}'",
        ("occlusion_site", "hemisphere"),
    ),
    Rule(
        "other_site_posterior_side",
        f"occlusion_site NOT IN {POSTERIOR_SITES} AND hemisphere = '{POSTERIOR_SIDE}'",
        ("occlusion_site", "hemisphere"),
    ),
)
IVT_CONFLICT_RULES = (
    Rule(
        "time_without_ivt",
        "ivt_given = 0 AND onset_to_ivt_min IS NOT NULL",
        ("ivt_given", "onset_to_ivt_min"),
    ),
    Rule(
        "drug_without_ivt",
        f"ivt_given = 0 AND thrombolytics != '{NO_FINDING}'",
        ("ivt_given", "thrombolytics"),
    ),
    Rule(
        "hospital_without_ivt",
        f"ivt_given = 0 AND ivt_different_hospital != '{NO_FINDING}'",
        ("ivt_given", "ivt_different_hospital"),
    ),
)

# Violations of these rules are reported to the centres. The duplicate check requires with_patient_counts.
TIME_WITHOUT_IVT_RULE = Rule(
    "ivt_time_present_despite_no_ivt",
    "ivt_given = 0 AND onset_to_ivt_min IS NOT NULL",
    ("ivt_given", "onset_to_ivt_min"),
    scope="ivt_given = 0",
)
CENTRE_RULES = (
    TIME_WITHOUT_IVT_RULE,
    Rule("duplicate_patient_id", "n_records > 1", ("n_records",), scope="true"),
    *EXCLUSION_RULES,
    at_most("admission_nihss_gt42", "admission_nihss", 42),
)


def repair(cases: DataFrame) -> DataFrame:
    """Set invalid values to null, flag suspect day-7 NIHSS scores and cast mRS grades to integers."""
    if "nihss_7d" in cases.columns:
        cases = with_sql_columns(cases, {"nihss_7d_flag": SUSPECT_SEVERITY_RULE.broken})
    mrs_casts = {
        name: f"int({name})"
        for name in ("mrs_before", "mrs90")
        if name in cases.columns
    }
    return with_sql_columns(
        blank(cases, filter_applicable_rules(cases, REPAIR_RULES)), mrs_casts
    )


def with_patient_counts(cases: DataFrame) -> DataFrame:
    """Add ``n_records``, the number of cases with the same patient ID. Null IDs are treated as equal."""
    counts = cases.groupBy(F.col("patient_id").alias("_patient")).agg(
        F.count("*").alias("n_records")
    )
    duplicate_counts = lookup_table(counts.filter("n_records > 1"))
    joined_df = cases.join(
        duplicate_counts, F.col("patient_id").eqNullSafe(F.col("_patient")), "left"
    )
    return joined_df.drop("_patient").fillna(1, ["n_records"])


def find_duplicate_patients(cases: DataFrame) -> DataFrame:
    """Return cases with a duplicate patient ID, numbered by onset in ``seq_no``.

    A placeholder ID can cause heavy skew, so rows are numbered using range partitions.
    """
    duplicates = (
        with_patient_counts(cases).filter("n_records > 1").withColumn("cases", F.lit(1))
    )
    onset_order = [
        F.asc_nulls_last("onset_date"),
        F.asc_nulls_last("onset_time"),
        "record_id",
    ]
    numbered_df = running_totals(duplicates, ["patient_id"], onset_order, ["cases"])
    return numbered_df.select(
        *cases.columns, "n_records", (F.col("cases_before") + 1).alias("seq_no")
    )


def centre_scorecard(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per centre with submission counts, exclusion counts and the completeness of retained rows."""
    validated_df = repair(
        cleaned_df.withColumn("kept", first_violated_rule(EXCLUSION_RULES).isNull())
    )
    null_counts_df = validated_df.withColumn(
        "n_gaps", F.expr(" + ".join(f"int({name} IS NULL)" for name in PREDICTORS))
    )
    # Duplicates of an entry share a patient ID, so per-patient distinct counts sum to the centre's distinct count.
    patient_stats = null_counts_df.groupBy("centre_id", "patient_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("entry_id").alias("n_entries"),
        F.expr("count_if(kept) AS n_kept"),
        F.expr("sum(IF(kept, n_gaps, 0)) AS n_gaps"),
        F.expr("count_if(kept AND mrs90 IS NOT NULL) AS n_outcomes"),
        F.expr("count_if(kept AND ivt_given = 1) AS n_treated"),
        F.expr(
            "count_if(kept AND ivt_given = 1 AND onset_to_ivt_min IS NOT NULL) AS n_timed"
        ),
    )
    return patient_stats.groupBy("centre_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_entries").alias("n_entries"),
        F.count("patient_id").alias("n_patients"),
        F.expr("sum(n_rows - n_kept) AS n_excluded"),
        F.expr(
            f"try_divide(sum(n_gaps), sum(n_kept)) / {len(PREDICTORS)} AS missing_predictor_share"
        ),
        F.expr("try_divide(sum(n_outcomes), sum(n_kept)) AS outcome_share"),
        F.expr("try_divide(sum(n_timed), sum(n_treated)) AS ivt_time_share"),
    )
