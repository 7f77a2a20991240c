"""Column definitions for the stroke registry and design constants for the outcome study."""

from __future__ import annotations

MEASURE = "measure"
BINARY = "binary"
CATEGORY = "category"
BEFORE = "before treatment"
AFTER = "after treatment"

# Every clinical column in schema order, with its variable type and when its value becomes available.
_COLUMN_SPECS = {
    "age": (MEASURE, BEFORE),
    "sex": (CATEGORY, BEFORE),
    "aspects": (MEASURE, BEFORE),
    "occlusion_site": (CATEGORY, BEFORE),
    "hemisphere": (CATEGORY, BEFORE),
    "procedure_type": (CATEGORY, AFTER),
    "stent_combo": (CATEGORY, AFTER),
    "extraction_system": (CATEGORY, AFTER),
    "thrombolytics": (CATEGORY, BEFORE),
    "procedure_duration": (MEASURE, AFTER),
    "tici": (CATEGORY, AFTER),
    "ivt_given": (BINARY, BEFORE),
    "ivt_different_hospital": (CATEGORY, BEFORE),
    "transfer_from_other_hospital": (CATEGORY, BEFORE),
    "iat_given": (BINARY, AFTER),
    "onset_to_ivt_min": (MEASURE, BEFORE),
    "onset_to_puncture_min": (MEASURE, BEFORE),
    "onset_to_recan_min": (MEASURE, AFTER),
    "admission_nihss": (MEASURE, BEFORE),
    "nihss_24h": (MEASURE, AFTER),
    "nihss_7d": (MEASURE, AFTER),
    "sich": (BINARY, AFTER),
    "non_sich": (BINARY, AFTER),
    "mrs_before": (MEASURE, BEFORE),
    "mrs90": (MEASURE, AFTER),
    "antithrombotics_before": (CATEGORY, BEFORE),
    "statins_before": (BINARY, BEFORE),
    "hypertension": (BINARY, BEFORE),
    "diabetes": (BINARY, BEFORE),
    "hyperlipidemia": (BINARY, BEFORE),
    "smoking": (BINARY, BEFORE),
    "alcohol_abuse": (BINARY, BEFORE),
    "bmi": (MEASURE, BEFORE),
    "arrhythmia": (BINARY, BEFORE),
    "tia_before": (BINARY, BEFORE),
    "cmp_before": (BINARY, BEFORE),
    "heart_condition": (CATEGORY, BEFORE),
    "systolic_bp": (MEASURE, BEFORE),
    "diastolic_bp": (MEASURE, BEFORE),
    "glycemia": (MEASURE, BEFORE),
    "cholesterol": (MEASURE, BEFORE),
    "etiology": (CATEGORY, BEFORE),
    "cerebral_edema": (BINARY, AFTER),
    "decompression_surgery": (BINARY, AFTER),
    "anesthesia": (CATEGORY, AFTER),
}
_SQL_TYPES = {MEASURE: "double", BINARY: "int", CATEGORY: "string"}

CLINICAL_COLUMNS = tuple(_COLUMN_SPECS)
CLINICAL_TYPES = {name: _SQL_TYPES[kind] for name, (kind, _) in _COLUMN_SPECS.items()}
CONTINUOUS_COLUMNS = tuple(
    name for name, (kind, _) in _COLUMN_SPECS.items() if kind == MEASURE
)
BINARY_COLUMNS = tuple(
    name for name, (kind, _) in _COLUMN_SPECS.items() if kind == BINARY
)
CATEGORICAL_COLUMNS = tuple(
    name for name, (kind, _) in _COLUMN_SPECS.items() if kind == CATEGORY
)
ONSET_COLUMNS = ("onset_date", "onset_time")
REGISTRY_FIELDS = ("patient_id", *ONSET_COLUMNS, *CLINICAL_COLUMNS)

PREDICTORS = tuple(
    name for name, (_, timing) in _COLUMN_SPECS.items() if timing == BEFORE
)
POST_TREATMENT_COLUMNS = tuple(
    name for name, (_, timing) in _COLUMN_SPECS.items() if timing == AFTER
)
CONTINUOUS_PREDICTORS = tuple(name for name in PREDICTORS if name in CONTINUOUS_COLUMNS)
BINARY_PREDICTORS = tuple(name for name in PREDICTORS if name in BINARY_COLUMNS)
CATEGORICAL_PREDICTORS = tuple(
    name for name in PREDICTORS if name in CATEGORICAL_COLUMNS
)
NUMERIC_PREDICTORS = tuple(
    name for name in PREDICTORS if name not in CATEGORICAL_COLUMNS
)


def indicator(column: str) -> str:
    """Return the name of the 0/1 missing-value indicator for ``column``."""
    return f"{column}_missing"


# Interaction features and their two factors.
INTERACTION_TERMS = {
    "age_x_nihss": ("age", "admission_nihss"),
    "onset_to_puncture_min_x_nihss": ("onset_to_puncture_min", "admission_nihss"),
    "age_x_onset_to_puncture_min": ("age", "onset_to_puncture_min"),
}

# Allow-list of model features. Prevents leakage from post-treatment columns and their missing-value indicators.
FEATURES = (*PREDICTORS, *map(indicator, PREDICTORS), *INTERACTION_TERMS)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_COLUMNS)

# Allowed direction of each predictor's effect on the probability of a good outcome. Others are unconstrained.
MONOTONE_CONSTRAINTS = {
    "age": -1,
    "admission_nihss": -1,
    "onset_to_puncture_min": -1,
    "glycemia": -1,
    "aspects": 1,
}

# Categorical levels with a special meaning.
NO_FINDING = "No finding"
POSTERIOR_SITES = ("BA", "AB+AV", "VA", "PCA")
POSTERIOR_SIDE = "Posterior circulation"

# Fields that only apply when intravenous thrombolysis (IVT) was given.
IVT_DETAIL_COLUMNS = ("onset_to_ivt_min", "thrombolytics", "ivt_different_hospital")

# Study design parameters.
MRS_GRADES = (0, 1, 2, 3, 4, 5, 6)
MAX_GOOD_OUTCOME_MRS = 2
LAST_TRAIN_YEAR = 2022
AGE_BIN_EDGES = (50, 75, 80, 85)
EXPLANATION_SAMPLE_SIZE = 300
SEED = 42
