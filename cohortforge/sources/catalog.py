"""Output catalog: the location and file format of every dataset that a job writes."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, replace

from cohortforge.errors import UsageError


@dataclass(frozen=True)
class CatalogEntry:
    """A dataset's location (absolute or relative to the output directory) and file format."""

    location: str
    format: str


def _build_layer_entries(layer: str, **formats: str) -> dict[str, CatalogEntry]:
    return {
        name: CatalogEntry(f"{layer}/{name}", file_format)
        for name, file_format in formats.items()
    }


DEFAULT_CATALOG = {
    **_build_layer_entries(
        "intake",
        landed_exports="text",
        export_records="parquet",
        patients="parquet",
        patient_changes="parquet",
        delivery_receipts="json",
        entries_without_patient="parquet",
    ),
    **_build_layer_entries(
        "cohort",
        clean="parquet",
        valid="parquet",
        validated="parquet",
        ready="parquet",
        split="parquet",
        train="parquet",
        test="parquet",
        stage_records="json",
    ),
    **_build_layer_entries(
        "cases", valid_cases="parquet", validated_cases="parquet", split_cases="parquet"
    ),
    **_build_layer_entries(
        "quality",
        cleaning_log="json",
        exclusion_log="json",
        case_exclusion_log="json",
        onset_date_log="json",
        violation_log="parquet",
        violation_lists="csv",
        audit_report="json",
        data_profile="json",
    ),
    **_build_layer_entries(
        "models",
        feature_list="json",
        best_settings="json",
        best_trials="json",
        outcome_model="parquet",
        monotone_model="parquet",
        tree_model="parquet",
        released_model="parquet",
        recalibration="json",
        logged_recalibrations="json",
        model_spec="json",
    ),
    **_build_layer_entries(
        "scores",
        case_predictions="parquet",
        test_predictions="parquet",
        validation_predictions="parquet",
        scored_requests="parquet",
        contributions="parquet",
        valued_contributions="parquet",
        base_value="json",
        tree_contributions="parquet",
        tree_base_value="json",
    ),
    **_build_layer_entries(
        "reports",
        baseline_table="csv",
        baseline_smd="csv",
        baseline_by_outcome="csv",
        fold_metrics="json",
        fold_summary="csv",
        fold_auc_histogram="csv",
        train_metrics="json",
        model_metrics="json",
        validation_metrics="json",
        calibration_metrics="json",
        calibration_curves="csv",
        decision_curve="csv",
        logged_decision_curves="csv",
        feature_importance="csv",
        split_counts="csv",
        contribution_summary="csv",
        contribution_by_age="csv",
        top_feature_dependence="csv",
        report_bundle="parquet",
        study_report="parquet",
    ),
    **_build_layer_entries(
        "streams",
        streamed_records="parquet",
        exclusion_counts="parquet",
        answers="parquet",
        monthly_performance="parquet",
    ),
}


def load_catalog(path: str) -> dict[str, CatalogEntry]:
    """Return the default catalog with overrides from a TOML file, one ``[dataset]`` table per overridden entry."""
    with open(path, "rb") as file:
        overrides = tomllib.load(file)
    if unknown := sorted(overrides.keys() - DEFAULT_CATALOG.keys()):
        raise UsageError(
            f"The catalog {path} names unknown datasets: {', '.join(unknown)}"
        )
    return {
        name: replace(entry, **overrides.get(name, {}))
        for name, entry in DEFAULT_CATALOG.items()
    }
