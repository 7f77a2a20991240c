"""The end-to-end study pipeline, from raw entries to a stored model. Stages exchange data through the store."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cohortforge.clinical import LAST_TRAIN_YEAR
from cohortforge.errors import UsageError
from cohortforge.models.storage import load_model
from cohortforge.operators.cohort import model_ready, undated_entries, with_split
from cohortforge.operators.frames import literal_table
from cohortforge.operators.quality import EXCLUSION_RULES, repair
from cohortforge.operators.rules import exclude, waterfall
from cohortforge.plans.intake import clean_registry, log_of_stored
from cohortforge.plans.jobs import job
from cohortforge.plans.modelling import Recipe, develop, recalibrate_stored
from cohortforge.plans.profiles import publish_baseline
from cohortforge.plans.provenance import Stage
from cohortforge.plans.quality import list_violations, publish_audit
from cohortforge.plans.releases import release
from cohortforge.plans.reporting import publish_study_report
from cohortforge.plans.scoring import publish_answers
from cohortforge.session import run_concurrently, wide_row_codegen
from cohortforge.sources.store import Store
from cohortforge.sources.tables import get_table_fingerprint

DEFAULT_JOBS = ("cleaning", "splitting", "baseline", "audit", "modelling")
COHORT_STAGES = ("clean", "valid", "validated", "ready", "split")
SERVING_STAGES = (
    "clean",
    "valid",
    "validated",
    "split",
    "modelling",
    "calibration",
    "release",
)

# Output datasets by stage. Stages not listed here write a single dataset named after the stage.
_OUTPUTS = {
    "baseline": ("baseline_table", "baseline_smd"),
    "audit": ("audit_report", "data_profile"),
    "modelling": (
        *(
            "train",
            "test",
            "feature_list",
            "best_settings",
            "best_trials",
            "outcome_model",
        ),
        *(
            "fold_metrics",
            "fold_summary",
            "fold_auc_histogram",
            "model_metrics",
            "test_predictions",
        ),
        *(
            "feature_importance",
            "contributions",
            "base_value",
            "contribution_summary",
            "contribution_by_age",
        ),
    ),
    "calibration": (
        "recalibration",
        "calibration_metrics",
        "calibration_curves",
        "decision_curve",
    ),
    "reporting": ("study_report", "model_spec", "baseline_by_outcome"),
    "release": ("released_model",),
}


def _build_stage_groups(
    store: Store, data_dir: str, recipe: Recipe, last_train_year: int
) -> list[list[Stage]]:
    """Return the stage groups in execution order. Stages within a group are independent and run concurrently."""
    spark, stages = store.spark, {}

    def add_stage(
        name: str,
        job_name: str,
        dependencies: Sequence[str],
        build: Callable[[], object],
        **params: object,
    ) -> Stage:
        outputs = _OUTPUTS.get(name, (name,))
        stages[name] = Stage(
            name,
            job_name,
            [stages[source] for source in dependencies],
            outputs,
            build,
            params,
        )
        return stages[name]

    def add_table_stage(
        name: str,
        source: str,
        transform: Callable[..., DataFrame],
        job_name: str = "cleaning",
        **params,
    ) -> Stage:
        def build() -> None:
            store.write(name, transform(store.read(source), **params))

        return add_stage(name, job_name, [source], build, **params)

    def add_analysis_stage(
        name: str,
        source: str,
        publish: Callable[[DataFrame, Store], DataFrame],
        **params,
    ) -> Stage:
        return add_stage(
            name,
            name,
            [source],
            lambda: publish(_as_cases(store.read(source)), store),
            **params,
        )

    def release_model() -> None:
        release(load_model(store), store.read("train"), data_dir, store)

    fingerprints = {
        name: get_table_fingerprint(spark, data_dir, name)
        for name in ("registry_raw", "value_map", "yes_no_tokens")
    }
    report_dependencies = ["clean", "ready", "split", "modelling", "calibration"]
    return [
        [
            add_stage(
                "clean",
                "cleaning",
                [],
                lambda: store.write("clean", clean_registry(spark, data_dir)),
                **fingerprints,
            )
        ],
        [
            add_table_stage("valid", "clean", partial(exclude, rules=EXCLUSION_RULES)),
            add_table_stage(
                "exclusion_log", "clean", partial(waterfall, rules=EXCLUSION_RULES)
            ),
            add_table_stage(
                "cleaning_log", "clean", partial(log_of_stored, data_dir=data_dir)
            ),
        ],
        [
            add_table_stage("validated", "valid", repair),
            add_table_stage(
                "violation_log",
                "valid",
                lambda valid_df: list_violations(_as_cases(valid_df)),
            ),
        ],
        [
            add_table_stage("ready", "validated", model_ready),
            add_table_stage(
                "split",
                "validated",
                with_split,
                "splitting",
                last_train_year=last_train_year,
            ),
            add_table_stage(
                "onset_date_log",
                "validated",
                undated_entries,
                "splitting",
                last_train_year=last_train_year,
            ),
        ],
        [
            add_analysis_stage("baseline", "split", publish_baseline),
            add_analysis_stage("audit", "validated", publish_audit),
            add_analysis_stage(
                "modelling", "split", partial(develop, recipe=recipe), **asdict(recipe)
            ),
        ],
        [
            add_stage(
                "calibration",
                "calibration",
                ["modelling"],
                lambda: recalibrate_stored(store),
            )
        ],
        [
            add_stage(
                "reporting",
                "reporting",
                report_dependencies,
                lambda: publish_study_report(store),
            ),
            add_stage(
                "release", "release", ["modelling", "calibration"], release_model
            ),
        ],
    ]


def _as_cases(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumnRenamed("entry_id", "record_id")


def run_study(
    store: Store,
    data_dir: str,
    targets: Collection[str] = DEFAULT_JOBS,
    resume: bool = False,
    recipe: Recipe = Recipe(),
    last_train_year: int = LAST_TRAIN_YEAR,
) -> dict[str, str]:
    """Run the jobs or stages in ``targets`` in dependency order, and return whether each stage was built or reused.

    With ``resume``, a stage is reused only if its recorded lineage matches the current input versions, output
    versions and parameters. Changes to input tables are detected; missing tables are treated as unchanged.
    A stage fails if any upstream dataset was written by something other than the stage that owns it.
    """
    stage_groups = _build_stage_groups(store, data_dir, recipe, last_train_year)
    valid_targets = {
        name
        for group in stage_groups
        for stage in group
        for name in (stage.name, stage.job)
    }
    if unknown := sorted(set(targets) - valid_targets):
        raise UsageError(
            f"Unknown jobs: {', '.join(unknown)}. Choose from: {', '.join(sorted(valid_targets))}."
        )

    actions = {}
    for group in stage_groups:
        selected = [
            stage for stage in group if stage.name in targets or stage.job in targets
        ]
        pending = [
            stage for stage in selected if not (resume and stage.is_current(store))
        ]
        with wide_row_codegen(store.spark):
            run_concurrently(
                store.spark, *(partial(stage.run, store) for stage in pending)
            )
        actions |= {
            stage.name: "built" if stage in pending else "reused" for stage in selected
        }
    return actions


def stage_summary(store: Store, actions: Mapping[str, str]) -> DataFrame:
    """Return each cohort stage's action (built or reused) and its stored row, outcome and test case counts."""
    summary_dfs = [
        store.read(name).selectExpr(
            f"{stage_no} AS stage_no",
            f"'{name}' AS stage_name",
            f"'{actions[name]}' AS action",
            "count(*) AS n_rows",
            "count(mrs90) AS n_mrs90",
            (
                "count_if(split = 'test') AS n_test"
                if name == "split"
                else "bigint(NULL) AS n_test"
            ),
        )
        for stage_no, name in enumerate(COHORT_STAGES, start=1)
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def study_summary(store: Store) -> DataFrame:
    """Return row counts for a completed study's main datasets, with the model's ROC AUC on train and test."""
    datasets = (*COHORT_STAGES, "train", "test", "test_predictions", "baseline_smd")
    row_counts = run_concurrently(
        store.spark, *(lambda name=name: store.read(name).count() for name in datasets)
    )
    counts_df = literal_table(
        store.spark, zip(datasets, row_counts), "dataset string, n_rows bigint"
    )
    metrics_df = store.read(
        "model_metrics", "split string, roc_auc double"
    ).withColumnRenamed("split", "dataset")
    return counts_df.join(metrics_df, "dataset", "left")


@job
def full_study_run(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Run cleaning, splitting, baseline, audit and modelling on the raw registry, and summarise the outputs."""
    store = store or Store(spark)
    run_study(store, data_dir)
    return study_summary(store)


@job
def serve_study_model(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Train the study model from the raw registry, recalibrate and release it, then score the form requests."""
    store = store or Store(spark)
    run_study(store, data_dir, SERVING_STAGES, recipe=recipe)
    score_columns = ("proba_raw", "proba_good", "proba_poor", "cal_a", "cal_b")
    return publish_answers(data_dir, store).select(
        "request_id", "model_id", "n_missing", "site_conflict", *score_columns
    )
