"""Model families and hyperparameter search."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.clinical import INTERACTION_TERMS, SEED
from cohortforge.models.boosting import TreeTrainer
from cohortforge.models.growing import TreeSettings
from cohortforge.models.logistic import LogisticSettings, LogisticTrainer
from cohortforge.models.training import Settings, Trainer, fold_fits
from cohortforge.models.validation import held_out_metrics
from cohortforge.operators.frames import literal_table
from cohortforge.operators.ordering import with_row_number
from cohortforge.operators.sampling import FoldScheme, repeated_fold_schemes
from cohortforge.operators.trials import best_first, trial_objectives
from cohortforge.session import materialize

N_TRIALS = 50
N_REPEATS = 20
VALIDATION_FOLDS = 10
TUNING_CV_SPLIT = FoldScheme(n_folds=5)
VALIDATION_CV_SPLITS = tuple(repeated_fold_schemes(VALIDATION_FOLDS, N_REPEATS))


class ModelFamily(NamedTuple):
    """The trainer class, settings class and hyperparameter search ranges of a monotone model type."""

    trainer: type[Trainer]
    settings: type[Settings]
    ranges: Mapping[str, tuple[float, float]]


MODEL_FAMILIES = {
    "logistic": ModelFamily(LogisticTrainer, LogisticSettings, {"l2": (0.5, 1000.0)}),
    "trees": ModelFamily(
        TreeTrainer,
        TreeSettings,
        {
            "max_trees": (200, 600),
            "learning_rate": (0.005, 0.05),
            "max_leaves": (15, 45),
            "min_leaf_records": (50, 300),
            "feature_share": (0.4, 1.0),
            "l1": (0.1, 10.0),
            "l2": (0.1, 10.0),
        },
    ),
}


def propose_trials(
    family: ModelFamily, n_trials: int = N_TRIALS, seed: int = SEED
) -> list[Settings]:
    """Generate trial settings by Latin hypercube sampling, with every range on a log scale.

    Trials do not depend on each other's results, so they can be fitted in parallel.
    """
    rng = random.Random(seed)

    def sample_evenly(choices: Sequence) -> list:
        return rng.sample(
            [choices[trial % len(choices)] for trial in range(n_trials)], n_trials
        )

    def build_log_grid(low: float, high: float) -> list[float]:
        decimals = None if isinstance(low, int) else 4
        return [
            round(low * (high / low) ** ((step + 0.5) / n_trials), decimals)
            for step in range(n_trials)
        ]

    values = {
        name: sample_evenly(build_log_grid(*bounds))
        for name, bounds in family.ranges.items()
    }
    values["class_weight"] = sample_evenly(["balanced", "none"])
    used = {term: sample_evenly([True, False]) for term in INTERACTION_TERMS}
    values["unused"] = [
        tuple(name for name in INTERACTION_TERMS if not used[name][trial])
        for trial in range(n_trials)
    ]
    return [
        family.settings(**{name: values[name][trial] for name in values})
        for trial in range(n_trials)
    ]


class SearchResult(NamedTuple):
    """The result of a hyperparameter search.

    ``trials`` holds each trial's settings, objective and ``rank_no``, ``folds`` holds the per-fold
    metrics, and ``best`` holds the top-ranked settings.
    """

    trials: DataFrame
    folds: DataFrame
    best: Settings


def search(
    trainer: Trainer, trials: Sequence[Settings], cv_split: FoldScheme = TUNING_CV_SPLIT
) -> SearchResult:
    """Cross-validate every trial on the same folds and rank the results."""
    solutions = trainer.solve(
        [fit for settings in trials for fit in fold_fits(settings, [cv_split])]
    )
    folds = held_out_metrics(trainer, solutions).withColumn(
        "trial_no", F.expr(f"int(fit_no DIV {cv_split.n_folds})")
    )
    # Every record is in the training set of all folds but one.
    n_train = round(
        sum(solution.n for solution in solutions[: cv_split.n_folds])
        / (cv_split.n_folds - 1)
    )

    def serialize_trial(trial: Settings) -> tuple:
        return (
            *(name not in trial.unused for name in INTERACTION_TERMS),
            trial.class_weight,
            json.dumps(trial.own()),
        )

    flags_ddl = ", ".join(f"use_{name} boolean" for name in INTERACTION_TERMS)
    trial_settings = literal_table(
        trainer.spark,
        [
            (trial_no, n_train, *serialize_trial(trial))
            for trial_no, trial in enumerate(trials)
        ],
        f"trial_no int, n_train bigint, {flags_ddl}, class_weight string, settings_json string",
    )
    scored_trials = trial_settings.join(
        trial_objectives(folds).drop("n_folds", "n_ranked"), "trial_no"
    )
    ranking = materialize(with_row_number(scored_trials, [], best_first()))
    return SearchResult(
        ranking, folds, trials[ranking.filter("rank_no = 1").first().trial_no]
    )
