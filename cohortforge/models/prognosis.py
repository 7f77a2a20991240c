"""Score and explain form requests with a stored model, and check its clinical monotonicity constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.clinical import MONOTONE_CONSTRAINTS, PREDICTORS, INTERACTION_TERMS
from cohortforge.functions.constants import typed_literal, quoted, sql_string_literal
from cohortforge.models.storage import Model
from cohortforge.models.trees import TreeModel
from cohortforge.operators.cohort import with_derived_features
from cohortforge.operators.contributions import top_k_contributions
from cohortforge.operators.defaults import fill_gaps
from cohortforge.operators.forms import Form
from cohortforge.operators.frames import aggregate_to_rows
from cohortforge.operators.quality import SITE_CONFLICT_RULES
from cohortforge.operators.rules import first_violated_rule

# Log-odds changes below this threshold are treated as rounding noise.
_CHANGE_TOLERANCE = 1e-9


def score_requests(requests: DataFrame, form: Form, model: Model) -> DataFrame:
    """Score each request in a batch or streaming DataFrame, flagging conflicts between vessel and side."""
    scored = model.score(with_derived_features(form.complete(requests)))
    return scored.select(
        "request_id",
        "requested_at",
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        F.col("y_pred_proba").alias("proba_raw"),
        "proba_good",
        (1 - F.col("proba_good")).alias("proba_poor"),
        first_violated_rule(SITE_CONFLICT_RULES).isNotNull().alias("site_conflict"),
        F.expr(" + ".join(f"int({name} IS NULL)" for name in PREDICTORS)).alias(
            "n_missing"
        ),
    )


def explain_requests(
    requests: DataFrame, form: Form, model: Model, k: int
) -> DataFrame:
    """Return the top ``k`` feature contributions per request, after imputing missing values with defaults."""
    features = with_derived_features(form.complete(requests))
    model.require_features(features)
    null_flags = F.expr(
        f"array({', '.join(f'{quoted(name)} IS NULL' for name in model.features)})"
    )
    explained = model.explain(
        fill_gaps(
            features.withColumn("gaps", null_flags), model.features, form.defaults
        )
    )
    return top_k_contributions(
        explained.select("request_id", "gaps", "contributions"), k, decimals=10
    ).select(
        "request_id",
        "rank_no",
        typed_literal(model.features, "array<string>")[F.col("position")].alias(
            "feature"
        ),
        "contribution",
        F.get("gaps", "position").alias("was_missing"),
    )


def check_unit_monotonicity(
    features: DataFrame,
    model: TreeModel,
    signs: Mapping[str, int] = MONOTONE_CONSTRAINTS,
) -> DataFrame:
    """Increment each constrained feature by 1 and count the log-odds changes that match or violate its sign.

    The ``held`` variant keeps all other features fixed, while ``derived`` recomputes the interaction terms.
    All perturbations are evaluated on every record in a single scan.
    """
    perturbations = [
        (name, variant) for name in signs for variant in ("held", "derived")
    ]

    def build_overrides(name: str, variant: str) -> dict[str, Column]:
        def perturb(factor: str) -> Column:
            return F.col(factor) + 1 if factor == name else F.col(factor)

        interactions = {
            term: perturb(a) * perturb(b)
            for term, (a, b) in INTERACTION_TERMS.items()
            if name in (a, b)
        }
        return {name: perturb(name)} | (interactions if variant == "derived" else {})

    def build_metric_exprs(index: int, name: str, variant: str) -> dict[str, str]:
        change = f"IF({quoted(name)} IS NULL, NULL, changes[{index}])"
        return {
            "feature": sql_string_literal(name),
            "variant": sql_string_literal(variant),
            "monotone_sign": str(signs[name]),
            "n_records": f"count({change})",
            "n_with": f"count_if({change} * {signs[name]} > {_CHANGE_TOLERANCE}D)",
            "n_against": f"count_if({change} * {signs[name]} < -{_CHANGE_TOLERANCE}D)",
            "mean_change": f"avg({change})",
        }

    changes = model.probe(
        features, [build_overrides(*perturbation) for perturbation in perturbations]
    )
    metric_exprs = {
        str(i): build_metric_exprs(i, *perturbation)
        for i, perturbation in enumerate(perturbations)
    }
    return aggregate_to_rows(changes, "probe", metric_exprs).drop("probe")
