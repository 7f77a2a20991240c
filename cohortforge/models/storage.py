"""Save and load fitted additive and tree models as bundles of plain tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from cohortforge.models.additive import AdditiveModel
from cohortforge.models.trees import TreeModel
from cohortforge.sources.store import Store

Model = AdditiveModel | TreeModel


def save_and_reload_model(
    model: Model,
    store: Store,
    name: str = "outcome_model",
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> Model:
    """Save a model with any ``extra_tables``, then reload it so that scoring uses the persisted version."""
    builders = {
        key: partial(df.coalesce, 1) for key, df in model.tables(store.spark).items()
    }
    store.write_bundle(
        name,
        builders
        | {
            key: partial(df.hint, "rebalance")
            for key, df in (extra_tables or {}).items()
        },
    )
    return load_model(store, name)


def load_model(store: Store, name: str = "outcome_model") -> Model:
    """Load an additive or tree model from the store."""
    return model_from_tables(store.read_bundle(name))


def model_from_tables(tables: Mapping[str, DataFrame]) -> Model:
    """Reconstruct a model from the tables of a bundle."""
    if "terms" in tables:
        return AdditiveModel.load(tables["terms"])
    return TreeModel.load(tables["risk_models"], tables["model_trees"])
