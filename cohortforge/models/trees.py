"""Tree ensembles in the model store: loading, saving, scoring and exact Shapley contributions.

Trees are evaluated on Arrow batches with one NumPy comparison per node. Nested SQL conditions branch
unpredictably on every row and take more than twice as long, even allowing for the transfer to Python.
"""

from __future__ import annotations

import datetime
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortforge.errors import MissingDatasetError
from cohortforge.functions.probability import predicted_label, recalibrate, sigmoid
from cohortforge.models.blocks import to_float_array
from cohortforge.models.shapley import Path, path_contributions
from cohortforge.operators.frames import (
    collect_bounded,
    literal_table,
    nan_to_null,
    require_columns,
)
from cohortforge.sources.tables import SCHEMAS

# The model is shipped to every task, so its size is checked on load.
MAX_TREES = 20_000


class Node(NamedTuple):
    """A leaf, or a split node that tests ``feature`` against ``threshold`` or ``left_levels``."""

    feature: str | None = None
    threshold: float | None = None
    left_levels: Sequence[str] | None = None
    missing_left: bool | None = None
    left_pos: int | None = None
    right_pos: int | None = None
    leaf_value: float | None = None
    cover: int = 1


Tree = Sequence[Node]


def get_latest_model(models: DataFrame) -> Row | None:
    """Return the row of the most recently trained model, breaking ties by highest id."""
    return nan_to_null(models).orderBy(F.desc("trained_at"), F.desc("model_id")).first()


@dataclass(frozen=True)
class TreeModel:
    """An ensemble whose log-odds are ``base_score`` plus the sum of a record's leaf values across all trees."""

    model_id: int
    features: Sequence[str]
    base_score: float
    trees: Sequence[Tree]
    cal_a: float | None = None
    cal_b: float | None = None
    spec_json: str | None = None
    name: str = "good-outcome-trees"

    @classmethod
    def load(cls, models: DataFrame, trees: DataFrame) -> TreeModel:
        """Load the latest model from the ``risk_models`` and ``model_trees`` tables."""
        meta = get_latest_model(models)
        if meta is None:
            raise MissingDatasetError("The model store holds no model.")
        model_trees = trees.filter(F.col("model_id") == meta.model_id)
        rows = sorted(
            collect_bounded(model_trees, MAX_TREES, f"Model {meta.model_id}"),
            key=lambda row: row.tree_id,
        )
        ensemble = [[Node(**node.asDict()) for node in row.nodes] for row in rows]
        optional_fields = (meta.cal_a, meta.cal_b, meta.spec_json, meta.model_name)
        return cls(
            meta.model_id, meta.features, meta.base_score, ensemble, *optional_fields
        )

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Convert the model to ``risk_models`` and ``model_trees`` tables. Tree ids are unique across model ids."""
        now = datetime.datetime.now(datetime.UTC)
        meta = (
            self.model_id,
            self.name,
            now,
            self.features,
            self.base_score,
            self.cal_a,
            self.cal_b,
            self.spec_json,
        )
        indexed_trees = enumerate(self.trees, start=self.model_id * MAX_TREES)
        tree_rows = [
            (tree_id, self.model_id, [node._asdict() for node in tree])
            for tree_id, tree in indexed_trees
        ]
        return {
            "risk_models": literal_table(spark, [meta], SCHEMAS["risk_models"]),
            "model_trees": literal_table(spark, tree_rows, SCHEMAS["model_trees"]),
        }

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances, measured as the number of splits on each feature."""
        split_counts = Counter(node.feature for tree in self.trees for node in tree)
        return {feature: split_counts[feature] for feature in self.features}

    @property
    def base_value(self) -> float:
        """The expected log-odds with no features known, weighting each leaf by its cover (training case count)."""
        leaves = (
            (node, tree[0])
            for tree in self.trees
            for node in tree
            if node.feature is None
        )
        return self.base_score + sum(
            leaf.leaf_value * leaf.cover / root.cover for leaf, root in leaves
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds``, ``y_pred_proba``, ``y_pred_label`` and the calibrated ``proba_good``."""
        log_odds_fn = partial(_log_odds, self.trees, self.base_score)
        raw_proba = F.col("y_pred_proba")
        scored = df.withColumn("log_odds", self._per_batch(df, log_odds_fn, "double"))
        return scored.withColumn(
            "y_pred_proba", sigmoid(F.col("log_odds"))
        ).withColumns(
            {
                "y_pred_label": predicted_label(raw_proba),
                "proba_good": recalibrate(raw_proba, self.cal_a, self.cal_b),
            }
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``contributions``, one Shapley value per feature. Their sum plus ``base_value`` equals the log-odds."""
        contributions_fn = partial(_shap_contributions, self.trees, self.features)
        return df.withColumn(
            "contributions", self._per_batch(df, contributions_fn, "array<double>")
        )

    def probe(
        self, df: DataFrame, variants: Sequence[Mapping[str, Column]]
    ) -> DataFrame:
        """Add ``changes``, the change in log-odds caused by each variant's feature overrides."""
        deltas_fn = partial(
            _log_odds_deltas, self.trees, [list(variant) for variant in variants]
        )
        override_cols = [value for variant in variants for value in variant.values()]
        return df.withColumn(
            "changes", self._per_batch(df, deltas_fn, "array<double>", *override_cols)
        )

    def require_features(self, df: DataFrame) -> None:
        """Raise an error if ``df`` is missing any of the model's feature columns."""
        require_columns(df, self.features, f"The input of model {self.model_id}")

    def _per_batch(
        self,
        df: DataFrame,
        batch_fn: Callable[..., np.ndarray],
        sql_type: str,
        *extra_cols: Column,
    ) -> Column:
        """Apply ``batch_fn`` to the split features and ``extra_cols`` in an Arrow UDF.

        The result is one scalar or array per row.
        """
        self.require_features(df)
        split_features = sorted(
            {node.feature for tree in self.trees for node in tree} - {None}
        )

        # The leading literal column provides the row count even if no tree has a split.
        def evaluate_trees(*columns: pa.Array) -> pa.Array:
            batch = _FeatureBatch(len(columns[0]), {}).with_columns(
                dict(zip(split_features, columns[1:]))
            )
            result = batch_fn(batch, *columns[1 + len(split_features) :])
            if result.ndim == 1:
                return pa.array(result)
            offsets = np.arange(batch.n_rows + 1, dtype=np.int32) * result.shape[1]
            return pa.ListArray.from_arrays(offsets, result.ravel())

        return F.arrow_udf(evaluate_trees, sql_type)(
            F.lit(True), *split_features, *extra_cols
        )


class _FeatureBatch(NamedTuple):
    """A batch of feature columns: numeric ones as doubles with NaN for nulls, categorical ones dictionary-encoded."""

    n_rows: int
    columns: Mapping[str, np.ndarray | pa.DictionaryArray]

    def with_columns(self, columns: Mapping[str, pa.Array]) -> _FeatureBatch:
        def encode(values: pa.Array) -> np.ndarray | pa.DictionaryArray:
            is_string = values.type in (pa.string(), pa.large_string())
            return (
                pc.dictionary_encode(values, "encode")
                if is_string
                else to_float_array(values)
            )

        return self._replace(
            columns={
                **self.columns,
                **{name: encode(values) for name, values in columns.items()},
            }
        )

    def goes_left(self, node: Node) -> np.ndarray:
        values = self.columns[node.feature]
        if isinstance(values, np.ndarray):
            # Both comparisons are false for NaN, so the negated form sends missing values left.
            return (
                ~(values > node.threshold)
                if node.missing_left
                else values <= node.threshold
            )
        in_left_levels = pc.is_in(
            values.dictionary, pa.array(node.left_levels, values.dictionary.type)
        )
        left_mask = pc.if_else(
            values.dictionary.is_null(), bool(node.missing_left), in_left_levels
        )
        return left_mask.to_numpy(zero_copy_only=False).take(values.indices.to_numpy())

    def leaf_values(self, tree: Tree) -> np.ndarray | float:
        index_type = np.min_scalar_type(-len(tree)).type

        # Branchless arithmetic on small integers is several times faster than np.where.
        def find_leaf_indices(node_index: int) -> np.ndarray:
            node = tree[node_index]
            if node.feature is None:
                return index_type(node_index)
            right_indices = find_leaf_indices(node.right_pos)
            return right_indices + self.goes_left(node) * (
                find_leaf_indices(node.left_pos) - right_indices
            )

        return np.array([node.leaf_value for node in tree], float).take(
            find_leaf_indices(0)
        )


def _log_odds(
    trees: Sequence[Tree], base_score: float, batch: _FeatureBatch
) -> np.ndarray:
    return sum(map(batch.leaf_values, trees), np.full(batch.n_rows, base_score))


def _log_odds_deltas(
    trees: Sequence[Tree],
    variants: Sequence[Sequence[str]],
    batch: _FeatureBatch,
    *others: pa.Array,
) -> np.ndarray:
    """Compute the log-odds change per row and variant. ``others`` holds the variants' feature overrides, in order."""
    overrides = iter(others)
    perturbed_batches = [
        batch.with_columns({name: next(overrides) for name in names})
        for names in variants
    ]
    deltas = np.zeros((len(variants), batch.n_rows))
    for tree in trees:
        baseline = batch.leaf_values(tree)
        for i, names in enumerate(variants):
            if any(node.feature in names for node in tree):
                deltas[i] += perturbed_batches[i].leaf_values(tree) - baseline
    return deltas.T


def _shap_contributions(
    trees: Sequence[Tree], features: Sequence[str], batch: _FeatureBatch
) -> np.ndarray:
    contributions = np.zeros((len(features), batch.n_rows))
    for tree in trees:
        for leaf_value, path in _iter_leaf_paths(tree, tree[0], batch, {}):
            for feature, contribution in zip(
                path, path_contributions(leaf_value, path)
            ):
                contributions[features.index(feature)] += contribution
    return contributions.T


def _iter_leaf_paths(
    tree: Tree, node: Node, batch: _FeatureBatch, path: Path
) -> Iterator[tuple[float, Path]]:
    """Yield each leaf's value and path (cover fraction and row mask per feature), skipping trees with no splits."""
    if node.feature is None:
        if path:
            yield node.leaf_value, path
        return
    left_mask = batch.goes_left(node)
    cover_fraction, path_mask = path.get(node.feature, (1.0, True))
    for child, child_mask in (
        (tree[node.left_pos], left_mask),
        (tree[node.right_pos], ~left_mask),
    ):
        path_entry = (cover_fraction * child.cover / node.cover, path_mask & child_mask)
        yield from _iter_leaf_paths(
            tree, child, batch, {**path, node.feature: path_entry}
        )
