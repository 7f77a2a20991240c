"""The fitted logistic outcome model: one term per feature, scored and explained with built-in Spark expressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.functions.constants import quoted, sql_double, sql_string_literal
from cohortforge.functions.probability import predicted_label, recalibrate, sigmoid
from cohortforge.operators.frames import (
    collect_bounded,
    with_sql_columns,
    literal_table,
    require_columns,
)

MAX_TERMS = 10_000

# Beyond the bounds, soft clipping stays roughly linear for this fraction of the range and then flattens.
_KNEE = 0.02
_LEVELS_PER_BUCKET = 8
_SCHEMA = (
    "model_id bigint, cal_a double, cal_b double, base_value double, position int, feature string, monotone_sign int, "
    "importance double, centre double, weight double, low double, high double, level_weights map<string, double>"
)


def soft_clip(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Compress values outside ``[low, high]`` logarithmically, leaving the rest unchanged. Strictly monotonic."""
    clipped = np.clip(values, low, high)
    knee = _KNEE * (high - low)
    return clipped + np.sign(values - clipped) * knee * (
        np.log(knee + np.abs(values - clipped)) - np.log(knee)
    )


class Term(NamedTuple):
    """One feature's log-odds contribution, with mean 0 and standard deviation ``importance`` on the training data.

    A numeric feature is soft-clipped to ``low`` and ``high`` if set, and contributes ``weight * (value - centre)``, or
    0 if missing. A categorical feature contributes the weight of its level (0 if unknown) minus ``centre``.
    """

    feature: str
    monotone_sign: int
    importance: float
    centre: float
    weight: float | None = None
    low: float | None = None
    high: float | None = None
    level_weights: Mapping[str, float] | None = None

    def contribution(self) -> str:
        """Return the term as a SQL expression. In a sum of centred terms, this is also the feature's Shapley value."""
        value = quoted(self.feature)
        centre = sql_double(self.centre)
        if self.level_weights:
            return f"(coalesce({self._level_weight(value)}, 0D) - {centre})"
        if not self.weight:
            return "0D"
        numeric_expr = value if self.low is None else self._softened(value)
        return f"{sql_double(self.weight)} * (coalesce({numeric_expr}, {centre}) - {centre})"

    def _softened(self, value: str) -> str:
        low, high, knee = map(
            sql_double, (self.low, self.high, _KNEE * (self.high - self.low))
        )
        below = f"WHEN {value} < {low} THEN {low} - {knee} * (ln({knee} + {low} - {value}) - ln({knee}))"
        above = f"WHEN {value} > {high} THEN {high} + {knee} * (ln({knee} + {value} - {high}) - ln({knee}))"
        return f"CASE {below} {above} ELSE {value} END"

    def _level_weight(self, value: str) -> str:
        """Build the SQL weight lookup. Spark map lookups are linear scans, so levels are hashed into small buckets."""
        buckets = [{} for _ in range(len(self.level_weights) // _LEVELS_PER_BUCKET + 1)]
        for level, weight in self.level_weights.items():
            buckets[zlib.crc32(level.encode()) % len(buckets)][level] = weight
        buckets_expr = f"from_json({sql_string_literal(json.dumps(buckets))}, 'array<map<string, double>>')"
        return f"{buckets_expr}[int(crc32({value}) % {len(buckets)})][{value}]"


@dataclass(frozen=True)
class AdditiveModel:
    """A model whose log-odds are ``base_value`` (the mean training log-odds) plus one term per feature."""

    base_value: float
    terms: Sequence[Term]
    model_id: int = 1
    cal_a: float | None = None
    cal_b: float | None = None

    @classmethod
    def load(cls, table: DataFrame) -> AdditiveModel:
        """Load a model from its terms table."""
        rows = sorted(
            collect_bounded(table, MAX_TERMS, "The model"), key=lambda row: row.position
        )
        first_row = rows[0]
        terms = [Term(*(row[name] for name in Term._fields)) for row in rows]
        return cls(
            first_row.base_value,
            terms,
            first_row.model_id,
            first_row.cal_a,
            first_row.cal_b,
        )

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Serialize the model to a ``terms`` table with one row per feature, in order."""
        model_fields = (self.model_id, self.cal_a, self.cal_b, self.base_value)
        rows = [
            (*model_fields, position, *term) for position, term in enumerate(self.terms)
        ]
        return {"terms": literal_table(spark, rows, _SCHEMA)}

    @property
    def features(self) -> list[str]:
        """The model's feature names, in order."""
        return [term.feature for term in self.terms]

    @property
    def importances(self) -> dict[str, float]:
        """The standard deviation of each feature's term on the training data."""
        return {term.feature: term.importance for term in self.terms}

    def explain(self, records: DataFrame) -> DataFrame:
        """Add ``contributions``, one per feature. Together with ``base_value``, they sum to the record's log-odds."""
        self.require_features(records)
        contributions_sql = ", ".join(term.contribution() for term in self.terms)
        return with_sql_columns(
            records, {"contributions": f"array({contributions_sql})"}
        )

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``contributions``, ``log_odds``, ``y_pred_proba``, ``y_pred_label`` and the calibrated ``proba_good``."""
        log_odds = F.aggregate(
            "contributions", F.lit(self.base_value), lambda acc, x: acc + x
        )
        log_odds_df = self.explain(records).withColumn("log_odds", log_odds)
        raw_proba = F.col("y_pred_proba")
        return log_odds_df.withColumn(
            "y_pred_proba", sigmoid(F.col("log_odds"))
        ).withColumns(
            {
                "y_pred_label": predicted_label(raw_proba),
                "proba_good": recalibrate(raw_proba, self.cal_a, self.cal_b),
            }
        )

    def require_features(self, records: DataFrame) -> None:
        """Raise an error if ``records`` is missing any of the model's feature columns."""
        require_columns(records, self.features, "The input of the outcome model")
