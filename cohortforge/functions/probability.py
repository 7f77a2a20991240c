"""Expressions for transforming and scoring predicted probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clipping margin that keeps probabilities away from 0 and 1 to avoid log(0).
EPSILON = 1e-15


def clip(probability: Column) -> Column:
    """Clip a probability to ``[EPSILON, 1 - EPSILON]``, preserving nulls."""
    clipped = F.least(F.greatest(probability, F.lit(EPSILON)), F.lit(1 - EPSILON))
    return F.when(probability.isNotNull(), clipped)


def logit(probability: Column) -> Column:
    """Return the log-odds of the clipped probability."""
    clipped = clip(probability)
    return F.log(clipped / (1 - clipped))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def recalibrate(
    probability: Column, intercept: Column | float | None, slope: Column | float | None
) -> Column:
    """Apply logistic recalibration on the log-odds scale. A null intercept defaults to 0 and a null slope to 1."""
    shift = F.coalesce(F.lit(intercept), F.lit(0.0))
    scale = F.coalesce(F.lit(slope), F.lit(1.0))
    return sigmoid(shift + scale * logit(probability))


def predicted_label(probability: Column) -> Column:
    """Return 1 if the probability is at least 0.5, and 0 if it is lower."""
    return (probability >= 0.5).cast("int")


def squared_error(probability: Column, label: Column) -> Column:
    """Return the per-row squared error, whose mean is the Brier score."""
    error = probability - label
    return error * error


def log_loss(probability: Column, label: Column) -> Column:
    """Return the per-row log loss: the negative natural log of the clipped probability of the true label."""
    clipped = clip(probability)
    return -F.log(F.when(label > 0, clipped).otherwise(1 - clipped))
