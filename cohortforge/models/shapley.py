"""Exact per-leaf Shapley values for a batch of rows. A tree's Shapley values are the sum over its leaves."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

# Maps each split feature on a root-to-leaf path to its cover fraction (share of training cases)
# and a mask of the rows that satisfy its split conditions.
Path = Mapping[str, tuple[float, np.ndarray]]


def path_contributions(leaf_value: float, path: Path) -> np.ndarray:
    """Compute one leaf's contribution to the Shapley value of each feature on its path, for every row.

    Short paths have few possible mask patterns, so each pattern is computed once and looked up per row.
    """
    cover_fractions = np.array([[fraction] for fraction, _ in path.values()])
    masks = np.array([mask for _, mask in path.values()])
    depth, n_rows = masks.shape
    if 2**depth >= n_rows:
        return leaf_value * _shapley_of_product(cover_fractions, masks)
    bits = np.arange(depth)[:, None]
    patterns = (np.arange(2**depth) >> bits) & 1
    return (leaf_value * _shapley_of_product(cover_fractions, patterns)).take(
        (masks << bits).sum(axis=0), axis=1
    )


def _shapley_of_product(cover_fractions: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Compute Shapley values for the product of ``masks`` (known features) and ``cover_fractions`` (all others).

    By Owen's multilinear extension, each value is the integral of a polynomial, which Gauss-Legendre
    quadrature evaluates exactly.
    """
    points, weights = np.polynomial.legendre.leggauss((len(cover_fractions) + 1) // 2)
    deltas = masks - cover_fractions
    factors = cover_fractions + (points[:, None, None] + 1) / 2 * deltas
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return deltas * np.tensordot(weights / 2, leave_one_out_products, 1)
