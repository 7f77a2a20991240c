"""Brute-force reference for tree predictions and Shapley values, computed per record and feature subset."""

from __future__ import annotations

import itertools
import math

from cohortforge.clinical import PREDICTORS, INTERACTION_TERMS


def with_interactions(record):
    return record | {
        name: None if None in (record[a], record[b]) else record[a] * record[b]
        for name, (a, b) in INTERACTION_TERMS.items()
    }


def build_features(record):
    return with_interactions(record) | {
        f"{name}_missing": int(record[name] is None) for name in PREDICTORS
    }


def expected_value(tree, record, known_features, node_idx=0):
    node = tree[node_idx]
    if node.feature is None:
        return node.leaf_value
    children = (node.left_pos, node.right_pos)
    if node.feature not in known_features:
        return (
            sum(
                tree[child].cover * expected_value(tree, record, known_features, child)
                for child in children
            )
            / node.cover
        )
    value = record[node.feature]
    if value is None:
        go_left = node.missing_left
    else:
        go_left = (
            value <= node.threshold
            if node.left_levels is None
            else value in node.left_levels
        )
    return expected_value(tree, record, known_features, children[not go_left])


def log_odds(model, record):
    return model.base_score + sum(
        expected_value(tree, record, record) for tree in model.trees
    )


def shapley_values(model, record):
    contributions = dict.fromkeys(model.features, 0.0)
    for tree in model.trees:
        split_features = {node.feature for node in tree} - {None}
        subsets = (
            frozenset(subset)
            for size in range(len(split_features) + 1)
            for subset in itertools.combinations(split_features, size)
        )
        subset_values = {
            subset: expected_value(tree, record, subset) for subset in subsets
        }
        for subset, subset_value in subset_values.items():
            for feature in split_features - subset:
                weight = (
                    1
                    / len(split_features)
                    / math.comb(len(split_features) - 1, len(subset))
                )
                contributions[feature] += weight * (
                    subset_values[subset | {feature}] - subset_value
                )
    return contributions
