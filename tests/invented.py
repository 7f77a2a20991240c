"""Synthetic registry test data: outcomes follow a known model, and every table includes edge-case rows."""

from __future__ import annotations

import datetime
import math
import random

from cohortforge.clinical import (
    BINARY_COLUMNS,
    CATEGORICAL_COLUMNS,
    CLINICAL_COLUMNS,
    FEATURES,
    CONTINUOUS_COLUMNS,
    PREDICTORS,
)
from cohortforge.models.trees import Node
from tests.support import NAN, moment, write_tables

N_CASES = 1500
NOW = moment("2025-01-01")

RANGES = {
    "age": (25, 99),
    "aspects": (0, 10),
    "onset_to_ivt_min": (30, 120),
    "onset_to_puncture_min": (115, 400),
    "onset_to_recan_min": (390, 600),
    "mrs_before": (0, 4),
    "systolic_bp": (100, 200),
    "diastolic_bp": (50, 110),
}
SITE_EFFECTS = {"M1": 0.0, "M2": 1.0, "BA": -1.5}
EDGE_CASE_VALUES = {
    **dict.fromkeys(CONTINUOUS_COLUMNS, [None, NAN, -1.0, 2.5, 9999.0]),
    **dict.fromkeys(BINARY_COLUMNS, [None]),
    **dict.fromkeys(
        CATEGORICAL_COLUMNS, [None, "", "N/A", "it's \\ unclear", "remark " * 400]
    ),
}


def write_synthetic_tables(spark, output_dir):
    rng = random.Random(11)
    cases = [_make_case(rng, record_id) for record_id in range(-3, N_CASES - 3)]
    entries = [_make_entry(case) for case in cases]
    predictions = [
        _make_prediction(rng, prediction_id) for prediction_id in range(2000)
    ]
    requests = [_make_request(rng, case) for case in cases[:40]]
    return write_tables(
        spark,
        output_dir,
        case_records=cases,
        registry_raw=entries + entries[5:7] * 30,
        value_map=[{"raw_value": "it's \\ unclear", "mapped_value": "?"}],
        risk_models=[
            {
                "model_id": 1,
                "trained_at": NOW,
                "features": FEATURES,
                "base_score": -0.2,
                "cal_a": 0.3,
                "cal_b": None,
            },
            {
                "model_id": 2,
                "trained_at": moment("2020-01-01"),
                "features": ["tici"],
                "base_score": 0.0,
                "cal_b": 0.8,
            },
        ],
        model_trees=[
            {"tree_id": tree_id, "model_id": 1, "nodes": nodes}
            for tree_id, nodes in enumerate(_make_trees())
        ],
        predictions=predictions + predictions[:20],
        form_requests=requests + requests[:3],
    )


def _make_case(rng, record_id):
    case = {
        name: float(rng.randint(*RANGES.get(name, (3, 25))))
        for name in CONTINUOUS_COLUMNS
    }
    case |= {name: rng.randrange(2) for name in BINARY_COLUMNS}
    case |= {name: rng.choice(list(SITE_EFFECTS)) for name in CATEGORICAL_COLUMNS}
    log_odds = (
        (55 - case["age"]) / 15
        + (14 - case["admission_nihss"]) / 10
        + SITE_EFFECTS[case["occlusion_site"]]
    )
    case["mrs90"] = 1.0 if rng.random() < 1 / (1 + math.exp(-log_odds)) else 4.0
    case |= {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.04
    }
    if record_id % 200 == 0:
        case |= dict.fromkeys(PREDICTORS)
    year = rng.choice([None, 2019, 2021, 2022, 2022, 2023, 2024])
    if year == 2024:
        case["etiology"] = f"Never seen in training {record_id % 5}"
    ids = {
        "record_id": record_id,
        "centre_id": 1,
        "patient_id": rng.choice([record_id, 0, None]),
    }
    return case | ids | {"onset_date": year and datetime.date(year, 12, 31)}


def _make_entry(case):
    raw_values = {
        name: None if case[name] is None else f" {case[name]}"
        for name in ("onset_date", *CLINICAL_COLUMNS)
    }
    return raw_values | {
        "entry_id": case["record_id"],
        "centre_id": 1,
        "patient_id": case["patient_id"],
        "received_at": NOW,
    }


def _make_prediction(rng, prediction_id):
    """Build a random prediction row. Model 3 is deliberately missing from the model store."""
    probability = rng.random()
    return {
        "prediction_id": prediction_id,
        "model_id": rng.choice([1, 1, 2, 3]),
        "dataset": rng.choice(["train", "oof", "test"]),
        "scored_at": NOW,
        "y_true": rng.choice([int(rng.random() < probability**2)] * 20 + [None, 2]),
        "y_pred_proba": rng.choice(
            [probability] * 20
            + [round(probability, 1)] * 10
            + [None, NAN, 0.0, 1.0, 1.5]
        ),
    }


def _make_request(rng, case):
    fields = rng.choices([*PREDICTORS, "mrs90"], k=40)
    answers = [
        {"field_name": name, "entered": None if case[name] is None else str(case[name])}
        for name in fields
    ]
    submitted_answers = rng.choice([answers, answers, answers, [], None])
    return {
        "request_id": case["record_id"],
        "requested_at": NOW,
        "answers": submitted_answers,
    }


def _make_trees():
    """Build a single-leaf tree and three depth-2 trees.

    One tree splits on age twice, and one violates the expected monotonic direction of glycemia.
    """
    split_pairs = [
        (Node("age", 70.0, missing_left=True), Node("age", 50.0, missing_left=False)),
        (
            Node("occlusion_site", left_levels=["M2", ""], missing_left=False),
            Node("age_x_nihss", 800.0, None, True),
        ),
        (
            Node("bmi_missing", 0.5, missing_left=False),
            Node("glycemia", 9.0, missing_left=True),
        ),
    ]
    trees = [[Node(leaf_value=0.1, cover=10)]]
    for scale, (root, child) in zip((1, 0.7, -0.4), split_pairs):
        splits = [
            root._replace(left_pos=1, right_pos=2, cover=10),
            child._replace(left_pos=3, right_pos=4, cover=7),
        ]
        leaves = [
            Node(leaf_value=scale * value, cover=cover)
            for value, cover in ((-0.5, 3), (0.6, 2), (0.1, 5))
        ]
        trees.append(splits + leaves)
    return [[node._asdict() for node in tree] for tree in trees]
