"""Sample tables with injected edge cases for testing: missing values, extreme values, ties, duplicates and hot keys."""

from __future__ import annotations

import random

from cohortforge.clinical import (
    BINARY_COLUMNS,
    CATEGORICAL_COLUMNS,
    CLINICAL_COLUMNS,
    CONTINUOUS_COLUMNS,
    ONSET_COLUMNS,
    PREDICTORS,
)
from tests.support import NAN, REQUIRED_TABLES, read_stored_rows, write_tables

# All of these values are synthetic test data.
RAW_CELLS = [
    *(
        None,
        "",
        " ",
        "\u3000yes\u2003",
        "\x8512\x0b",
        "\u200b3",
        "N/a",
        "nOnE",
        "No\u00a0finding",
        "TRUE",
        "1.0",
        "Y ",
    ),
    *(
        "1e400",
        "-1e-400",
        ".5",
        "5.",
        ".",
        "+7",
        "1e",
        "0x10",
        "7f",
        "NaN",
        "-Infinity",
        "١٢",
        "1_0",
        "12\n",
    ),
    *(
        "IIb",
        "III",
        "TICI_2-c.",
        "≥ 2b",
        "2–a",
        "2023-02-30",
        "2024-02-29",
        "2023-1-5",
        "2023-01-05T10:00",
        "x" * 5000,
    ),
]
NUMBERS = [None, NAN, 0.0, -0.0, -1.0, 2.5, 6.0, 10.0, 42.0, 44.0, 99.0, 100.0, 1e6]
LEVELS = [
    None,
    "",
    " ",
    "None",
    "?",
    "É",
    "E\u0301",
    "\U0001f600",
    "\uff5e",
    'a "quoted", level\n',
    "it's",
    "BA",
]
PROBABILITIES = [None, NAN, -0.1, 0.0, -0.0, 1e-300, 0.05, 0.3, 0.5, 0.7, 1.0, 1.1]


def write_edge_case_tables(spark, source_dir, output_dir):
    rng = random.Random(7)
    tables = {name: read_stored_rows(source_dir, name) for name in REQUIRED_TABLES}

    def inject_values(name, columns, values, fraction):
        for row in tables[name]:
            row.update(
                {
                    column: rng.choice(values)
                    for column in columns
                    if rng.random() < fraction
                }
            )

    def inject_duplicates(name, key):
        unique_rows = list({row[key]: row for row in tables[name]}.values())
        tables[name] = (
            unique_rows + unique_rows[::9] + unique_rows[:1] * (len(unique_rows) // 2)
        )

    inject_values("registry_raw", (*ONSET_COLUMNS, *CLINICAL_COLUMNS), RAW_CELLS, 0.15)
    inject_values("registry_raw", ("patient_id", "edited_at"), [None], 0.1)
    inject_duplicates("registry_raw", "entry_id")

    inject_values("case_records", CONTINUOUS_COLUMNS, NUMBERS, 0.08)
    inject_values("case_records", CATEGORICAL_COLUMNS, LEVELS, 0.15)
    inject_values("case_records", (*BINARY_COLUMNS, *ONSET_COLUMNS), [None], 0.1)
    inject_values("case_records", ["patient_id"], [None, 1, 1], 0.5)
    inject_values("case_records", ["centre_id"], [1], 0.33)
    inject_values("case_records", ["cholesterol", "heart_condition"], [None], 1)
    inject_values("case_records", ["bmi"], [27.5, None], 1)

    inject_values("predictions", ["y_pred_proba"], PROBABILITIES, 0.3)
    inject_values(
        "predictions",
        ["record_id"],
        [None, tables["case_records"][0]["record_id"]],
        0.5,
    )
    inject_values("predictions", ["y_true"], [None, 2, -1], 0.05)
    inject_duplicates("predictions", "prediction_id")

    tables["fold_scores"] = [
        {
            "record_id": record_id,
            "phase": phase,
            "round_no": trial,
            "fold_no": fold,
            "y_true": record_id % 2,
        }
        for phase in ("tune", "repeat")
        for trial in range(9)
        for fold in range(4 if trial == 3 else 5)
        for record_id in range(1 if (trial, fold) == (4, 0) else 30)
    ]
    inject_values("fold_scores", ["y_pred_proba"], PROBABILITIES, 1)

    edge_case_arrays = [None, [], [NAN], [None, 0.0, -0.25, 0.25], [0.5, -0.5] * 60]
    inject_values(
        "explanations", ["contributions", "feature_values"], edge_case_arrays, 0.2
    )

    for request in tables["form_requests"][::2]:
        fields = rng.choices([*PREDICTORS, None, "Age", "mrs90"], k=rng.randrange(40))
        answers = [
            {
                "field_name": name,
                "entered": rng.choice([*RAW_CELLS, *LEVELS, "0", "1", "1"]),
            }
            for name in fields
        ]
        request["answers"] = rng.choice([answers, answers, [*answers, None], None])
    inject_duplicates("form_requests", "request_id")
    return write_tables(spark, output_dir, **tables)
