"""Synthetic text, edge-case rows and DataFrame helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re

from cohortforge.operators.frames import literal_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two words",
    "ÄÖÜ äöü ß İ ſ \u212a 😀 漢字かな",
    "no\u00a0break\u2003spaces\x85here \x1c and\x0bthere\x0c!",
    "nul \x00 inside\r\nand a line\n\n\nand a line\n",
    "12345 67890 !!! ???",
]


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"changed{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Build a documents DataFrame from texts (assigned sequential IDs) or (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [
        (*row, None, None)[:4] if isinstance(row, tuple) else (i, row, None, None)
        for i, row in enumerate(rows)
    ]
    return literal_table(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df, *column_names: str):
    """Add columns whose names collide with an operator's intermediate or output columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
