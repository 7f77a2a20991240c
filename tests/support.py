"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from cohortforge.operators.frames import literal_table
from cohortforge.sources.tables import SCHEMAS

NAN = float("nan")
REQUIRED_TABLES = [name for name in SCHEMAS if name != "yes_no_tokens"]


def moment(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def table(spark, name, rows):
    """Build the named input table from row dictionaries, filling omitted columns with null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    assert {key for row in rows for key in row} <= set(schema.names)
    return literal_table(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def write_tables(spark, output_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(spark, name, tables.get(name, [])).toArrow(),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def read_stored_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, *key_cols):
    """Collect rows into a dictionary indexed by the key columns, asserting that keys are unique."""
    rows = collect_rows(df)
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected, tolerance=1e-10):
    """Assert that two lists of row dictionaries match in any order, comparing floats within the tolerance."""

    def sort_key(row):
        items = sorted(row.items())
        exact = [repr(value) for _, value in items if not isinstance(value, float)]
        return exact, [
            float(f"{value:.7e}")
            for _, value in items
            if isinstance(value, float) and abs(value) > 1e-9
        ]

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if isinstance(value, float) and row[name] is not None:
                assert math.isclose(
                    row[name], value, rel_tol=tolerance, abs_tol=tolerance
                ), (name, row, expected_row)
            else:
                assert row[name] == value, (name, row, expected_row)


def pairwise_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


def severity_auc(records):
    """Compute the baseline ROC AUC for good outcomes from negated admission NIHSS, ranking nulls last."""
    scores = [
        -math.inf if record["admission_nihss"] is None else -record["admission_nihss"]
        for record in records
    ]
    return pairwise_auc([record["y_true"] for record in records], scores)


def assert_beats_severity_baseline(scores, records):
    cases = [records[row["record_id"]] for row in scores]
    assert all(
        0 <= row["y_pred_proba"] <= 1 and row["y_true"] == case["y_true"]
        for row, case in zip(scores, cases)
    )
    assert pairwise_auc(
        [row["y_true"] for row in scores], [row["y_pred_proba"] for row in scores]
    ) > severity_auc(cases)
