"""Cohort audit: shape, missing values, outcomes and rule violations as one long-format metrics table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.clinical import REGISTRY_FIELDS
from cohortforge.functions.constants import typed_literal, quoted
from cohortforge.operators.frames import literal_table
from cohortforge.operators.quality import (
    TIME_WITHOUT_IVT_RULE,
    TIME_ORDER_RULES,
    VALIDATION_RULES,
)
from cohortforge.operators.quantiles import quantiles_from_counts, value_counts
from cohortforge.session import run_concurrently, materialize

OUTCOMES = ("sich", "cerebral_edema", "nihss_7d", "mrs90")
AUDIT_SECTIONS = ("shape", "missing", "outcomes", "violations")
TOP_N_MISSING = 20
MAX_DISCRETE_LEVELS = 10

_RULES_BY_SECTION = {
    "violations": (TIME_WITHOUT_IVT_RULE, *TIME_ORDER_RULES),
    "data_quality": VALIDATION_RULES,
}
_AUDIT_ROW_SCHEMA = (
    "section string, subject string, metric string, level_value double, amount double"
)


def audit(cases: DataFrame, columns: Sequence[str] = REGISTRY_FIELDS) -> DataFrame:
    """Build a report of under 100 rows with ``section``, ``subject``, ``metric``, ``level_value`` and ``amount``."""
    spark = cases.sparkSession
    duplicates = (
        cases.groupBy("patient_id").count().selectExpr("coalesce(sum(count - 1), 0)")
    )
    count_rows, (n_duplicates,), outcome_rows = run_concurrently(
        spark,
        lambda: _compute_count_metrics(cases, columns),
        duplicates.first,
        lambda: _summarise_outcomes(cases).collect(),
    )
    count_rows.append(
        ("violations", "duplicate_patient_id", "count", None, n_duplicates)
    )
    return literal_table(spark, count_rows + outcome_rows, _AUDIT_ROW_SCHEMA).coalesce(
        1
    )


def build_audit_document(
    report: DataFrame, columns: Sequence[str] = REGISTRY_FIELDS
) -> DataFrame:
    """Nest an audit report into one row: an ``audit`` struct with the column list, and a ``data_quality`` array."""

    def aggregate_section(name: str):
        entry = F.struct("subject", "metric", "level_value", "amount")
        return F.sort_array(
            F.collect_list(F.when(F.col("section") == name, entry))
        ).alias(name)

    column_list = typed_literal(columns, "array<string>").alias("columns")
    return report.agg(
        F.struct(column_list, *map(aggregate_section, AUDIT_SECTIONS)).alias("audit"),
        aggregate_section("data_quality"),
    )


def _unpivot_metrics(
    outcomes: DataFrame, level_expr: str, **metric_exprs: str
) -> DataFrame:
    """Unpivot ``outcomes`` to one row per input row and metric. The level and metrics are SQL expressions."""
    map_entries = ", ".join(
        f"'{metric}', double({expr})" for metric, expr in metric_exprs.items()
    )
    return outcomes.selectExpr(
        "*", f"explode(map({map_entries})) AS (metric, amount)"
    ).selectExpr(
        "'outcomes' AS section",
        "variable AS subject",
        "metric",
        f"double({level_expr}) AS level_value",
        "amount",
    )


def _compute_count_metrics(cases: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Compute the audit rows for shape, missing values and rule violations in a single aggregation."""
    checks = [
        (section, rule)
        for section, rules in _RULES_BY_SECTION.items()
        for rule in rules
    ]
    n_rows, null_counts, violation_counts = cases.selectExpr(
        "count(*)",
        f"array({', '.join(f'count(*) - count({quoted(name)})' for name in columns)})",
        f"array({', '.join(f'count_if({rule.broken})' for _, rule in checks)})",
    ).first()
    top_missing = sorted(
        zip(columns, null_counts), key=lambda item: (-item[1], item[0])
    )[:TOP_N_MISSING]
    return [
        ("shape", "table", "rows", None, n_rows),
        ("shape", "table", "cols", None, len(columns)),
        *(
            ("missing", name, "fraction", None, n_null / n_rows if n_rows else None)
            for name, n_null in top_missing
        ),
        *(
            (section, rule.name, "count", None, count)
            for (section, rule), count in zip(checks, violation_counts)
        ),
    ]


def _summarise_outcomes(cases: DataFrame) -> DataFrame:
    """Return value counts for low-cardinality outcomes, and min, median, max and null count for the rest."""
    counts = materialize(value_counts(cases, OUTCOMES))
    stats = counts.groupBy("variable").agg(
        F.count("value").alias("n_levels"),
        F.expr("sum(IF(value IS NULL, n, 0)) AS n_missing"),
    )
    is_discrete = F.col("n_levels") <= MAX_DISCRETE_LEVELS
    quantiles = quantiles_from_counts(
        counts, {"low": 0, "middle": 0.5, "high": 1}
    ).join(stats.filter(~is_discrete), "variable")
    # Safe to broadcast: one row per outcome.
    discrete_counts = counts.join(F.broadcast(stats.filter(is_discrete)), "variable")
    summaries = _unpivot_metrics(
        quantiles, "NULL", min="low", median="middle", max="high", n_missing="n_missing"
    )
    return _unpivot_metrics(discrete_counts, "value", count="n").union(summaries)
