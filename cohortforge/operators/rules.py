"""Data quality rules and operators to exclude, repair, list and count violations.

Missing numbers must be null, not NaN. A condition that evaluates to null is not a violation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.functions.constants import sql_string_literal
from cohortforge.operators.frames import with_sql_columns, aggregate_to_rows
from cohortforge.operators.ordering import top_per_group


@dataclass(frozen=True)
class Rule:
    """A named SQL ``condition`` that is true for invalid rows.

    ``columns`` lists the columns it reads; violations are attributed to the last one. ``scope`` is a predicate
    for the rows the rule applies to, by default those where all of its columns are non-null.
    """

    name: str
    condition: str
    columns: tuple[str, ...]
    scope: str | None = None

    @property
    def broken(self) -> str:
        """SQL predicate for a violation, with null coalesced to false."""
        return f"coalesce({self.condition}, false)"

    @property
    def verdict(self) -> str:
        """SQL expression that returns the rule name on a violation and null otherwise."""
        return f"IF({self.broken}, {sql_string_literal(self.name)}, NULL)"

    @property
    def comparable(self) -> str:
        """SQL predicate for the rows in the rule's scope."""
        return self.scope or " AND ".join(
            f"{name} IS NOT NULL" for name in self.columns
        )

    @property
    def subject(self) -> str:
        """The column that violations are attributed to."""
        return self.columns[-1]


def in_order(name: str, earlier_col: str, later_col: str) -> Rule:
    """Build a rule that requires ``earlier_col <= later_col``."""
    return Rule(name, f"{earlier_col} > {later_col}", (earlier_col, later_col))


def at_most(name: str, column: str, max_value: float) -> Rule:
    """Build a rule that requires ``column <= max_value``."""
    return Rule(name, f"{column} > {max_value}", (column,))


def within(name: str, column: str, min_value: float, max_value: float) -> Rule:
    """Build a rule that requires ``min_value <= column <= max_value``."""
    return Rule(name, f"{column} < {min_value} OR {column} > {max_value}", (column,))


def one_of(name: str, column: str, allowed_values: Sequence[float]) -> Rule:
    """Build a rule that requires ``column`` to be in ``allowed_values``."""
    return Rule(
        name, f"{column} NOT IN ({', '.join(map(str, allowed_values))})", (column,)
    )


def filter_applicable_rules(frame: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Return the rules whose columns all exist in ``frame``, for tables with a subset of the registry schema."""
    return [rule for rule in rules if set(rule.columns) <= set(frame.columns)]


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that a row violates, or null if it passes all rules."""
    name_exprs = [*(rule.verdict for rule in rules), "string(NULL)"]
    return F.expr(f"coalesce({', '.join(name_exprs)})")


def exclude(frame: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Drop rows that violate any rule."""
    return frame.filter(first_violated_rule(rules).isNull())


def waterfall(frame: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count excluded rows by their first violated rule in a single scan, including steps that remove no rows."""
    branches = " ".join(
        f"WHEN {rule.broken} THEN {step_no}"
        for step_no, rule in enumerate(rules, start=1)
    )
    aggregates = {
        rule.name: {
            "step_no": str(step_no),
            "n_removed": f"count_if(step = {step_no})",
            "total_removed": f"count_if(step <= {step_no})",
            "rows_left": f"count(*) - count_if(step <= {step_no})",
        }
        for step_no, rule in enumerate(rules, start=1)
    }
    summary = aggregate_to_rows(
        frame.selectExpr(f"CASE {branches} END AS step"), "rule_name", aggregates
    )
    return summary.select(
        "step_no", "rule_name", "n_removed", "total_removed", "rows_left"
    )


def blank(frame: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set the ``subject`` column of each violated rule to null, and count the affected values in ``n_blanked``.

    All rules are evaluated against the original values, so their order does not matter.
    """
    target_cols = dict.fromkeys(rule.subject for rule in rules)
    conditions = {
        name: " OR ".join(rule.broken for rule in rules if rule.subject == name)
        for name in target_cols
    }
    repair_exprs = {
        name: f"IF({condition}, NULL, {name})" for name, condition in conditions.items()
    }
    return with_sql_columns(
        frame,
        {
            **repair_exprs,
            "n_blanked": " + ".join(
                f"int({condition})" for condition in conditions.values()
            )
            or "0",
        },
    )


def violations(frame: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, identified by ``rule_name``."""
    names_sql = ", ".join(rule.verdict for rule in rules)
    invalid_df = frame.filter(first_violated_rule(rules).isNotNull())
    return invalid_df.selectExpr(
        f"explode(array({names_sql})) AS rule_name", "*"
    ).filter("rule_name IS NOT NULL")


def violation_operand(rules: Sequence[Rule], column_index: int = -1) -> Column:
    """Return a numeric operand of the violated rule for each ``violations`` row, by default the ``subject`` value."""
    branches = " ".join(
        f"WHEN {sql_string_literal(rule.name)} THEN double({rule.columns[column_index]})"
        for rule in rules
    )
    return F.expr(f"CASE rule_name {branches} END")


def violation_counts(frame: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute the in-scope row count, violation count and violation rate per rule in a single scan."""
    aggregates = {
        rule.name: {
            "n_comparable": f"count_if({rule.comparable})",
            "n_offenders": f"count_if({rule.broken})",
        }
        for rule in rules
    }
    summary = aggregate_to_rows(frame, "rule_name", aggregates)
    return summary.withColumn(
        "offender_share", F.try_divide("n_offenders", "n_comparable")
    )


def top_order_violations(
    frame: DataFrame, rules: Sequence[Rule], tiebreak_col: str, k: int
) -> DataFrame:
    """Return the ``k`` largest violations of each ``in_order`` rule, with the rule's violation count and rate."""
    operands = violations(frame, rules).withColumns(
        {
            "first_min": violation_operand(rules, 0),
            "second_min": violation_operand(rules, 1),
        }
    )
    deltas = operands.withColumn("delta_min", F.col("first_min") - F.col("second_min"))
    top_violations = top_per_group(
        deltas, ["rule_name"], [F.desc("delta_min"), tiebreak_col], k
    )
    # The counts have one row per rule, so they are safe to broadcast.
    return top_violations.join(F.broadcast(violation_counts(frame, rules)), "rule_name")
