"""Helpers for embedding Python values and identifiers in Spark expressions."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Any, sql_type: str) -> Column:
    """Convert a nested list or dict of any size, including empty, to a single typed literal."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def quoted(name: str) -> str:
    """Quote a column name with backticks for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return ``text`` as a SQL string literal. ``$`` is escaped to prevent Spark's ``${...}`` variable substitution."""
    escapes = {"\\": r"\\", "'": r"\'", "$": r"\044"}
    return f"'{text.translate(str.maketrans(escapes))}'"


def sql_double(number: float) -> str:
    """Return a SQL expression that evaluates to exactly this double, including infinities."""
    return f"double('{float(number)!r}')"
