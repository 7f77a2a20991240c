"""Reference implementations of the reports in plain DuckDB SQL over the input tables.

The queries are not optimised for scale, so they serve as a readable specification and an independent check.
In a SQL file, ``{{other_statement}}`` expands to that statement as a subquery, ``{{MEASURES}}`` to the column names
in that ``cohortforge.clinical`` constant, and ``{{[MEASURES]}}`` to the same names as a list of strings.
Always test for NaN with ``isnan``: DuckDB can resolve comparisons from Parquet statistics, which exclude NaN.
"""

from __future__ import annotations

import re
from importlib import resources

from cohortforge import clinical

_PLACEHOLDER = re.compile(r"\{\{(\[?)(\w+)\]?\}\}")


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and expand its placeholders."""
    return expand_placeholders(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_placeholders(template: str) -> str:
    """Expand the subquery and column placeholders in a SQL template."""

    def expand_match(match: re.Match) -> str:
        as_list, name = match.groups()
        if not name.isupper():
            return f"(\n{load_statement(name)})"
        columns = getattr(clinical, name)
        return str(list(columns)) if as_list else ", ".join(columns)

    return _PLACEHOLDER.sub(expand_match, template)
