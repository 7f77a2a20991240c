"""DataFrame utilities shared by the other operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortforge.errors import MissingColumnsError, UsageError
from cohortforge.functions.constants import typed_literal, quoted, sql_string_literal
from cohortforge.session import materialize

ColumnTransform = Callable[[Column], Column]

# Maximum size of a broadcast lookup table, measured as serialized JSON.
MAX_BROADCAST_BYTES = 32 * 2**20


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Fail fast with a ``MissingColumnsError`` listing any required columns that are missing."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in columns if name not in existing_cols]:
        raise MissingColumnsError(
            f"{description} lacks required columns: {', '.join(missing_cols)}"
        )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and runs no Python tasks for it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_as_literal(summary_df: DataFrame) -> DataFrame:
    """Collect a summary into a local relation without writing it. It must be small, e.g. one row per variable."""
    return literal_table(
        summary_df.sparkSession, summary_df.collect(), summary_df.schema
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a table of settings or model parameters. Raise rather than truncate if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise UsageError(f"{description} has more than {limit} rows.")
    return rows


def is_small(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the table's size as JSON is at most ``max_bytes``. Triggers a full scan."""
    return (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes


def lookup_table(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, beyond: str = "merge"
) -> DataFrame:
    """Prepare a derived table of unknown size for the right side of a join.

    The table is broadcast if its size is at most ``max_bytes``. Otherwise it is shuffled using the join hint in
    ``beyond``. Materializing it leaves no aggregation between the shuffle and the join, which lets adaptive query
    execution split skewed partitions on the left side.
    """
    table = materialize(table)
    return F.broadcast(table) if is_small(table, max_bytes) else table.hint(beyond)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table with too few input splits across all cores. Large tables are returned unchanged.

    Rows are hash-partitioned on the first column, an id, to avoid the sort that round-robin partitioning requires.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism, df.columns[0])
    return df


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in one projection. All expressions see the original values."""
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr(
            "*", *(f"{expr} AS {quoted(name)}" for name, expr in expressions.items())
        )
    projection = {**{name: quoted(name) for name in df.columns}, **expressions}
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in projection.items())
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, as Spark would otherwise sort NaN above every number."""
    double_cols = [name for name, sql_type in df.dtypes if sql_type == "double"]
    return with_sql_columns(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in double_cols}
    )


def transform_columns(
    df: DataFrame, *conversions: tuple[Sequence[str], Sequence[ColumnTransform]]
) -> DataFrame:
    """Apply a sequence of transforms to each group of columns, skipping columns missing from ``df``.

    Each group is packed into an array, so a step appears in the plan once rather than once per column.
    The arrays are emitted by a generator, which stops Catalyst from inlining the steps into downstream filters.
    """
    arrays, output_exprs = [], {}
    for columns, steps in conversions:
        existing_cols = [name for name in columns if name in df.columns]
        if not existing_cols:
            continue
        values = F.expr(f"array({', '.join(map(quoted, existing_cols))})")
        for step in steps:
            values = F.transform(values, step)
        array_col = f"_cells_{len(arrays)}"
        arrays.append(values.alias(array_col))
        output_exprs |= {
            name: f"{array_col}[{position}] AS {quoted(name)}"
            for position, name in enumerate(existing_cols)
        }
    if not arrays:
        return df
    packed_df = df.select("*", F.inline(F.array(F.struct(*arrays))))
    return packed_df.selectExpr(
        *(output_exprs.get(name, quoted(name)) for name in df.columns)
    )


def aggregate_per_variable(
    df: DataFrame,
    variables: Sequence[str],
    sql_type: str,
    by: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Unpivot and aggregate ``variables`` in one scan. ``aggregates`` and ``by`` may reference the ``value`` column."""
    casts_sql = ", ".join(f"CAST({quoted(name)} AS {sql_type})" for name in variables)
    unpivoted_df = df.selectExpr(
        "*",
        f"posexplode(CAST(array({casts_sql}) AS array<{sql_type}>)) AS (variable, value)",
    )
    aggregated_df = unpivoted_df.groupBy("variable", *by).agg(*aggregates)
    return aggregated_df.withColumn(
        "variable", typed_literal(variables, "array<string>")[F.col("variable")]
    )


def aggregate_to_rows(
    df: DataFrame, key_col: str, row_aggregates: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Run one global aggregation and return a row per entry of ``row_aggregates``, with its key in ``key_col``.

    Each entry maps column names to SQL aggregates. Every row is returned, even if ``df`` is empty.
    """

    def build_struct_sql(name: str, aggregates: Mapping[str, str]) -> str:
        fields = {key_col: sql_string_literal(name), **aggregates}
        return (
            "struct("
            + ", ".join(
                f"{expr} AS {quoted(column)}" for column, expr in fields.items()
            )
            + ")"
        )

    structs_sql = ", ".join(
        build_struct_sql(name, aggregates)
        for name, aggregates in row_aggregates.items()
    )
    return df.selectExpr(f"array({structs_sql}) AS lines").selectExpr("inline(lines)")


def fill_missing_keys(
    summary_df: DataFrame, key_col: str, keys: Iterable[str], zeros: Sequence[str] = ()
) -> DataFrame:
    """Left join ``keys`` to a summary on ``key_col``, filling nulls with 0 in the ``zeros`` columns only."""
    keys_df = literal_table(
        summary_df.sparkSession, [(key,) for key in keys], f"{key_col} string"
    )
    joined_df = keys_df.join(summary_df, key_col, "left")
    return joined_df.fillna(0, list(zeros)) if zeros else joined_df
