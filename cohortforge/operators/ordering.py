"""Running totals, ranking and sorting that stay parallel when groups are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.session import materialize


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before`` (sum of the group's preceding rows) and ``<column>_total`` for each of ``value_cols``.

    A window over ``by`` alone would sort a whole group in one task. Instead, rows are range-partitioned
    and summed within each partition, and groups that span partitions are offset by their sums in the
    other partitions. ``order_by`` must be unique within a group.
    """
    # Range boundaries are sampled, so materialize to ensure both branches of the plan see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_window = Window.partitionBy("_slice", *by)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {
        f"{name}_before": F.sum(name).over(running_window) - F.col(name)
        for name in value_cols
    }
    local_sums |= {
        f"{name}_total": F.sum(name).over(total_window) for name in value_cols
    }
    n_partitions = partitioned_df.rdd.getNumPartitions()
    if n_partitions <= 1:
        return partitioned_df.withColumns(local_sums).drop("_slice")

    # Keep one task per range partition; hash collisions would put several in one task and leave other tasks empty.
    local_sums_df = partitioned_df.repartitionById(n_partitions, "_slice").withColumns(
        local_sums
    )
    # A struct join key is null-safe, so groups with null keys still match.
    keyed_df = local_sums_df.withColumn("_piece", F.struct("_slice", *by))
    # Safe to broadcast: only a partition's first and last groups can span a boundary, so at most two rows each.
    joined_df = keyed_df.join(
        F.broadcast(_cross_slice_totals(partitioned_df, by, value_cols)),
        "_piece",
        "left",
    )
    global_sums = {
        name: F.col(name) + F.coalesce(F.col(f"_others.{name}"), F.lit(0))
        for name in local_sums
    }
    return joined_df.withColumns(global_sums).drop("_piece", "_slice", "_others")


def _cross_slice_totals(
    partitioned_df: DataFrame, by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    partial_sums_df = partitioned_df.groupBy("_slice", *by).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    running_window = Window.partitionBy(*by).orderBy("_slice")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = F.struct(
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(f"{name}_before")
            for name in value_cols
        ),
        *(
            (F.sum(name).over(total_window) - F.col(name)).alias(f"{name}_total")
            for name in value_cols
        ),
    )
    offsets_df = partial_sums_df.select(
        F.struct("_slice", *by).alias("_piece"),
        offsets.alias("_others"),
        F.count("*").over(total_window).alias("n_slices"),
    )
    return offsets_df.filter("n_slices > 1").drop("n_slices")


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark keeps only ``k`` rows per group and task before the shuffle, so skewed groups stay small.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    return with_row_number(df, by, order_by).filter(F.col("rank_no") <= k)


def with_row_number(
    summary_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "rank_no",
) -> DataFrame:
    """Add a row number within each group. Intended for summaries with small groups, e.g. one row per feature."""
    return summary_df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )


def desc_rounded(column: Column | str) -> Column:
    """Return a descending sort key, rounded to 12 decimals so floating-point noise does not break ties."""
    return F.round(column, 12).desc_nulls_last()


def sort_for_export(report_df: DataFrame, *order_by: str) -> DataFrame:
    """Rebalance and sort within partitions, so a small report is written as one sorted file and a large one as several."""
    return report_df.hint("rebalance").sortWithinPartitions(*order_by)
