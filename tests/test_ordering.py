"""Tests that running totals, exact quantiles and lookups match reference results regardless of partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortforge.operators.cohort import join_case_columns
from cohortforge.operators.frames import literal_table, lookup_table
from cohortforge.operators.ordering import running_totals
from cohortforge.operators.quantiles import exact_quantiles, trimmed_ranges
from tests.support import collect_by_key


@pytest.fixture
def skewed(spark):
    """Build skewed data: half the rows share one key, a fifth have a null key, and the rest form small groups."""
    return spark.range(6000).selectExpr(
        "CASE WHEN id < 3000 THEN 500 WHEN id >= 4200 THEN (id - 4200) DIV 3 END AS patient",
        "xxhash64(id) AS moment",
        "id % 7 AS amount",
    )


def test_running_totals_match_window_sums(skewed, like_a_cluster):
    window = Window.partitionBy("patient")
    preceding_sum = F.sum("amount").over(window.orderBy(F.desc("moment"))) - F.col(
        "amount"
    )
    expected_df = skewed.withColumns(
        {"amount_before": preceding_sum, "amount_total": F.sum("amount").over(window)}
    )
    actual_df = running_totals(skewed, ["patient"], [F.desc("moment")], ["amount"])
    assert collect_by_key(actual_df, "moment") == collect_by_key(expected_df, "moment")


def test_running_totals_split_hot_key_across_partitions(skewed, like_a_cluster):
    totals_df = running_totals(skewed, ["patient"], ["moment"], ["amount"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in totals_df.collect() if row.patient == 500}) > 2


def test_exact_quantiles_match_numpy(spark, like_a_cluster):
    rng = np.random.default_rng(1)
    continuous = rng.normal(size=1001)
    tied = rng.integers(0, 4, 1001).astype(float)
    df = literal_table(
        spark,
        [(a, b, None) for a, b in zip(continuous, tied)],
        "smooth double, tied double, void double",
    )
    levels = {"lowest": 0, "tail": 0.0137, "middle": 0.5, "highest": 1}
    actual = collect_by_key(exact_quantiles(df, df.columns, levels), "variable")
    for name, values in (("smooth", continuous), ("tied", tied)):
        assert [actual[name][level] for level in levels] == pytest.approx(
            np.quantile(values, list(levels.values()))
        )
    assert actual["void"] == {
        "variable": "void",
        "n_present": 0,
        **dict.fromkeys(levels),
    }


def test_trimmed_ranges_have_nonzero_width(spark):
    df = spark.range(500).selectExpr("double(id = 0) AS rare", "0.1D AS fixed")
    actual = collect_by_key(trimmed_ranges(df, df.columns), "variable")
    assert [
        actual["rare"][name] for name in ("is_binary", "low_value", "high_value")
    ] == [True, 0, 1]
    assert [
        actual["fixed"][name] for name in ("is_binary", "low_value", "high_value")
    ] == [False, -0.9, 1.1]


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, capsys, max_bytes, join
):
    joined_df = spark.range(50).join(
        lookup_table(spark.range(25, 100), max_bytes), "id"
    )
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert joined_df.count() == 25


def test_case_join_splits_skewed_key_across_partitions(
    spark, configure, like_a_cluster
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.shuffle.partitions", "32")
    log_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 7, id) AS record_id"
    )
    cases_df = spark.range(30_000).selectExpr("id AS record_id", "id % 90 AS age")
    joined_df = join_case_columns(log_df, cases_df, ["age"]).selectExpr(
        "id", "record_id", "spark_partition_id() AS task"
    )
    partition_counts = (
        joined_df.groupBy("task")
        .agg(F.expr("count_if(record_id = 7) AS hot"), F.max("id"))
        .collect()
    )
    assert (
        max(row.hot for row in partition_counts)
        < sum(row.hot for row in partition_counts) / 4
    )
