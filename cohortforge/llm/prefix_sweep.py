"""A sort-merge range join of keys to their matching prefixes, using built-in Spark functions.

In sorted order, keys sharing a prefix form one interval, and any two such intervals are nested or disjoint. A sweep
pushes each prefix at the start of its interval and pops it at the end, so the stack holds exactly the prefixes of the
current key.

The key space is split into roughly equal range partitions that are swept in parallel. A hot key may span several
partitions. Each interval is replicated to every partition it overlaps, so partitions are independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions.constants import typed_literal
from cohortforge.session import materialize

_SAMPLES_PER_PARTITION = 30
# Boundaries become literals in the query plan, so they use only this many leading key characters plus the row number.
_MAX_BOUNDARY_CHARS = 120


def match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column to ``probes`` with the values of all matching prefixes, shortest prefix first.

    ``probes`` needs a non-null string ``key`` and a mostly unique ``row_no``; it is scanned twice and returned without
    the key. ``prefixes`` needs a distinct, non-null string ``prefix`` and a non-null ``value``. Neither is broadcast.
    """
    boundaries = _sample_range_boundaries(
        probes.select("key", "row_no").union(prefixes.select("prefix", F.lit(0)))
    )
    lower_bound = F.substring("prefix", 1, _MAX_BOUNDARY_CHARS).cast("binary")
    partition_ids = F.sequence(
        _range_partition_id(boundaries, lower_bound, F.lit(-(2**63))),
        _range_partition_id(boundaries, _prefix_upper_bound(lower_bound), F.lit(0)),
    )
    replicated = prefixes.select(
        F.col("prefix").cast("binary").alias("at"),
        "value",
        F.explode(partition_ids).alias("slice"),
    )
    endpoints = replicated.withColumn("step", F.explode(F.lit([1, -1])))
    endpoints = materialize(
        endpoints.withColumn(
            "at",
            F.when(F.col("step") == 1, F.col("at")).otherwise(
                _prefix_upper_bound("at")
            ),
        )
    )

    sweep_window = (
        Window.partitionBy("slice")
        .orderBy("at", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    height = F.sum("step").over(sweep_window)
    max_height = (
        endpoints.select(height.alias("height")).agg(F.max("height")).first()[0] or 1
    )

    probe_partition_id = _range_partition_id(
        boundaries,
        F.substring("key", 1, _MAX_BOUNDARY_CHARS).cast("binary"),
        F.col("row_no"),
    )
    probe_events = probes.withColumns(
        {
            "slice": probe_partition_id,
            "at": F.col("key").cast("binary"),
            "step": F.lit(0),
        }
    ).drop("key")
    # Partition by id to get one task per range. Hash collisions would overload some tasks and leave others empty.
    partitioned = probe_events.unionByName(
        endpoints, allowMissingColumns=True
    ).repartitionById(len(boundaries) + 1, "slice")
    events = partitioned.withColumn("height", height)
    pushed_values = [
        F.expr(f"IF(step = 1 AND height = {level + 1}, value, NULL)")
        for level in range(max_height)
    ]
    stack = F.slice(
        F.array(
            *(
                F.last(value, ignorenulls=True).over(sweep_window)
                for value in pushed_values
            )
        ),
        1,
        F.col("height"),
    )
    return (
        events.withColumn("stack", stack)
        .filter("step = 0")
        .select(*probes.drop("key").columns, "stack")
    )


def _prefix_upper_bound(prefix: Column | str) -> Column:
    """Return an exclusive upper bound for keys with ``prefix`` by appending 0xFF, which never occurs in UTF-8."""
    return F.concat(prefix, F.lit(b"\xff"))


def _sample_range_boundaries(sort_keys: DataFrame) -> list[tuple[str, int]]:
    """Sample range partition boundaries. Sampling only affects load balancing, not the join result."""
    n_partitions = int(sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    truncated = sort_keys.select(
        F.substring("key", 1, _MAX_BOUNDARY_CHARS).alias("key"), "row_no"
    )
    fraction = min(
        _SAMPLES_PER_PARTITION * n_partitions / max(sort_keys.count(), 1), 1.0
    )
    samples = sorted(map(tuple, truncated.sample(fraction, seed=0).collect()))
    return samples[_SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION]


def _range_partition_id(
    boundaries: list[tuple[str, int]], key: Column, row_no: Column
) -> Column:
    """Return the partition id, found by binary search as the number of boundaries before (key, row_no)."""
    keys = typed_literal([key for key, _ in boundaries], "array<string>").cast(
        "array<binary>"
    )
    row_nos = typed_literal([row_no for _, row_no in boundaries], "array<bigint>")

    def advance(index: Column, stride: Column) -> Column:
        boundary_key = F.get(keys, index + stride - 1)
        boundary_row_no = F.get(row_nos, index + stride - 1)
        return F.when(
            (boundary_key < key) | (boundary_key == key) & (boundary_row_no < row_no),
            index + stride,
        ).otherwise(index)

    strides = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]
    return F.aggregate(F.lit(strides), F.lit(0), advance)
