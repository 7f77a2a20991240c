"""Reproducible shuffles: stratified folds and samples.

A shuffle is the order of a seeded hash of the record id, so it depends neither on how the input is
ordered or divided nor on which tasks had to run twice. Rows that share an id stay together.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.clinical import SEED
from cohortforge.functions.constants import typed_literal
from cohortforge.operators.ordering import top_per_group

# The leading bits of the hash cut a shuffle into equally full buckets. Their number changes no fold.
_BUCKETS_PER_CORE = 32
_MAX_BUCKET_BITS = 16


class FoldScheme(NamedTuple):
    """One division of the records into folds. Deals with different ``repeat_no`` are shuffled differently."""

    n_folds: int
    repeat_no: int = 0


def repeated_fold_schemes(n_folds: int, n_repeats: int) -> list[FoldScheme]:
    """The deals of a repeated cross-validation."""
    return [FoldScheme(n_folds, repeat_no) for repeat_no in range(n_repeats)]


def with_folds(
    records: DataFrame, deals: Sequence[FoldScheme], seed: int = SEED
) -> DataFrame:
    """Add ``folds``, each record's fold under each deal, to a table with ``record_id`` and a 0/1 ``y_true``.

    Within a deal the folds differ by at most one record in size and in the count of either class.
    Nothing is ranked or joined back: once the hashes at which the folds start are known, a record's
    fold follows from its own hash.
    """
    starts = _find_fold_boundaries(records, deals, seed)
    draws = {
        f"_draw_{no}": _record_hash(F.lit(deal.n_folds), F.lit(deal.repeat_no), seed)
        for no, deal in enumerate(deals)
    }

    def fold(draw: str, deal: FoldScheme) -> str:
        poor, good = (
            _bisect_sql(draw, sorted(starts.get((deal, label), []))) for label in (0, 1)
        )
        return f"CASE y_true WHEN 0 THEN {poor} WHEN 1 THEN {good} END"

    folds = F.expr(f"CAST(array({', '.join(map(fold, draws, deals))}) AS array<int>)")
    return records.withColumns(draws).withColumn("folds", folds).drop(*draws)


def _bisect_sql(draw: str, starts: Sequence[int], before: int = 0) -> str:
    """SQL for how many of the rising ``starts`` are at most ``draw``, by bisection. A lambda would not be compiled."""
    if not starts:
        return str(before)
    middle = len(starts) // 2
    below = _bisect_sql(draw, starts[:middle], before)
    above = _bisect_sql(draw, starts[middle + 1 :], before + middle + 1)
    return f"IF({draw} < {starts[middle]}L, {below}, {above})"


def _record_hash(n_folds: Column, repeat_no: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), n_folds, repeat_no, "record_id")


def _find_fold_boundaries(
    records: DataFrame, deals: Sequence[FoldScheme], seed: int
) -> dict[tuple[FoldScheme, int], list[int]]:
    """Per deal and class, the hash of the first record of every fold but fold 0.

    A first scan counts the buckets, which shows where the wanted ranks lie. A second one sorts only those buckets.
    """
    if not deals:
        return {}
    stratum = ["n_folds", "repeat_no", "y_true"]
    listed = typed_literal(
        [deal._asdict() for deal in set(deals)],
        "array<struct<n_folds: int, repeat_no: int>>",
    )
    draws = records.select("record_id", "y_true", F.inline(listed))
    draws = draws.select(
        *stratum, _record_hash(F.col("n_folds"), F.col("repeat_no"), seed).alias("draw")
    )
    cores = records.sparkSession.sparkContext.defaultParallelism
    bits = min((cores * _BUCKETS_PER_CORE).bit_length(), _MAX_BUCKET_BITS)
    draws = draws.withColumn("bucket", F.shiftright("draw", 64 - bits))

    # There is at most one wanted bucket per fold and class.
    near = draws.join(
        F.broadcast(_find_boundary_ranks(draws, stratum)), [*stratum, "bucket"]
    )
    distinct = near.groupBy(*stratum, "bucket", "ranks", "draw").agg(
        F.count("*").alias("n")
    )
    upto = F.sum("n").over(Window.partitionBy(*stratum, "bucket").orderBy("draw"))
    hits = distinct.withColumn("upto", upto).selectExpr(
        *stratum,
        "draw",
        "explode(filter(ranks, rank -> rank >= upto - n AND rank < upto))",
    )
    rows = hits.groupBy(*stratum).agg(F.collect_list("draw").alias("starts")).collect()
    return {
        (FoldScheme(row.n_folds, row.repeat_no), row.y_true): row.starts for row in rows
    }


def _find_boundary_ranks(draws: DataFrame, stratum: Sequence[str]) -> DataFrame:
    """The buckets in which a fold starts, with the ``ranks`` of those starts inside the bucket.

    Poor outcomes leave their remainder to the first folds and good outcomes to the last, so sizes stay level.
    """
    ordered = Window.partitionBy(*stratum).orderBy("bucket")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    buckets = draws.groupBy(*stratum, "bucket").agg(F.count("*").alias("n"))
    buckets = buckets.withColumns(
        {
            "before": F.sum("n").over(ordered) - F.col("n"),
            "total": F.sum("n").over(whole),
        }
    )
    spare = "IF(y_true = 0, least(fold, total % n_folds), greatest(0, fold - n_folds + total % n_folds))"
    starts = f"transform(sequence(1, n_folds - 1), fold -> fold * (total DIV n_folds) + {spare} - before)"
    inside = buckets.selectExpr(
        *stratum, "bucket", f"filter({starts}, rank -> rank >= 0 AND rank < n) AS ranks"
    )
    return inside.filter("size(ranks) > 0")


def draw_sample(records: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """A simple random sample of ``size`` rows, or all if there are fewer, numbered in ``sample_no``."""
    shuffled = [F.xxhash64(F.lit(seed), "record_id"), "record_id"]
    return top_per_group(records, [], shuffled, size).withColumnRenamed(
        "rank_no", "sample_no"
    )
