"""Bounded, reproducible samples for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.session import materialize


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows, selected by the smallest hash of the unique ``key`` column.

    A hash threshold prefilters to about twice that many rows, so the final top-k stays small regardless of the number
    of upstream tasks.
    """
    materialized_df = materialize(df)
    fraction = min((2 * max_rows + 100) / max(materialized_df.count(), 1), 1.0)
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 2)
    return (
        materialized_df.filter(key_hash <= int(fraction * 2**62))
        .orderBy(key_hash)
        .limit(max_rows)
    )
