"""Tests that the Bloom filter has no false negatives and few false positives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortforge.operators.bloom import BloomFilter


@pytest.mark.parametrize("n_members", [0, 100_000])
def test_no_false_negatives_and_few_false_positives(spark, n_members):
    df = spark.range(400_000)
    key_hash = F.xxhash64("id")
    bloom_filter = BloomFilter(df.filter(F.col("id") < n_members), key_hash)
    candidates_df = bloom_filter.admitted(df, key_hash)
    assert candidates_df.filter(F.col("id") < n_members).count() == n_members
    assert (
        candidates_df.count()
        == 400_000 - bloom_filter.rejected(df, key_hash).count()
        < n_members + 300
    )
    assert (
        bloom_filter.marked(df, key_hash, "maybe").filter("maybe").count()
        == candidates_df.count()
    )
