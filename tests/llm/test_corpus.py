from __future__ import annotations

import pytest

from cohortforge.llm.corpus import keep_documents, text_hash, exclude_documents
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    PYTHON_OPERATOR_PATTERN,
    collect_sorted,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("broadcast_bytes", "steps"),
    [
        (10**6, {"Broadcast"}),
        (1000, {"Broadcast", "ShuffledHashJoin"}),
        (0, {"ShuffledHashJoin"}),
    ],
)
def test_filters_same_rows_with_every_join_strategy(
    spark, like_a_cluster, monkeypatch, broadcast_bytes, steps
):
    # A Bloom filter this small matches most rows, so the join must preserve the false positives.
    monkeypatch.setattr("cohortforge.operators.bloom._SLOT_BITS", 1)
    excluded_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *((doc_id, "the same") for doc_id in range(100, 200)),
    ] * 2
    retained_rows = [
        (3, "other text"),
        (None, None),
        *((doc_id, "the same") for doc_id in range(200, 300)),
    ] * 2
    docs_df = with_conflicting_columns(
        documents(spark, excluded_rows + retained_rows),
        "slot",
        "taken",
        "listed_id",
        "text_hash",
    )
    keys_df = documents(spark, excluded_rows).select("doc_id", text_hash())

    filtered_df = exclude_documents(docs_df, keys_df, broadcast_bytes)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df.select("doc_id", "text")) == sorted(
        retained_rows, key=repr
    )
    assert collect_sorted(
        keep_documents(docs_df, keys_df, broadcast_bytes).select("doc_id", "text")
    ) == sorted(excluded_rows, key=repr)
    assert {
        step
        for step in ("Broadcast", "ShuffledHashJoin", "Sort")
        if step in get_executed_plan(filtered_df)
    } == steps
    assert not PYTHON_OPERATOR_PATTERN.search(get_executed_plan(filtered_df))
