from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace
from functools import cache, reduce

import numpy as np
import pytest
import regex
import xxhash

from cohortforge.llm import decontamination, queries
from cohortforge.llm.decontamination import (
    LeakSearchSettings,
    decontaminate,
    find_leaks,
    flag_leaks,
)
from cohortforge.operators.frames import literal_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    PYTHON_OPERATOR_PATTERN,
    collect_sorted,
    documents,
    replace_words,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)

TEMPLATE = "Answer the following question with one word only:"
ITEMS = [
    random_text(1, 60),
    random_text(2, 15),
    f"{TEMPLATE} {random_text(3, 52)}",
    f"{TEMPLATE} {random_text(4, 20)}",
    "rare little phrase",
    "la " * 12,
    random_text(2, 15).upper(),
    None,
    "?!",
    "tic tac toe " * 6 + random_text(5, 10),
]


def benchmark(spark, texts):
    return literal_table(spark, enumerate(texts), "item_id bigint, text string")


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def make_shingles(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


@cache
def votes_of(shingle):
    shingle_hash = reduce(
        lambda seed, word: xxhash.xxh64_intdigest(word.encode(), seed), shingle, 42
    )
    return np.array([1 if shingle_hash >> bit & 1 else -1 for bit in range(64)])


def reference_leaks(texts, items, settings):
    """Return the highest similarity for each matching (document, item) pair by brute-force sliding-window search."""
    widths = {
        item_id: min(len(tokenize_words(item)), settings.shingle_words)
        for item_id, item in enumerate(items)
        if tokenize_words(item)
    }
    shingles_by_item = {
        item_id: make_shingles(tokenize_words(items[item_id]), width)
        for item_id, width in widths.items()
    }
    item_frequency = Counter(
        shingle
        for item_shingles in set(map(tuple, shingles_by_item.values()))
        for shingle in set(item_shingles)
    )

    def sum_weights(shingles):
        return sum(
            math.ceil(1024 / (1 + math.log(max(item_frequency[shingle], 1))))
            for shingle in shingles
        )

    def compute_simhash(shingles):
        return (
            sum(
                (votes_of(shingle) * sum_weights([shingle]) for shingle in shingles),
                np.zeros(64),
            )
            > 0
        )

    matches = {}
    for item_id, item_shingles in shingles_by_item.items():
        vocabulary = {
            shingle
            for other in shingles_by_item.values()
            if len(other) == len(item_shingles)
            for shingle in other
        }
        for doc_id, text in enumerate(texts):
            doc_shingles = make_shingles(tokenize_words(text), widths[item_id])
            for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
                window = doc_shingles[start : start + len(item_shingles)]
                intersection = Counter(window) & Counter(item_shingles)
                union = Counter(window) | Counter(item_shingles)
                similarity = sum_weights(intersection.elements()) / sum_weights(
                    union.elements()
                )
                if similarity >= settings.min_similarity:
                    distance = (
                        compute_simhash(
                            shingle for shingle in window if shingle in vocabulary
                        )
                        != compute_simhash(item_shingles)
                    ).sum()
                    if distance <= settings.radius:
                        matches[doc_id, item_id] = max(
                            similarity, matches.get((doc_id, item_id), 0)
                        )
    return matches


TEXTS = [
    f"{random_text(10, 30)} {ITEMS[0]} {random_text(11, 30)}",
    ITEMS[1].title().replace(" ", ",\n"),
    f"{random_text(12, 9)} {replace_words(ITEMS[0], 30)}",
    f"{replace_words(ITEMS[0], 10, 30, 50)} {random_text(13, 9)}",
    " ".join(ITEMS[0].split()[:55]),
    f"{TEMPLATE} {random_text(14, 60)}",
    f"{ITEMS[2]} {ITEMS[3]} {ITEMS[3]} and a rare, little phrase",
    "la " * 40,
    *(
        f"{random_text(position, 5)} {replace_words(ITEMS[2], position, position + 2)} {random_text(position + 1, 5)}"
        for position in range(20, 58, 3)
    ),
    *(
        f"{'tic tac toe ' * n_repeats}{random_text(5, n_words)}"
        for n_repeats, n_words in ((9, 7), (9, 8), (5, 10), (12, 3))
    ),
    *EDGE_CASE_TEXTS,
]


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchSettings(),
        LeakSearchSettings(radius=6, min_similarity=0.5, broadcast_bytes=0),
    ],
)
def test_find_leaks_matches_brute_force_reference(spark, search):
    rows = find_leaks(
        documents(spark, TEXTS), benchmark(spark, ITEMS), search
    ).collect()
    expected = reference_leaks(TEXTS, ITEMS, search)
    assert {(row.doc_id, row.item_id): row.similarity for row in rows} == pytest.approx(
        expected
    )
    assert len(rows) == len(expected)
    assert [(row.first_word, row.distance) for row in rows if row.doc_id == 0] == [
        (30, 0)
    ]


def test_reference_finds_expected_leaks_with_default_settings():
    matches = reference_leaks(TEXTS, ITEMS, LeakSearchSettings())
    assert matches == reference_leaks(
        TEXTS, ITEMS, replace(LeakSearchSettings(), radius=64)
    )
    assert {pair for pair in matches if pair[0] < 8} == {
        (0, 0),
        (1, 1),
        (1, 6),
        (2, 0),
        (4, 0),
        (6, 2),
        (6, 3),
        (6, 4),
        (7, 5),
    }
    assert matches[2, 0] == pytest.approx(51 / 61)


def test_handles_long_texts_duplicate_rows_null_ids_and_conflicting_columns(
    spark, monkeypatch
):
    plans = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    long_item = random_text(20, 20_000)
    rows = [
        (1, ITEMS[1]),
        (1, ITEMS[1]),
        (1, "clean"),
        (None, ITEMS[1]),
        (None, None),
        (2, "twice"),
        (2, "twice"),
    ]
    rows.append((3, f"{random_text(21, 100_000)} {long_item}"))
    docs_df = with_conflicting_columns(
        documents(spark, rows), "text_hash", "item_id", "size", "listed_id", "words"
    )
    items_df = with_conflicting_columns(
        benchmark(spark, [ITEMS[1], long_item]), "doc_id", "width"
    )

    clean_df = decontaminate(docs_df, items_df.union(items_df))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df.select("doc_id", "text")) == [
        (1, "clean"),
        (2, "twice"),
        (2, "twice"),
        (None, None),
    ]
    assert not PYTHON_OPERATOR_PATTERN.search(
        "".join(plans) + get_executed_plan(clean_df)
    )


def test_handles_empty_inputs(spark):
    assert flag_leaks(documents(spark, []), benchmark(spark, ITEMS[:1])).collect() == []
    assert [
        row.contaminated
        for row in flag_leaks(documents(spark, ["a"]), benchmark(spark, [])).collect()
    ] == [False]


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, data_dir
):
    doc_rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    items = [
        row.text.lower()
        for row in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    ]
    expected = {
        doc_id: any(item in text.lower() for item in items) for doc_id, text in doc_rows
    }
    assert (
        dict(
            queries.benchmark_leaks(spark, data_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
    assert any(expected.values())
