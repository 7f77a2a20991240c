from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortforge.errors import UsageError
from cohortforge.llm import queries
from cohortforge.llm.packing import (
    PackingSettings,
    assemble_sequences,
    pack_best_fit,
    pack,
)
from cohortforge.llm.text_blocks import TextBlock
from cohortforge.llm.tokenizing import (
    ID_TYPE,
    CachingEncoder,
    tokenize_and_split,
    read_tokenizer,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aZé×÷ß'st 19.,!?\n\r\t\u00a0\u2003\x85漢😀\u0301\U0010fffe",
    "<|endoftext|>",
    "'ll",
    "  ",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.TOKENIZER_FILE)


def reference_chunks(tokenizer_json, doc_rows, max_tokens):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    chunks = []
    for doc_id, text in doc_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_idx, end in enumerate(
            range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)
        ):
            start = max(end - max_tokens, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_idx,
                    start,
                    end - start,
                    np.array(ids[start:end], ID_TYPE).tobytes(),
                )
            )
    return sorted(chunks, key=repr)


def reference_best_fit(lengths, packing):
    capacities, remaining_by_bin, assignments = packing.capacities(), [], {}
    for chunk_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        demand = np.array([lengths[chunk_idx], 1, lengths[chunk_idx] ** 2])
        scores = {
            bin_idx: (
                (
                    (remaining - demand) ** 2
                    if packing.score == "norm"
                    else remaining * demand
                )
                / capacities**2
            )
            @ packing.weights
            for bin_idx, remaining in enumerate(remaining_by_bin)
            if (remaining >= demand).all()
        }
        assignments[chunk_idx] = min(
            scores, key=scores.get, default=len(remaining_by_bin)
        )
        remaining_by_bin += [] if scores else [capacities.copy()]
        remaining_by_bin[assignments[chunk_idx]] -= demand
    return [assignments[chunk_idx] for chunk_idx in range(len(lengths))]


def assert_within_capacities(rows, packing) -> int:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    for lengths in sequences.values():
        assert (
            np.array([sum(lengths), len(lengths), np.dot(lengths, lengths)])
            <= packing.capacities()
        ).all()
    return len(sequences)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    encoder = CachingEncoder(read_tokenizer(name))
    tokenizer = Tokenizer.from_str(read_tokenizer(name))

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.text(max_size=20)
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(TextBlock(pa.array(texts, pa.string())))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_encodings_match()


def test_chunking_handles_edge_case_long_and_duplicate_rows(spark, definition):
    boundary_texts = ["a" + " a" * (n_tokens - 2) for n_tokens in (63, 64, 65, 128)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, random_text(1, 30_000)]),
        (None, "no id"),
        (3, "x"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "piece", "length", "ids")
    assert collect_sorted(
        tokenize_and_split(docs_df, definition, 64, 2)
    ) == reference_chunks(definition, rows, 64)


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_best_fit_matches_reference_with_all_capacity_limits(score):
    packing = PackingSettings(
        64, max_documents=4, max_attention=2048, weights=(1, 0.5, 0.25), score=score
    )
    lengths = random.Random(3).choices([*range(1, 46), *range(1, 6)] * 2, k=400)
    assert pack_best_fit(np.array(lengths), packing)[0].tolist() == reference_best_fit(
        lengths, packing
    )


@pytest.mark.parametrize(
    ("packing", "n_sequences"),
    [
        (PackingSettings(12), 1),
        (PackingSettings(12, max_documents=2), 2),
        (PackingSettings(12, max_attention=17), 4),
    ],
)
def test_enforces_each_capacity_limit(packing, n_sequences):
    assert len(set(pack_best_fit(np.array([3, 3, 3, 3]), packing)[0])) == n_sequences


def test_rejects_oversized_chunk():
    with pytest.raises(UsageError, match="0 to 4 tokens"):
        pack_best_fit(np.array([5]), PackingSettings(12, max_attention=17))


def test_packing_across_multiple_pools_preserves_every_chunk(spark, definition):
    packing = PackingSettings(128, max_documents=6, pool_pieces=200)
    rows = [(seed % 3 and seed, random_text(seed, seed % 70)) for seed in range(600)]
    chunks_df = with_conflicting_columns(
        tokenize_and_split(documents(spark, rows), definition, 128, 2), "pool", "offset"
    )
    packed_df = pack(chunks_df, packing).checkpoint()
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert collect_sorted(
        packed_df.drop("pool", "sequence_id", "offset")
    ) == reference_chunks(definition, rows, 128)
    assert (
        assert_within_capacities(packed_rows, packing)
        <= 1.04 * sum(row.length for row in packed_rows) / 128
    )
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_packs_complementary_chunks_across_partitions(spark):
    chunks_df = spark.range(0, 400, 1, 4).selectExpr(
        "id", "IF(id < 200, 600, 424) AS length"
    )
    rows = pack(chunks_df).collect()
    assert sorted(row.id for row in rows) == list(range(400))
    assert assert_within_capacities(rows, PackingSettings()) == 200


def test_full_sequences_stay_in_partition_regardless_of_arrow_batch_size(
    spark, configure
):
    chunks_df = spark.range(0, 9000, 1, 3).selectExpr(
        "id", "int(pow(2, pmod(xxhash64(id), 1000) / 100)) AS length"
    )
    packed_df = pack(chunks_df, PackingSettings(pool_pieces=1500))
    rows = packed_df.selectExpr(
        "*", "spark_partition_id() = id DIV 3000 AS stayed"
    ).collect()
    assert sorted(row.id for row in rows) == list(range(9000))
    assert (
        assert_within_capacities(rows, PackingSettings())
        <= 1.01 * sum(row.length for row in rows) / 1024
    )
    assert sum(row.length for row in rows if row.stayed) > 0.8 * sum(
        row.length for row in rows
    )
    assert "Broadcast" not in get_executed_plan(packed_df)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "77")
    assert collect_sorted(packed_df.select("*")) == sorted(
        (row[:-1] for row in rows), key=repr
    )


def test_null_and_zero_lengths_use_no_token_capacity(spark):
    rows = pack(
        spark.range(0, 4, 1, 1).selectExpr(
            "id", "array(1024, NULL, 0, 7)[id] AS length"
        )
    ).collect()
    assert sorted(row.id for row in rows) == [0, 1, 2, 3]
    assert len({row.sequence_id for row in rows}) == 2


def test_sample_corpus_packing_is_near_optimal(spark, tiny_dir, definition):
    doc_rows = (
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.packing_plan(spark, tiny_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(definition, doc_rows, 1024)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert assert_within_capacities(rows, PackingSettings()) <= 1.03 * math.ceil(
        sum(row.length for row in rows) / 1024
    )


def test_handles_empty_input(spark, definition):
    assert (
        pack(tokenize_and_split(documents(spark, []), definition, 1024, 2)).collect()
        == []
    )
