from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortforge.llm import queries
from cohortforge.llm.memory import SMALL_ARROW_BATCH_CONF
from cohortforge.llm.tokenizing import ID_TYPE, read_tokenizer
from cohortforge.operators.frames import literal_table
from tests.llm.texts import (
    documents,
    replace_words,
    random_text,
    with_conflicting_columns,
)


def write_corpus(spark, output_dir, docs_df, labels, benchmark_items):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    literal_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    literal_table(
        spark, enumerate(benchmark_items), "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    benchmark_item = random_text(1, 30)
    long_text = random_text(2, 5000)
    clean_docs = {doc_id: random_text(100 + doc_id, 60) for doc_id in range(120)} | {
        200: long_text,
        201: None,
    }
    # The insults and the secret are synthetic test data.
    toxic_docs = {
        doc_id: f"{random_text(doc_id, 30)} you stupid idiot {random_text(doc_id + 50, 30)}"
        for doc_id in range(300, 340)
    }
    dirty_docs = {
        400: replace_words(long_text, 7),
        401: clean_docs[5],
        402: "",
        403: f"{random_text(3, 40)} {benchmark_item}",
        404: "token=Zx81kQ0pLm ok",
    }
    rows = [
        *(clean_docs | toxic_docs | dirty_docs).items(),
        (7, clean_docs[7]),
        (None, random_text(4, 60)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "fingerprint", "findings", "length"
    )
    write_corpus(
        spark,
        tmp_path,
        docs_df,
        [(doc_id, int(doc_id in toxic_docs)) for doc_id in clean_docs | toxic_docs],
        [benchmark_item],
    )

    tokens_by_doc = defaultdict(list)
    for chunk in (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .orderBy("piece")
        .collect()
    ):
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, ID_TYPE).tolist()
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER_FILE))
    decoded_texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded_texts == clean_docs | {
        201: "",
        404: "token=[SECRET] ok",
        None: random_text(4, 60),
    }

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [len(rows) - stage_df.count() for stage_df in stage_dfs] == [40, 44, 45, 45]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, documents(spark, []), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert all(spark.conf.get(key, None) is None for key in SMALL_ARROW_BATCH_CONF)


def test_stage_uses_small_arrow_batches_unless_overridden(spark):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    @corpus_pipeline.in_small_batches
    def get_max_batch_bytes(session, docs_df, data_dir):
        return docs_df.select(F.max(F.arrow_udf(get_batch_bytes, "bigint")("text")))

    session = spark.newSession()
    docs_df = session.range(0, 2000, 1, 1).selectExpr(
        "concat(id, repeat('x', 10000)) AS text"
    )
    assert get_max_batch_bytes(session, docs_df, "").first()[0] < 3 * 2**20
    session.conf.set(*SMALL_ARROW_BATCH_CONF, "8m")
    assert 7 * 2**20 < get_max_batch_bytes(session, docs_df, "").first()[0] < 9 * 2**20
