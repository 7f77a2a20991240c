"""Convert raw documents into packed training sequences. Each stage's output is stored and read back by the next."""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm import (
    decontamination,
    packing,
    queries,
    secret_scan,
    simhash,
    toxicity,
)
from cohortforge.llm.corpus import read_table
from cohortforge.llm.memory import SMALL_ARROW_BATCH_CONF
from cohortforge.session import build_spark_session, get_shared_folder, unless_set

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Limit a stage's Arrow batch size, unless the session already sets a limit.

    The setting stays on the session, because Spark reads it only when the caller writes the stage's result.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in SMALL_ARROW_BATCH_CONF.items():
            spark.conf.set(key, spark.conf.get(key, value))
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in ``sf_dir``. Null text is treated as empty."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


@in_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Null texts and texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials with few owners, but not widely copied examples. All rows are kept; null text stays null."""
    return secret_scan.mask_secrets(docs)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents as chunks with token ids, a checksum and a position. Null text yields only the end token."""
    return packing.pack(queries.tokenize_documents(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


# Every stage handles empty tables, null ids and duplicate rows. All but the last pass extra columns through unchanged.
STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``out_dir`` (default: shared storage)."""
    output_root = out_dir or f"{get_shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    with unless_set(spark, SMALL_ARROW_BATCH_CONF):
        for name, stage in STAGES:
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_root}/{name}")
            docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="new folder for the table of each stage")
    options = parser.parse_args()
    run(build_spark_session(), options.data, options.out)
