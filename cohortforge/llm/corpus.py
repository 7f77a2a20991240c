"""Helpers for reading corpus tables and filtering documents by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.operators.bloom import BloomFilter
from cohortforge.operators.frames import MAX_BROADCAST_BYTES, is_small, require_columns
from cohortforge.session import materialize

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet`` (a file or directory) and check the required ones exist."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(table, REQUIRED_COLUMNS[name], f"Table {name}")
    return table


def text_hash() -> Column:
    """Hash the text. Together with ``doc_id``, this identifies a document even when ids are null or duplicated."""
    return F.xxhash64("text").alias("text_hash")


def exclude_documents(
    documents: DataFrame,
    doc_keys: DataFrame,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the documents whose (``doc_id``, ``text_hash``) is not in ``doc_keys``, preserving all columns."""
    return _join_document_keys(documents, doc_keys, "left_anti", broadcast_bytes)


def keep_documents(
    documents: DataFrame,
    doc_keys: DataFrame,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the documents whose (``doc_id``, ``text_hash``) is in ``doc_keys``, preserving all columns."""
    return _join_document_keys(documents, doc_keys, "left_semi", broadcast_bytes)


def _join_document_keys(
    documents: DataFrame, doc_keys: DataFrame, how: str, broadcast_bytes: int
) -> DataFrame:
    """Semi- or anti-join documents against ``doc_keys``, choosing the join strategy by size.

    Keys too large to broadcast are still far smaller than the texts, so a shuffle hash join avoids sorting the texts.
    If the broadcast limit allows at least one byte per key, a Bloom filter lets most non-matching documents skip
    that shuffle.
    """
    keys = materialize(
        doc_keys.selectExpr("doc_id AS listed_id", "text_hash AS listed_hash")
    )
    doc_id = documents["doc_id"]
    doc_hash = F.xxhash64(documents["text"])
    join_condition = doc_id.eqNullSafe(keys["listed_id"]) & (
        doc_hash == keys["listed_hash"]
    )
    if keys.count() > broadcast_bytes:
        return documents.join(keys.hint("shuffle_hash"), join_condition, how)
    if is_small(keys, broadcast_bytes):
        return documents.join(F.broadcast(keys), join_condition, how)

    bloom_filter = BloomFilter(
        keys, F.xxhash64(keys["listed_id"].cast("string"), "listed_hash")
    )
    key_hash = F.xxhash64(doc_id.cast("string"), doc_hash)
    joined = bloom_filter.admitted(documents, key_hash).join(
        keys.hint("shuffle_hash"), join_condition, how
    )
    return (
        joined.union(bloom_filter.rejected(documents, key_hash))
        if how == "left_anti"
        else joined
    )
