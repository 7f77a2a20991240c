"""Ingest the centres' spreadsheet exports: CSV files whose headers vary from file to file."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.clinical import REGISTRY_FIELDS
from cohortforge.functions.constants import typed_literal, quoted
from cohortforge.functions.csv_text import (
    first_record,
    split_fields,
    split_records,
    unquote,
)
from cohortforge.functions.text import snake_case, make_translator, trim_spaces
from cohortforge.sources.files import resolve_arrow_path
from cohortforge.sources.store import Store

_BUCKETS_PER_TASK = 4
# Spark packs at most 32 files into a split, however small. Coalescing this many splits avoids small output files.
_SPLITS_PER_TASK = 32


def land_export_files(exports: DataFrame, store: Store) -> str:
    """Write each export to ``<bucket>/<file_id>.csv`` and return the landing directory.

    Buckets keep directories small and allow parallel listing. Each file is renamed into place only once fully
    written, and its name depends only on its id, so task retries are idempotent.
    """
    n_buckets = exports.rdd.getNumPartitions() * _BUCKETS_PER_TASK

    def write_partition(
        landing_dir: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(landing_dir)
        for batch in batches:
            for file_id, text in zip(
                batch["file_id"].to_pylist(), batch["csv_text"].fill_null("")
            ):
                fs.create_dir(
                    bucket_dir := f"{root}/{zlib.crc32(b'%d' % file_id) % n_buckets}"
                )
                with fs.open_output_stream(
                    temp_path := f"{bucket_dir}/_{uuid.uuid4().hex}"
                ) as file:
                    file.write(text.as_buffer())
                fs.move(temp_path, f"{bucket_dir}/{file_id}.csv")
            yield batch.select(["file_id"])

    with store.new_version("landed_exports") as landing_dir:
        written = exports.select("file_id", "csv_text").mapInArrow(
            partial(write_partition, landing_dir), "file_id bigint"
        )
        written.write.save(format="noop", mode="append")
    return landing_dir


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the ``file_id`` and ``csv_text`` of every file that ``land_export_files`` wrote to ``landing_dir``."""
    return _read_files(
        spark, landing_dir, file_id=_extract_id_from_path(r"/(-?[0-9]+)\.csv$")
    )


def read_delivered(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``<centre_id>-<file_id>.csv`` files under ``input_dir`` into the ``export_files`` schema."""
    return _read_files(
        spark,
        input_dir,
        file_id=_extract_id_from_path(r"/[0-9]+-([0-9]+)\.csv$"),
        centre_id=_extract_id_from_path(r"/([0-9]+)-[0-9]+\.csv$"),
        exported_at=F.col("_metadata.file_modification_time"),
    )


def _read_files(
    spark: SparkSession, input_dir: str, **metadata_cols: Column
) -> DataFrame:
    files = spark.read.text(input_dir, wholetext=True, recursiveFileLookup=True)
    with_metadata = files.withColumns(metadata_cols).select(
        *metadata_cols, F.col("value").alias("csv_text")
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        files.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    return with_metadata.coalesce(n_partitions)


def _extract_id_from_path(pattern: str) -> Column:
    path = F.col("_metadata.file_path")
    missing_id_error = F.raise_error(
        F.concat(F.lit("No id can be read from the name of "), path)
    )
    return F.coalesce(
        F.regexp_extract(path, pattern, 1).try_cast("bigint"), missing_id_error
    )


def parse_exports(
    files: DataFrame,
    column_map: Mapping[str, str],
    fields: Sequence[str] = REGISTRY_FIELDS,
) -> DataFrame:
    """Parse exports into one row per data record, locating ``fields`` by each file's own header.

    A record whose cell count differs from the header's is ``quarantined``: its fields are null
    and ``broken_text`` holds the raw record. A file with no records produces one row with a null
    ``record_no`` so that it can still be tracked. Other columns of ``files`` pass through.
    No shuffle is required.
    """
    passthrough_cols = [name for name in files.columns if name != "csv_text"]
    with_records = files.select(
        *passthrough_cols, split_records(F.col("csv_text")).alias("records")
    )
    with_names = with_records.withColumn(
        "names", _map_field_names(_parse_headers(F.get("records", 0)), column_map)
    )
    positions = F.transform(
        typed_literal(fields, "array<string>"),
        lambda field: F.array_position("names", field),
    )
    with_positions = with_names.select(
        *passthrough_cols,
        "records",
        F.size("names").alias("n_headers"),
        positions.alias("positions"),
    )

    data_records = F.slice("records", 2, F.size("records"))
    records = with_positions.select(
        "*", F.posexplode_outer(data_records).alias("offset", "text")
    )
    records = records.withColumn("cells", split_fields(F.col("text")))
    records = records.withColumn(
        "quarantined", F.array_size("cells") != F.col("n_headers")
    )
    selected_cells = F.transform(
        "positions", lambda position: F.get("cells", position.cast("int") - 1)
    )
    field_values = F.transform(
        selected_cells, lambda cell: F.when(~cell.isin("", '""'), unquote(cell))
    )
    return records.withColumn(
        "texts", F.when(~F.col("quarantined"), field_values)
    ).selectExpr(
        *map(quoted, passthrough_cols),
        "offset + 1 AS record_no",
        *(
            f"texts[{position}] AS {quoted(field)}"
            for position, field in enumerate(fields)
        ),
        "IF(quarantined, text, NULL) AS broken_text",
        "quarantined",
    )


def store_parsed_records(
    files: DataFrame, column_map: Mapping[str, str], store: Store
) -> DataFrame:
    """Write and return all parsed export records, partitioned into raw and quarantined records."""
    records = parse_exports(files, column_map).filter("record_no IS NOT NULL")
    return store.keep("export_records", records, partition_by=["quarantined"])


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Drop quarantined records and cast ``patient_id`` to bigint, or null if the cast fails."""
    valid_records = records.filter("NOT quarantined").drop("broken_text", "quarantined")
    return valid_records.withColumn(
        "patient_id", trim_spaces(F.col("patient_id")).try_cast("bigint")
    )


def to_registry_entries(records: DataFrame) -> DataFrame:
    """Convert the output of ``filter_valid_records`` to the ``registry_raw`` schema for use in a study or merge.

    ``entry_id`` is derived from ``file_id``, which must be below 2**31, and ``record_no``, so reprocessing a file
    produces the same entries.
    """
    return records.selectExpr(
        f"file_id * {2**32} + record_no AS entry_id",
        "centre_id",
        "exported_at AS edited_at",
        "exported_at AS received_at",
        *REGISTRY_FIELDS,
    )


def header_log(files: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Report each file's renamed header count, unmapped headers and missing expected fields."""
    known_headers = typed_literal(list(column_map), "array<string>")
    expected_fields = typed_literal(sorted(set(column_map.values())), "array<string>")
    headers = F.col("headers")
    return files.select(
        "file_id", _parse_headers(first_record(F.col("csv_text"))).alias("headers")
    ).select(
        "file_id",
        F.size(headers).alias("n_columns"),
        F.size(F.array_intersect(headers, known_headers)).alias("renamed_count"),
        F.filter(
            headers, lambda header: ~F.array_contains(known_headers, header)
        ).alias("unmapped_headers"),
        F.array_except(
            expected_fields, F.transform(headers, make_translator(column_map))
        ).alias("missing_expected"),
        _map_field_names(headers, column_map).alias("final_names"),
    )


def _parse_headers(record: Column) -> Column:
    return F.coalesce(
        F.transform(split_fields(record), unquote), typed_literal([], "array<string>")
    )


def _map_field_names(headers: Column, column_map: Mapping[str, str]) -> Column:
    return F.transform(F.transform(headers, make_translator(column_map)), snake_case)
