"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortforge.clinical import CLINICAL_COLUMNS, CLINICAL_TYPES, ONSET_COLUMNS
from cohortforge.operators.frames import collect_bounded, require_columns
from cohortforge.session import resolve_hadoop_path

SCHEMAS = {
    "registry_raw": (
        "entry_id bigint, centre_id bigint, edited_at timestamp, received_at timestamp, patient_id bigint, "
        + ", ".join(f"{name} string" for name in (*ONSET_COLUMNS, *CLINICAL_COLUMNS))
    ),
    "export_files": "file_id bigint, centre_id bigint, exported_at timestamp, csv_text string",
    "column_map": "raw_header string, field_name string",
    "value_map": "raw_value string, mapped_value string",
    "yes_no_tokens": "token string, means_yes boolean",
    "case_records": (
        "record_id bigint, centre_id bigint, patient_id bigint, onset_date date, onset_time string, "
        + ", ".join(f"{name} {sql_type}" for name, sql_type in CLINICAL_TYPES.items())
    ),
    "risk_models": (
        "model_id bigint, model_name string, trained_at timestamp, features array<string>, "
        "base_score double, cal_a double, cal_b double, spec_json string"
    ),
    "model_trees": (
        "tree_id bigint, model_id bigint, nodes array<struct<feature: string, threshold: double, "
        "left_levels: array<string>, missing_left: boolean, left_pos: int, right_pos: int, "
        "leaf_value: double, cover: bigint>>"
    ),
    "predictions": (
        "prediction_id bigint, model_id bigint, record_id bigint, dataset string, scored_at timestamp, "
        "y_true int, y_pred_proba double"
    ),
    "fold_scores": "record_id bigint, phase string, round_no int, fold_no int, y_true int, y_pred_proba double",
    "explanations": (
        "explanation_id bigint, model_id bigint, record_id bigint, dataset string, "
        "feature_values array<double>, contributions array<double>"
    ),
    "form_requests": (
        "request_id bigint, centre_id bigint, requested_at timestamp, "
        "answers array<struct<field_name: string, entered: string>>"
    ),
}

# The header and value maps are maintained manually and embedded in the query plan as literals.
MAX_MAP_ENTRIES = 20_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_files(spark, f"{data_dir}/{name}.parquet", name)


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the declared schema of table ``name``.

    Spark would fill a missing column with nulls, so the stored columns are validated first.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(spark.read.parquet(path), schema.names, f"Table {name}")
    return spark.read.schema(schema).parquet(path)


def get_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return a table's size and modification time without reading its data, or None if it does not exist."""
    fs, path = resolve_hadoop_path(spark, f"{data_dir}/{name}.parquet")
    if not fs.exists(path):
        return None
    return f"{fs.getContentSummary(path).getLength()} bytes at {fs.getFileStatus(path).getModificationTime()}"


def read_map(spark: SparkSession, data_dir: str, name: str) -> dict:
    """Read ``column_map``, ``value_map`` or ``yes_no_tokens`` as a dictionary."""
    return dict(
        collect_bounded(
            read_table(spark, data_dir, name), MAX_MAP_ENTRIES, f"Table {name}"
        )
    )


def read_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files for table ``name`` as they arrive in ``input_dir``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )
