"""Jobs that ingest, clean and report on the centres' export files and raw entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.clinical import BINARY_COLUMNS, CONTINUOUS_COLUMNS, REGISTRY_FIELDS
from cohortforge.functions.text import tici_grade, tici_rank
from cohortforge.operators import cleaning
from cohortforge.operators.frames import repartition_if_small
from cohortforge.operators.profile import distinct_profile
from cohortforge.plans import inputs
from cohortforge.plans.jobs import job
from cohortforge.sources import exports
from cohortforge.sources.store import Store
from cohortforge.sources.tables import read_map, read_table


@job
def ingest_export_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Ingest the centres' CSV exports into one raw table, mapping their headers to a common schema.

    The exports are written to a landing directory and parsed from there. The stored table has two partitions:
    the raw records, and quarantined records whose field count does not match their header.
    """
    store = store or Store(spark)
    landing_dir = exports.land_export_files(
        repartition_if_small(read_table(spark, data_dir, "export_files")), store
    )
    parsed_df = exports.store_parsed_records(
        exports.read_landed(spark, landing_dir),
        read_map(spark, data_dir, "column_map"),
        store,
    )
    return parsed_df.filter("NOT quarantined").selectExpr(
        "file_id", "record_no", *REGISTRY_FIELDS
    )


@job
def clean_export_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Parse the centres' CSV exports directly into typed records: rename headers, map values and cast types.

    Skips the landing step. Records whose field count does not match their header are written to quarantine.
    """
    files_df = repartition_if_small(read_table(spark, data_dir, "export_files")).drop(
        "exported_at"
    )
    parsed_df = exports.store_parsed_records(
        files_df, read_map(spark, data_dir, "column_map"), store or Store(spark)
    )
    return cleaning.clean(
        exports.filter_valid_records(parsed_df), inputs.read_vocabulary(spark, data_dir)
    )


@job
def header_rename_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mapped headers, unmapped headers and missing fields for each export."""
    return exports.header_log(
        read_table(spark, data_dir, "export_files"),
        read_map(spark, data_dir, "column_map"),
    )


@job
def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw entries: nulls, approximate distinct counts and low-cardinality columns."""
    return distinct_profile(inputs.read_raw_entries(spark, data_dir), REGISTRY_FIELDS)


@job
def clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, map and cast the values of every raw entry. No rows are dropped."""
    return inputs.read_cleaned_entries(spark, data_dir)


@job
def cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values after cleaning and numeric parse failures for each field."""
    return cleaning.cleaning_summary(
        inputs.read_raw_entries(spark, data_dir),
        inputs.read_vocabulary(spark, data_dir),
    )


def log_of_stored(cleaned: DataFrame, data_dir: str) -> DataFrame:
    """Build the cleaning log for a registry whose cleaned table is already stored."""
    spark = cleaned.sparkSession
    raw_df = inputs.read_raw_entries(spark, data_dir, CONTINUOUS_COLUMNS)
    vocabulary = inputs.read_vocabulary(spark, data_dir)
    return cleaning.stored_cleaning_summary(raw_df, vocabulary, cleaned)


@job
def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw categorical value with its cleaned value, to help maintain the value mappings."""
    raw_df = read_table(spark, data_dir, "registry_raw")
    return cleaning.count_spellings(
        raw_df, inputs.read_vocabulary(spark, data_dir), cleaning.FREE_TEXT_COLUMNS
    )


@job
def tici_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw TICI value with its reperfusion grade and rank. Values with no grade become null in cleaning."""
    raw_df = read_table(spark, data_dir, "registry_raw")
    spellings_df = cleaning.count_spellings(
        raw_df, inputs.read_vocabulary(spark, data_dir), ["tici"]
    )
    graded_df = spellings_df.withColumn("grade", tici_grade(F.col("cleaned_text")))
    return graded_df.select(
        "raw_text", "grade", tici_rank(F.col("grade")).alias("grade_rank"), "n_rows"
    )


@job
def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable values in numeric and yes/no columns so that centres can correct them."""
    raw_df = inputs.read_raw_entries(
        spark, data_dir, (*CONTINUOUS_COLUMNS, *BINARY_COLUMNS)
    )
    return cleaning.find_unparseable_values(
        raw_df, inputs.read_vocabulary(spark, data_dir)
    )
