"""Test that stored datasets are replaced atomically and partial writes are never read."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortforge.errors import MissingColumnsError, MissingDatasetError
from cohortforge.operators.frames import collect_bounded, literal_table
from cohortforge.plans.quality import exclusion_waterfall
from cohortforge.session import scratch_table, get_shared_folder
from cohortforge.sources.catalog import load_catalog
from cohortforge.sources.store import Store
from cohortforge.sources.tables import read_table


def test_rewrite_replaces_dataset_and_retains_previous_version(spark, store):
    first_path = store.write("clean", spark.range(3))
    store.write("clean", spark.range(5))
    assert (store.read("clean").count(), spark.read.parquet(first_path).count()) == (
        5,
        3,
    )


def test_version_without_success_marker_is_skipped(spark, store):
    store.write("clean", spark.range(3))
    Path(store.write("clean", spark.range(5)), "_SUCCESS").unlink()
    assert store.read("clean").count() == 3
    assert (
        store.keep("clean", spark.range(7)).count() == store.read("clean").count() == 7
    )


def test_bundle_is_not_published_when_table_write_fails(spark, store):
    failing_df = spark.range(3).filter("assert_true(id < 2, 'broken table') IS NULL")
    tables = {"fine": lambda: spark.range(3), "faulty": lambda: failing_df}
    with pytest.raises(Exception, match="broken table"):
        store.write_bundle("report_bundle", tables)
    with pytest.raises(MissingDatasetError, match="report_bundle"):
        store.read("report_bundle")


@pytest.mark.parametrize("dataset", ["baseline_table", "audit_report"])
def test_text_formats_round_trip_edge_case_values(spark, store, dataset):
    rows = [
        (None, None),
        ("", 1e-300),
        (" padded ", 0.1 + 0.2),
        ('a "b",\nc\\', -1.0),
        ("≥50", 1 / 3),
    ]
    assert set(
        store.keep(
            dataset, literal_table(spark, rows, "level string, amount double")
        ).collect()
    ) == set(rows)


def test_catalog_file_overrides_dataset_location_and_format(spark, tmp_path):
    (tmp_path / "catalog.toml").write_text(
        f'[clean]\nlocation = "{tmp_path}/elsewhere"\nformat = "orc"\n'
    )
    store = Store(spark, str(tmp_path / "out"), load_catalog(tmp_path / "catalog.toml"))
    store.write("clean", spark.range(3))
    assert spark.read.orc(f"{tmp_path}/elsewhere/v00000001").count() == 3


def test_load_catalog_rejects_unknown_dataset_name(tmp_path):
    (tmp_path / "catalog.toml").write_text('[claen]\nformat = "orc"\n')
    with pytest.raises(ValueError, match="claen"):
        load_catalog(tmp_path / "catalog.toml")


def test_store_root_defaults_to_checkpoint_dir(spark):
    assert Store(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_read_table_raises_on_missing_required_column(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "case_records").drop("onset_date").write.parquet(
        f"{tmp_path}/case_records.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match="case_records lacks required columns: onset_date"
    ):
        read_table(spark, str(tmp_path), "case_records")


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_bounded(spark.range(6), 5, "The map")


def test_job_leaves_session_config_unchanged(spark, tiny_dir, configure):
    configure("spark.sql.codegen.maxFields", "77")
    spark.conf.unset("spark.sql.codegen.maxFields")
    original_conf = spark.conf.getAll
    exclusion_waterfall(spark, tiny_dir).collect()
    assert spark.conf.getAll == original_conf


def test_scratch_table_is_deleted_on_exit(spark):
    with scratch_table(spark.range(3)) as scratch_df:
        scratch_dir = Path(scratch_df.inputFiles()[0].removeprefix("file://")).parent
        assert scratch_df.count() == 3 and scratch_dir.exists()
    assert not scratch_dir.exists()


def test_stores_with_same_root_write_distinct_versions(spark, store):
    other_store = Store(spark, store.root)
    for index, writer in enumerate([store, other_store, store, store, other_store]):
        writer.write_note("stage_records/any", {"number": index, "text": "≥"})
    assert store.read_note("stage_records/any") == {"number": 4, "text": "≥"}
    assert len(store.versions("stage_records/any")) == 5
