from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from cohortforge.session import WIDE_ROW_SETTINGS, build_spark_session
from cohortforge.sources.store import Store
from tests.invented import write_synthetic_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_spark_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def invented_dir(spark, tmp_path_factory):
    return write_synthetic_tables(spark, tmp_path_factory.mktemp("invented"))


@pytest.fixture(scope="module", params=["data_dir", "invented_dir"])
def each_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", params=["tiny_dir", "invented_dir"])
def each_tiny_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def set_conf(key, value):
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate large datasets."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def small_tasks(monkeypatch):
    """Train with one task per partition, regardless of row count, to simulate large datasets."""
    monkeypatch.setattr("cohortforge.models.blocks.ROWS_PER_TASK", 1)


@pytest.fixture
def settings_at_writes(spark, configure, monkeypatch):
    """Unset the session's wide-row settings and capture their values at each table write."""
    for key, value in WIDE_ROW_SETTINGS.items():
        configure(key, value)
        spark.conf.unset(key)
    captured_settings = []

    def spy_on(write_method):
        def wrapper(*args, **kwargs):
            captured_settings.append(
                {key: spark.conf.get(key, None) for key in WIDE_ROW_SETTINGS}
            )
            return write_method(*args, **kwargs)

        return wrapper

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, spy_on(getattr(DataFrameWriter, method))
        )
    return captured_settings
