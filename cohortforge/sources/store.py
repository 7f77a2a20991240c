"""Versioned reads and writes of catalog datasets.

Every write goes to a new numbered directory, which is committed once it contains Spark's ``_SUCCESS``
marker. Readers use the latest committed version, so a rerun replaces a dataset atomically, an interrupted job
leaves the previous version current, and nothing is ever deleted. A dataset must have only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortforge.errors import MissingDatasetError
from cohortforge.session import run_concurrently, resolve_hadoop_path, get_shared_folder
from cohortforge.sources.catalog import DEFAULT_CATALOG, CatalogEntry

_SUCCESS_MARKER = "_SUCCESS"
_METADATA_FILE = "note.json"
_VERSION_PATTERN = re.compile(r"v[0-9]{8}")
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_WRITE_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}
# Unless nullValue is overridden, the CSV reader parses a quoted empty string as null.
_READ_OPTIONS = {"csv": {**_WRITE_OPTIONS["csv"], "nullValue": "\0"}}


class Store:
    """Versioned storage for a study's outputs. ``root`` defaults to a new directory in shared storage."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        catalog: Mapping[str, CatalogEntry] = DEFAULT_CATALOG,
    ):
        self.spark = spark
        self.root = root or f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
        self.catalog = catalog
        self._last_number: dict[str, int] = {}

    def location(self, name: str) -> str:
        """Return a dataset's directory. ``dataset/part`` refers to an independently versioned part."""
        dataset, separator, part = name.partition("/")
        path = self.catalog[dataset].location + separator + part
        return path if path.startswith("/") or ":/" in path else f"{self.root}/{path}"

    def versions(self, name: str) -> list[str]:
        """List the directories of all committed versions, oldest first."""
        return [
            path
            for path in self._started(name)
            if self._exists(f"{path}/{_SUCCESS_MARKER}")
        ]

    def latest(self, name: str) -> str | None:
        """Return the directory of the latest committed version, or None if there is none."""
        return next(
            (
                path
                for path in reversed(self._started(name))
                if self._exists(f"{path}/{_SUCCESS_MARKER}")
            ),
            None,
        )

    def required(self, name: str) -> str:
        """Return the directory of the latest committed version, or raise ``MissingDatasetError``."""
        if (version_dir := self.latest(name)) is None:
            raise MissingDatasetError(
                f"Dataset '{name}' has no finished version in {self.location(name)}; run the job that writes it first."
            )
        return version_dir

    def next_version(self, name: str) -> str:
        """Return a version directory unused by any write, committed or not. Only the first call lists versions."""
        if name not in self._last_number:
            self._last_number[name] = max(
                (
                    int(get_version_name(version_dir)[1:])
                    for version_dir in self._started(name)
                ),
                default=0,
            )
        while self._exists(
            version_dir := f"{self.location(name)}/v{self._last_number[name] + 1:08d}"
        ):
            self._last_number[name] += 1
        return version_dir

    def size(self, version_dir: str) -> int:
        """Return the total size of a version's files in bytes."""
        fs, path = resolve_hadoop_path(self.spark, version_dir)
        return fs.getContentSummary(path).getLength()

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write a new version and return its directory."""
        return self._save(name, df, self.next_version(name), partition_by)

    def keep(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version and read it back so that downstream steps do not recompute it."""
        return self.load(name, [self.write(name, df, partition_by)], df.schema)

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the ``with`` block succeeds."""
        yield (version_dir := self.next_version(name))
        self._create(f"{version_dir}/{_SUCCESS_MARKER}")

    def write_bundle(
        self, name: str, table_builders: Mapping[str, Callable[[], DataFrame]]
    ) -> str:
        """Build several tables concurrently and commit them atomically as one version."""

        def write_table(table: str, version_dir: str) -> None:
            self._save(name, table_builders[table](), f"{version_dir}/{table}")

        with self.new_version(name) as version_dir:
            run_concurrently(
                self.spark,
                *(partial(write_table, table, version_dir) for table in table_builders),
            )
        return version_dir

    def write_note(self, name: str, metadata: Mapping[str, Any]) -> None:
        """Write a small JSON metadata file as a new version, without running a Spark job."""
        with self.new_version(name) as version_dir:
            self._create(
                f"{version_dir}/{_METADATA_FILE}", json.dumps(metadata).encode()
            )

    def read_note(self, name: str) -> dict[str, Any] | None:
        """Read the latest committed JSON metadata, or return None if there is none."""
        if (version_dir := self.latest(name)) is None:
            return None
        fs, path = resolve_hadoop_path(self.spark, f"{version_dir}/{_METADATA_FILE}")
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest committed version."""
        return self.load(name, [self.required(name)], schema)

    def read_bundle(self, name: str) -> dict[str, DataFrame]:
        """Read the tables of the latest committed bundle, keyed by table name."""
        version_dir = self.required(name)
        tables = [
            child
            for child in self.children(version_dir)
            if not child.startswith(("_", "."))
        ]
        return {table: self.load(name, [f"{version_dir}/{table}"]) for table in tables}

    def load(
        self, name: str, paths: Sequence[str], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given directories using the dataset's file format."""
        file_format = self.format(name)
        return self.spark.read.load(
            list(paths), file_format, schema, **_READ_OPTIONS.get(file_format, {})
        )

    def format(self, name: str) -> str:
        """Return a dataset's file format."""
        return self.catalog[name.partition("/")[0]].format

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, path = resolve_hadoop_path(self.spark, directory)
        return (
            sorted(child.getPath().getName() for child in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def _save(
        self,
        name: str,
        df: DataFrame,
        output_dir: str,
        partition_by: Sequence[str] = (),
    ) -> str:
        file_format = self.format(name)
        options = {**_SUCCESS_MARKER_OPTIONS, **_WRITE_OPTIONS.get(file_format, {})}
        df.write.save(
            output_dir, file_format, partitionBy=list(partition_by) or None, **options
        )
        return output_dir

    def _create(self, location: str, content: bytes = b"") -> None:
        fs, path = resolve_hadoop_path(self.spark, location)
        with closing(fs.create(path, False)) as stream:
            stream.write(content)

    def _started(self, name: str) -> list[str]:
        dataset_dir = self.location(name)
        return [
            f"{dataset_dir}/{child}"
            for child in self.children(dataset_dir)
            if _VERSION_PATTERN.fullmatch(child)
        ]

    def _exists(self, location: str) -> bool:
        fs, path = resolve_hadoop_path(self.spark, location)
        return fs.exists(path)


def get_version_name(version_dir: str | None) -> str | None:
    """Return a version directory's base name, which stays the same when the store is moved."""
    return version_dir and version_dir.rpartition("/")[2]
