"""Executor-side access to shared storage, for file names and formats that Spark's writers cannot produce."""

from __future__ import annotations

import re

from pyarrow import fs


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark location on a mounted disk, HDFS, S3 or GCS."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
