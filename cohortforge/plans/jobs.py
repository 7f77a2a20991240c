"""Registry of jobs that can be run by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortforge import plans

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(build: Job) -> Job:
    """Register the decorated function as a job under its function name."""
    _JOBS[build.__name__] = build
    return build


def all_jobs() -> dict[str, Job]:
    """Import every module in this package and return the registered jobs, keyed by name."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
