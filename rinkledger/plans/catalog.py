"""Registry for looking up jobs and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from types import ModuleType

from pyspark.sql import DataFrame

from rinkledger.plans import (
    archive,
    games,
    league,
    learning,
    legacy,
    quality,
    ratings,
    sales,
    sales_files,
    shooting,
    streams,
    words,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


# JOBS read Parquet tables; FILE_JOBS read CSV files.
JOBS = discover_jobs(
    games,
    league,
    shooting,
    quality,
    archive,
    sales,
    streams,
    ratings,
    learning,
    words,
    legacy,
)
FILE_JOBS = discover_jobs(sales_files)


def get_reference_sql(job_name: str) -> str | None:
    """Return the DuckDB reference query for a job with its default parameters, or None if it has no SQL equivalent."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )
