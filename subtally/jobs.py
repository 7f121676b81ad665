"""Discover jobs and their SQL definitions by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from subtally import plans, streaming

JOB_PACKAGES = (plans, streaming)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``(spark, source, ...) -> DataFrame`` functions in the job packages, by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in JOB_PACKAGES
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def get_sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB query for each job whose result can be expressed in SQL.

    The queries read the input tables by name and assume a run date of 2025-06-20.
    """
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in JOB_PACKAGES
        for file in sorted(
            (files(package) / "sql").iterdir(), key=lambda file: file.name
        )
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "source"]
    return has_job_params and signature.return_annotation is DataFrame
