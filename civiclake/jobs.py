"""Job discovery. A job is a public function that takes `(spark, data_dir)` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("warehouse", "loads", "quality", "plans", "streaming", "models")


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, ordered by the module that defines them."""
    jobs = {}
    for package in map(
        importlib.import_module, (f"civiclake.{name}" for name in _JOB_PACKAGES)
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB query over the source tables for each job that can be expressed in SQL."""
    sql_dirs = (
        resources.files(f"civiclake.{package}") / "sql" for package in _JOB_PACKAGES
    )
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for sql_file in sql_dir.iterdir()
    }
