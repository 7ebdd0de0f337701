"""Job discovery and introspection, used to list jobs and run them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from hourledger import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> list[Job]:
    """Return public functions that take `spark` and `data_dir` first, sorted by module and name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    ]


def job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def writes_to_store(job: Job) -> bool:
    """Return whether the job writes tables, as indicated by a `store_dir` parameter."""
    return "store_dir" in inspect.signature(job).parameters


def scalar_options(job: Job) -> dict[str, str | int | float]:
    """Return the job's string and numeric parameter defaults, keyed by parameter name."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if isinstance(parameter.default, str | int | float)
    }
