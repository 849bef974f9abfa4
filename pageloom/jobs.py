"""Job discovery based on function signatures."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from pageloom import plans, streaming


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    return discover_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        if not module_info.name.endswith(".inputs")
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that require only ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
