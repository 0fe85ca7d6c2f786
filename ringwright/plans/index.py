"""Job discovery for the command-line interface."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from ringwright import plans


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data"] and signature.return_annotation is DataFrame


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in ``plans`` that require only ``spark`` and ``data`` and return a DataFrame."""
    modules = (
        import_module(info.name)
        for info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }
