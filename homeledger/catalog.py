"""Job registry: every public function whose first parameters are ``spark`` and ``source``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "agencies",
    "grouping",
    "history",
    "homes",
    "learning",
    "maintenance",
    "matching",
    "plans",
    "pricing",
    "quality",
    "steps",
    "streaming",
)


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    registry = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "source",
            ]
            if (
                has_job_signature
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                registry[name] = function
    return registry


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"homeledger.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def summary(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(jobs()[name]).splitlines()[0]
