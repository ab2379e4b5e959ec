"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

SUBJECTS = (
    "report",
    "resource_manager",
    "containers",
    "diagnosis",
    "archive",
    "traces",
    "trends",
    "hosts",
    "learning",
)


def named_queries(*subjects: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in each subject's ``queries`` module, keyed by name. Defaults to all subjects."""
    modules = [
        import_module(f"logtriage.plans.{subject}.queries")
        for subject in subjects or SUBJECTS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
