"""Job discovery.

A job is a public function that takes ``(spark, data_dir)``, has defaults for all other parameters
and returns a DataFrame. Any job defined in ``JOB_PACKAGES`` is automatically exposed as a
CLI command.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "audits",
    "incremental",
    "streaming",
    "origination",
    "portfolio",
    "estimates",
    "models",
)

Job = Callable[..., DataFrame]


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and signature.return_annotation in (
        DataFrame,
        "DataFrame",
    )


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for name, member in vars(module).items()
        if _is_job(member, module.__name__)
    }


def find_jobs() -> dict[str, Job]:
    """Return all jobs in ``JOB_PACKAGES``, keyed by name and ordered by package."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs
