"""Job discovery. A job is a public function whose first two parameters are ``spark, data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import models, plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    _is_job(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = member
    return jobs


def get_job_description(job: Callable[..., DataFrame]) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "data_dir"]
