"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from seealso import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find public functions in the job packages that take ``spark`` and ``data_dir`` first."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if inspect.isfunction(member) and not name.startswith("_"):
                    if list(inspect.signature(member).parameters)[:2] == [
                        "spark",
                        "data_dir",
                    ]:
                        jobs[name] = member
    return jobs
