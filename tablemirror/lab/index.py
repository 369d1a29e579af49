"""Discover the laboratory batch jobs and index them by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tablemirror import lab

Job = Callable[..., DataFrame]


def discover_batch_jobs() -> dict[str, Job]:
    """Return the package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    jobs = {}
    for module in pkgutil.iter_modules(lab.__path__, f"{lab.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            required_params = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            signature_key = (*required_params, signature.return_annotation)
            if signature_key == (
                "spark",
                "data_dir",
                "DataFrame",
            ) and not name.startswith("_"):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def accepts_mirror(job: Job) -> bool:
    """Return whether the job accepts a ``mirror`` parameter."""
    return "mirror" in inspect.signature(job).parameters
