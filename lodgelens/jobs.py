"""Registry of jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lodgelens.plans import (
    areas,
    availability,
    cleaning,
    deliveries,
    demand,
    features,
    full_run,
    hosts,
    hypotheses,
    ingest,
    locations,
    overview,
    price_models,
    price_regression,
    prices,
    quality,
    star_schema,
)
from lodgelens.streaming import monitors

Job = Callable[..., DataFrame]

JOB_MODULES = (
    full_run,
    ingest,
    deliveries,
    quality,
    cleaning,
    star_schema,
    overview,
    prices,
    hosts,
    areas,
    locations,
    availability,
    demand,
    hypotheses,
    price_regression,
    features,
    price_models,
    monitors,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the functions defined in ``module`` that take ``(spark, data_dir, settings, ...)``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "data_dir", "settings"]
    }


JOBS: dict[str, Job] = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
