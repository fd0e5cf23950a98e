"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "plans.ingestion",
    "plans.journeys",
    "plans.quality",
    "plans.typical_delays",
    "plans.corrections",
    "plans.weather",
    "plans.features",
    "plans.exports",
    "plans.samples",
    "plans.baselines",
    "plans.forecasting",
    "plans.families",
    "plans.scoring",
    "plans.networks",
    "plans.end_to_end",
    "plans.reports",
    "plans.sketches",
    "plans.connections",
    "streaming.ingestion",
    "streaming.journeys",
    "streaming.stations",
    "streaming.weather",
    "streaming.forecasts",
)


def discover_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for name, job in vars(module).items():
        is_public_function = (
            inspect.isfunction(job)
            and job.__module__ == module.__name__
            and not name.startswith("_")
        )
        if is_public_function and list(inspect.signature(job).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = job
    return jobs


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in discover_module_jobs(
            import_module(f"railcast.{module}")
        ).items()
    }


def get_sql_statements() -> dict[str, str]:
    """Return DuckDB SQL for each job with an exact SQL equivalent. Queries read views named after the input tables."""
    statements = {}
    for name, job in discover_jobs().items():
        sql_module_name = f"{job.__module__}_sql"
        if find_spec(sql_module_name) and hasattr(
            import_module(sql_module_name), name.upper()
        ):
            statements[name] = getattr(import_module(sql_module_name), name.upper())
    return statements
