"""Job registry, with reference SQL queries that define the expected output of most jobs."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from meterflow.plans import (
    accuracy,
    alerts,
    detection,
    forecasting,
    hybrid,
    ingest,
    maintenance,
    preparation,
    quality,
    review,
    splitting,
    tuning,
    validation,
)
from meterflow.streaming import scoring, series, upserts

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingest,
    quality,
    preparation,
    splitting,
    accuracy,
    detection,
    alerts,
    validation,
    maintenance,
    series,
    upserts,
    scoring,
    forecasting,
    review,
    hybrid,
    tuning,
)
_SQL_PACKAGES = ("meterflow.plans", "meterflow.streaming")


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def statements() -> dict[str, str]:
    """Return a DuckDB query over the input tables for each job with an exact SQL equivalent.

    Queries are loaded from the ``sql`` directories next to the jobs and assume default settings.
    A query can include another as a subquery with an ``{its_name}`` placeholder.
    """
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for file in (files(package) / "sql").iterdir()
    }

    def render_sql(name: str) -> str:
        return re.sub(
            r"\{([a-z_]+)\}",
            lambda match: f"(\n{render_sql(match[1])})",
            templates[name],
        )

    return {name: render_sql(name) for name in discover_jobs() if name in templates}
