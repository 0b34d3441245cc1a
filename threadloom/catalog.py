"""Registry of the queries and streaming jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from threadloom.plans.activity import queries as activity
from threadloom.plans.dashboard import queries as dashboard
from threadloom.plans.ingest import queries as ingest
from threadloom.plans.learning import queries as learning
from threadloom.plans.models import queries as models
from threadloom.streaming import jobs
from threadloom.streaming import queries as streams


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


# Functions of (spark, data_dir) that return a DataFrame.
QUERIES = _get_public_functions(ingest, models, dashboard, activity, learning, streams)

# Functions of (warehouse, data) that return a StreamJob.
STREAM_JOBS = _get_public_functions(jobs)
