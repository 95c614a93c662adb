"""Registry for looking up built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tagtide.jobs import (
    expressions,
    ingest,
    inventory,
    learning,
    monitoring,
    querying,
    resampling,
    seasons,
    streams,
    transfer,
    upkeep,
)

JOB_MODULES = (
    ingest,
    upkeep,
    transfer,
    querying,
    expressions,
    resampling,
    inventory,
    monitoring,
    seasons,
    learning,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
