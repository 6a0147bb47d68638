"""Registry of jobs by name, discovered from the public functions of the job modules."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from revtally.plans import (
    changes,
    customers,
    estimates,
    loading,
    marts,
    modelling,
    publishing,
    quality,
    reports,
    revenue,
    staging,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    publishing,
    loading,
    staging,
    marts,
    reports,
    quality,
    changes,
    revenue,
    customers,
    estimates,
    modelling,
    streams,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs by name, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }


def summary(job_or_module: Job | ModuleType) -> str:
    """Return the first line of a job's or module's docstring."""
    return inspect.getdoc(job_or_module).splitlines()[0]
