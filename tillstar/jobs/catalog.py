"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstar.jobs import (
    analysis,
    audits,
    customers,
    ingest,
    keys,
    loads,
    profiling,
    repairs,
    repeats,
    reports,
    star,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loads,
    ingest,
    star,
    streams,
    audits,
    repairs,
    repeats,
    profiling,
    keys,
    reports,
    customers,
    analysis,
)

# Every public function defined in a job module is registered as a job.
JOBS: dict[str, Job] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and not name.startswith("_")
}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for the job's default settings, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
