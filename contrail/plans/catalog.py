"""Look up a job by name across the job modules."""

from __future__ import annotations

from collections.abc import Callable

from contrail.plans import fleet_reports, flight_reports, ingest_jobs, model_jobs, star_reports

JOB_MODULES = [star_reports, flight_reports, fleet_reports, model_jobs, ingest_jobs]


def job(name: str) -> Callable:
    """The (spark, base_dir) job called NAME."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
