"""Job discovery and the registry of jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from seatwise.plans import (
    actions,
    csv_exchange,
    dashboard,
    diagnostics,
    forecasts,
    history,
    incremental,
    lifecycle,
    modelling,
    monitoring,
    portfolio,
    refresh,
    scoring,
    updates,
)
from seatwise.streaming import (
    csv_ingest,
    friction,
    health_scores,
    running_totals,
    usage_alerts,
)

Job = Callable[..., DataFrame]
Topics = Mapping[str, Sequence[ModuleType]]

JOB_MODULES_BY_TOPIC = {
    "Scheduled runs": [refresh, incremental, dashboard],
    "Scoring": [scoring],
    "Portfolio health": [portfolio],
    "Churn model": [modelling],
    "Model diagnostics": [diagnostics],
    "Forecasts": [forecasts],
    "Expansion and action": [actions],
    "History": [history],
    "Lifecycle and revenue": [lifecycle],
    "Updates": [updates],
    "CSV exchange": [csv_exchange],
    "Input monitoring": [monitoring],
    "Streaming": [csv_ingest, health_scores, usage_alerts, running_totals, friction],
}


def discover_jobs(module: ModuleType) -> Iterator[Job]:
    """Yield the public functions defined in ``module`` whose first parameters are ``(spark, input_dir)``."""
    for name, member in vars(module).items():
        is_public_function = (
            inspect.isfunction(member)
            and member.__module__ == module.__name__
            and not name.startswith("_")
        )
        if is_public_function and list(inspect.signature(member).parameters)[:2] == [
            "spark",
            "input_dir",
        ]:
            yield member


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def build_job_registry(topics: Topics) -> dict[str, Job]:
    return {
        job.__name__: job
        for modules in topics.values()
        for module in modules
        for job in discover_jobs(module)
    }


JOBS = build_job_registry(JOB_MODULES_BY_TOPIC)

# Jobs that resume from the state a previous run saved in their output folder.
STATEFUL_JOBS = {
    incremental.incremental_health_refresh,
    updates.merge_monthly_facts,
    updates.upsert_companies,
    updates.account_version_history,
    *(
        job
        for module in JOB_MODULES_BY_TOPIC["Streaming"]
        for job in discover_jobs(module)
    ),
}
