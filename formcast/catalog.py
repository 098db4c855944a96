"""Registry of jobs by name. Every public function defined in a job module is a job."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from formcast.plans import refresh, season
from formcast.plans.evaluation import jobs as evaluation
from formcast.plans.features import jobs as features
from formcast.plans.forecasts import jobs as forecasts
from formcast.plans.ingestion import jobs as ingestion
from formcast.plans.leagues import jobs as leagues
from formcast.plans.maintenance import jobs as maintenance
from formcast.plans.markets import jobs as markets
from formcast.plans.profiling import jobs as profiling
from formcast.plans.quality import jobs as quality
from formcast.plans.steps import jobs as steps
from formcast.plans.training import jobs as training
from formcast.streaming import jobs as streaming

JOB_MODULES = (
    season,
    refresh,
    ingestion,
    quality,
    features,
    maintenance,
    markets,
    profiling,
    training,
    evaluation,
    forecasts,
    leagues,
    streaming,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
