"""Job registry that maps names to the public functions of the job modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from comeback.plans import loaded, workflow
from comeback.plans.datasets import feature_sets, labelling
from comeback.plans.exploration import estimates, reports
from comeback.plans.ingestion import loads
from comeback.plans.modelling import (
    evaluation,
    experiments,
    named,
    scoring,
    training,
    tuning,
)
from comeback.plans.scores import campaigns, quality
from comeback.streaming import live_scores, totals

_MODULES = (
    loads,
    reports,
    estimates,
    labelling,
    feature_sets,
    training,
    evaluation,
    scoring,
    named,
    workflow,
    loaded,
    experiments,
    tuning,
    quality,
    campaigns,
    totals,
    live_scores,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
