"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from quayside.plans import workflow
from quayside.plans.evaluation import jobs as evaluation
from quayside.plans.extracts import jobs as extracts
from quayside.plans.features import jobs as features
from quayside.plans.loading import jobs as loading
from quayside.plans.models import jobs as models
from quayside.plans.profiling import jobs as profiling
from quayside.plans.survival import jobs as survival
from quayside.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_MODULES = (
    workflow,
    loading,
    profiling,
    extracts,
    survival,
    features,
    models,
    evaluation,
    streaming,
)


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, keyed by name.

    A job is a function whose first two parameters are ``spark`` and ``data_dir``.
    """
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
