"""Registry of built-in queries, keyed by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans.analytics import queries as analytics
from tillhouse.plans.changes import queries as changes
from tillhouse.plans.generation import queries as generation
from tillhouse.plans.learning import queries as learning
from tillhouse.plans.loading import queries as loading
from tillhouse.plans.marts import queries as marts
from tillhouse.plans.relations import queries as relations
from tillhouse.plans.transfer import queries as transfer
from tillhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        loading,
        streaming,
        changes,
        marts,
        transfer,
        generation,
        relations,
        analytics,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
