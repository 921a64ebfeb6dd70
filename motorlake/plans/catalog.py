"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from motorlake.plans import (
    anomalies,
    audits,
    cleaning,
    dimensions,
    insights,
    landing,
    marts,
    retrieval,
    streams,
)

QUERY_MODULES = (
    landing,
    cleaning,
    audits,
    dimensions,
    insights,
    anomalies,
    marts,
    retrieval,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
