"""Registry of all queries by name, used by the CLI and tests."""

from __future__ import annotations

import inspect

from tracecost.queries import (
    checks,
    estimating,
    retries,
    spending,
    stages,
    streams,
    timing,
    warehouse,
)
from tracecost.queries.support import Query

MODULES = (warehouse, stages, streams, spending, timing, retries, checks, estimating)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
