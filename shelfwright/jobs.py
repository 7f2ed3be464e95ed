"""Job registry. A job is a public function in `plans` or `streaming` whose first parameters are (spark, input_dir)."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfwright.plans import (
    archive,
    assortment,
    bronze,
    catalog,
    estimates,
    identity,
    listings,
    models,
    monitoring,
    pages,
    side_files,
    silver,
)
from shelfwright.streaming import captures, ingest

_BUILD_MODULES = (
    catalog,
    listings,
    pages,
    bronze,
    archive,
    silver,
    side_files,
    ingest,
    captures,
)
_REPORT_MODULES = (monitoring, identity, assortment, estimates, models)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


JOBS = discover_jobs(*_BUILD_MODULES, *_REPORT_MODULES)
