"""Registry of built-in jobs by name: the public functions of each package's `queries` module."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from playmart.behaviour import queries as behaviour
from playmart.maintenance import queries as maintenance
from playmart.matching import queries as matching
from playmart.models import queries as models
from playmart.plans import queries as plans
from playmart.quality import queries as quality
from playmart.reports import queries as reports
from playmart.star import queries as star
from playmart.streaming import queries as streaming

_MODULES = (
    plans,
    star,
    reports,
    quality,
    maintenance,
    matching,
    behaviour,
    streaming,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
