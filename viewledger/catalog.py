"""Registry of all jobs, reports, streams and models that can run on a table directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewledger.jobs import queries as jobs
from viewledger.models import queries as models
from viewledger.plans import queries as reports
from viewledger.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (reports, models, jobs, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
