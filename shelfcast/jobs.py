"""All jobs by name, for the command line."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfcast.plans import (
    build,
    estimates,
    evaluation,
    features,
    forecasting,
    ingest,
    merges,
    promotion,
    quality,
    retrain,
    sales,
)
from shelfcast.streaming import deliveries, lines, models

JOB_MODULES = (
    retrain,
    ingest,
    build,
    quality,
    sales,
    merges,
    features,
    evaluation,
    estimates,
    forecasting,
    promotion,
    deliveries,
    lines,
    models,
)


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """A module's public functions that need nothing but a session and a data folder."""

    def required(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and required(function) == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
