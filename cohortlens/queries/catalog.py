"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortlens.queries import (
    analyses,
    charts,
    cleaning,
    extracts,
    factors,
    filters,
    labels,
    loading,
    models,
    personal,
    population,
    quality,
)

TOPICS = (
    loading,
    cleaning,
    quality,
    labels,
    analyses,
    extracts,
    filters,
    charts,
    factors,
    population,
    personal,
    models,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``TOPICS`` modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
