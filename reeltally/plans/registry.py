"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans import (
    catalog,
    commands,
    loading,
    recommendations,
    segments,
    updates,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    catalog,
    users,
    recommendations,
    segments,
    commands,
    loading,
    updates,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
