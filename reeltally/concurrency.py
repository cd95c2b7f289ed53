"""Submit independent Spark jobs concurrently to use cores that would otherwise be idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions in a thread pool and return their results in input order.

    Each action inherits the caller's job group and scratch scope.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(fn)) for fn in actions
        ]
    return [future.result() for future in futures]
