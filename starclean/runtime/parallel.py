"""Run independent Spark actions concurrently so that small jobs don't underutilize the cluster."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, action: Callable[[Any, Any], Any], items: Mapping[Any, Any]
) -> dict[Any, Any]:
    """Run ``action(key, value)`` concurrently for all items and return the results by key."""
    results = together(
        spark, *(partial(action, key, value) for key, value in items.items())
    )
    return dict(zip(items, results, strict=True))
