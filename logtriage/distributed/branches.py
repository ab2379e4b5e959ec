"""Concurrent execution of a job's independent branches."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, *branches: Callable[[], Result]
) -> list[Result]:
    """Run each branch in its own thread and return the results in order.

    Writing a checkpoint blocks the calling thread. Run sequentially, each branch would leave the cluster idle during
    query planning and while its last tasks finish.
    """
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(branch)) for branch in branches
        ]
        return [future.result() for future in futures]
