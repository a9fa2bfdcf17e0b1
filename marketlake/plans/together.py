"""Submit writes that do not depend on each other at the same time.

One small write leaves most of a cluster idle while its last tasks and its commit
finish; the next one can use that time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_together(spark: SparkSession, job: Callable, names: Iterable[str], at_once: int = 4) -> list:
    """Run ``job`` for every name, a few at a time, and return the results in order.

    All started jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job), n) for n in names]
    return [f.result() for f in futures]
