"""Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run the jobs in a thread pool and return their results in submission order.

    The jobs inherit the caller's job group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


class OnceCache:
    """Thread-safe cache that computes each named result only once, even under concurrent access."""

    def __init__(self) -> None:
        self._locks: dict[str, Lock] = {}
        self._results: dict[str, Any] = {}

    def __call__(self, name: str, compute: Callable[[], T]) -> T:
        with self._locks.setdefault(name, Lock()):
            if name not in self._results:
                self._results[name] = compute()
            return self._results[name]
