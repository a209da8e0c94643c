"""Helpers to materialize stage results, clean up intermediate files and cache per-worker state."""

import contextvars
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from normalform.execution import materialize, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

State = TypeVar("State")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage, delete its shuffle files and return a scan of the output."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def stage(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = contextvars.copy_context()
        with scratch_scope():
            return outer_context.run(store, build(*args, **kwargs))

    return wrapper


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because Spark estimates exploded data at its pre-explode size."""
    return df.hint("merge")


def cache_per_worker(
    spark: SparkSession, build: Callable[..., State], *args
) -> Callable[[], State]:
    """Return a getter that tasks call for `build(*args)`, computed once per Python worker.

    `args` are broadcast, so they must be plain values of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_state() -> State:
        cache = broadcast.value
        if "state" not in cache:
            cache["state"] = build(*cache["data"])
        return cache["state"]

    return get_state
