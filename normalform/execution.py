"""Materialize intermediate tables to survive executor loss, and run Spark actions concurrently."""

import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from normalform.storage import TemporaryFolder

SCRATCH_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 10

Item = TypeVar("Item")
Result = TypeVar("Result")

_scoped_folders: contextvars.ContextVar[list[TemporaryFolder] | None] = (
    contextvars.ContextVar("scoped_folders", default=None)
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data. It must be set except in local mode."""
    sc = spark.sparkContext
    configured_root = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if configured_root:
        return configured_root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SCRATCH_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="normalform-"))
    return sc.getCheckpointDir()


def resolve_output_path(spark: SparkSession, output: str | None, job: str) -> str:
    """Return `output` if set, otherwise a unique path under the scratch root."""
    return output or f"{get_scratch_root(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet under the scratch root and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives the planner accurate
    size statistics.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently."""
    return dict(zip(tables, run_concurrently(materialize, tables.values())))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized inside the block on exit instead of at application shutdown."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def run_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> Sequence[Result]:
    """Run one Spark action per item concurrently, so small tables do not leave the cluster idle."""
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_job_group(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores ahead of a high fan-out operation.

    A scan that already has enough partitions, as any large one does, is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )
