"""Helpers for avoiding recomputation and controlling the parallelism of expensive operations."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import Future, wait
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.session import default_settings
from wakeline.sinks.files import Folder
from wakeline.workspace import new_temp_path

Result = TypeVar("Result")

# Below this many splits, one Parquet row group can hold most of the rows and leave the other tasks idle.
_FEW_SPLITS = 16

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def with_column_once(frame: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like `withColumn`, evaluating `expression` once per row regardless of downstream use.

    Predicate pushdown inlines a projected expression at every reference in a filter, which would parse
    the same message many times. Spark never pushes such a filter through a generator.
    """
    return frame.withColumn(name, F.explode(F.array(expression)))


def use_all_cores(scan: DataFrame, read_once: bool = False) -> DataFrame:
    """Repartition a source before CPU-heavy parsing if it would otherwise leave most cores idle.

    Large sources already have enough splits and are not shuffled. With `read_once`, neither are sources whose file
    sizes are balanced enough to keep most cores busy. Sources read more than once benefit from shuffle reuse.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    num_splits = scan.rdd.getNumPartitions()
    if num_splits >= num_cores / 2 and (
        num_splits >= _FEW_SPLITS
        or (read_once and _estimate_max_task_share(scan) < 2 / num_cores)
    ):
        return scan
    return scan.repartition(max(num_cores, num_splits))


def _estimate_max_task_share(scan: DataFrame) -> float:
    """Estimate the largest fraction of input bytes that one task could read. Return 1 for non-file sources.

    Any split of a file may get all its rows. Partitions are inspected directly, as a micro-batch has no `inputFiles`.
    """
    partitions = list(scan.rdd._jrdd.partitions())
    if not partitions or any(
        partition.getClass().getSimpleName() != "FilePartition"
        for partition in partitions
    ):
        return 1
    files_per_task = [list(partition.files()) for partition in partitions]
    max_task_bytes = max(
        sum(file.fileSize() for file in files) for files in files_per_task
    )
    return max_task_bytes / sum(
        file.length() for files in files_per_task for file in files
    )


def allocate_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new path in the shared workspace, registered for cleanup by any enclosing `freeing_scratch`."""
    folder = new_temp_path(spark, label)
    if (tracked_folders := _scratch_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def freeing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders allocated in this context on exit. Results must be saved elsewhere before then."""
    tracked_folders: list[str] = []
    token = _scratch_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in tracked_folders:
            parent, _, name = folder.rpartition("/")
            Folder(spark, parent).discard(name)


def frees_scratch(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job to clean up its scratch folders on exit. The job must save its own results."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> Result:
        with freeing_scratch(SparkSession.active()):
            return job(*args, **kwargs)

    return wrapper


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write `frame` to the shared workspace and read it back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size statistics,
    so the result is broadcast in a join exactly when it is below the session's broadcast threshold.
    """
    folder = allocate_scratch_folder(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for reuse across a few actions and unpersist it on exit. Lost blocks are recomputed."""
    # Compression costs more than it saves for data that is read only a few times.
    with default_settings(
        frame.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle.

    Wait for all actions to finish, then return their results or raise the first error in argument order.
    """
    futures = [run_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]


def run_in_background(spark: SparkSession, action: Callable[[], Result]) -> Future:
    """Run `action` with the caller's Spark properties and context, in a daemon thread so a hang cannot block exit."""
    future = Future()

    def run(target: Callable[[], Result]) -> None:
        try:
            future.set_result(target())
        except BaseException as error:
            future.set_exception(error)

    thread_target = inheritable_thread_target(spark)(action)
    threading.Thread(
        target=copy_context().run, args=(run, thread_target), daemon=True
    ).start()
    return future
