"""Spark runtime helpers for shared scratch storage, size estimates and concurrent actions.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from io import BytesIO
from pathlib import Path
from typing import TypeVar
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.files import ScratchFolder

Result = TypeVar("Result")

MAX_PARALLEL_ACTIONS = 12
MIN_BYTES_PER_HEAVY_TASK = 128 * 1024

_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar("temporary_stages")
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(ScratchFolder(spark, f"file:{tempfile.gettempdir()}").path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so Python workers can import it without installation."""
    package_dir = Path(__file__).parent
    # If the package is not a directory, it was shipped as a ``--py-files`` archive and the executors already have it.
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = ScratchFolder(spark, _get_scratch_root(spark))
    zip_name = f"{package_dir.name}-{uuid4().hex}.zip"
    folder.create_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{zip_name}")
    _contexts_with_package.add(spark.sparkContext)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_scratch_root(df.sparkSession))
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table, kept until the application or ``temporary_stages`` block ends.

    Unlike a checkpoint, the result supports column pruning and has a measured size, which Spark uses to decide whether
    to broadcast it in a join.
    """
    spark = df.sparkSession
    folder = ScratchFolder(spark, _get_scratch_root(spark))
    _scratch_folders.get([]).append(folder)
    df.write.parquet(folder.path, mode="append")
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so that scratch data does not accumulate."""
    folders: list[ScratchFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``, so that Spark will broadcast it in a join."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Stage ``df`` unless it can already be broadcast, so that joins are planned using its actual size.

    Spark estimates a filter or an aggregate at roughly the size of its input, even if it returns few rows.
    """
    return df if can_broadcast(df) else stage(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan to increase parallelism before expensive per-row processing.

    Parquet row groups are not splittable, so a scan only guarantees one task per file or full-sized split. An input
    that already has enough parallelism is returned unchanged.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_BYTES_PER_HEAVY_TASK
    )
    num_splits = 1 + size_bytes // spark._jconf.filesMaxPartitionBytes()
    return (
        df.repartition(num_tasks)
        if num_tasks >= 2 * num_splits and num_tasks >= 2 * len(df.inputFiles())
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle.

    Results are returned in input order. If an action fails, its error is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
