"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import TemporaryFolder

SCRATCH_ROOT_CONF_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared scratch root, which must be configured except in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SCRATCH_ROOT_CONF_KEY, None) or sc.getCheckpointDir():
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SCRATCH_ROOT_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder, kept until its ``scratch_scope`` or the application ends."""
    return _new_folder(spark, label).location


def _new_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark), label)
    if (scope := _scratch_scope.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Long-running jobs should use this."""
    created_folders: list[TemporaryFolder] = []
    token = _scratch_scope.set(created_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(rows: DataFrame, label: str, **parquet_options: str) -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads it.

    Unlike a cache, it survives executor loss and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    folder = _new_folder(spark, label)
    rows.write.mode("append").options(**parquet_options).parquet(folder.location)
    table = spark.read.schema(rows.schema).parquet(folder.location)
    _table_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).discard()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all steps to finish. If any fail, raises the first error in argument order.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Collection[str], step: Callable[[str], Any]
) -> dict[str, Any]:
    """Call ``step`` for each name using ``run_concurrently``, and return the results by name."""
    results = run_concurrently(spark, *(partial(step, name) for name in names))
    return dict(zip(names, results, strict=True))
