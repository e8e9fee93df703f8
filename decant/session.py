"""Utilities for the caller's SparkSession: shared storage, checkpoints and concurrent actions."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Number of active ``default_settings`` contexts using each (session, setting) pair.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()

# Checkpoints created in the innermost ``temporary_checkpoints`` context.
_active_checkpoints: ContextVar[list[DataFrame]] = ContextVar("temporary_checkpoints")


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode falls back to
    a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return _get_temp_folder()


@cache
def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="decant-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    checkpointed_df = rows.checkpoint()
    _active_checkpoints.get([]).append(checkpointed_df)
    return checkpointed_df


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints :func:`materialize` created in this context, so batches do not leak files."""
    checkpoints: list[DataFrame] = []
    token = _active_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _active_checkpoints.reset(token)
        for checkpointed_df in checkpoints:
            _remove_checkpoint(spark, checkpointed_df)


def release_checkpoint(rows: DataFrame) -> None:
    """Delete a checkpoint early. No-op unless it belongs to the innermost :func:`temporary_checkpoints` context."""
    for checkpointed_df in _active_checkpoints.get([]):
        if checkpointed_df is rows:
            _remove_checkpoint(checkpointed_df.sparkSession, checkpointed_df)


def _remove_checkpoint(spark: SparkSession, checkpointed_df: DataFrame) -> None:
    checkpoint_dir = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_dir.isDefined():
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(checkpoint_dir.get())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` with :func:`materialize` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. for a fitted model, via Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if it has too few partitions to use every core. Call before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so they share the cluster, and return their results.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(func, item) for item in items))


@contextmanager
def default_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply default Spark settings for keys the caller has not set.

    Contexts may overlap across threads; a setting is unset when the last context using it exits.
    """
    with _settings_lock:
        managed_keys = [
            key
            for key in values
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _setting_ref_counts[spark, key]:
                spark.conf.set(key, values[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
