"""Intermediate tables stored in the shared folder for the duration of a job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from decant.session import (
    default_settings,
    materialize,
    get_shared_folder,
    temporary_checkpoints,
)
from decant.storage.folders import Folder

# A step's shuffle files are no longer needed once its result is written to the shared folder.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchSpace:
    """Materializes intermediate results, so only part of the current step is recomputed if an executor is lost."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self._spark = spark
        self._folder = folder
        self._outside = copy_context()

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. The result is valid until the scratch context exits."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        with default_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_and_measure(
        self, df: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`store`, but also compute the aggregate ``metrics`` in the same pass."""
        observation = Observation()
        stored_df = self.store(
            df.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        )
        return stored_df, observation.get

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the job's result as a reliable checkpoint that outlives the scratch context."""
        with default_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            # Spark reads this setting when a DataFrame is created, not when it is executed.
            return self._outside.run(materialize, df.select("*"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space for intermediate tables, and delete its folder and checkpoints on exit."""
    with Folder(spark, get_shared_folder(spark)).staging() as folder:
        scratch = ScratchSpace(spark, folder)
        with temporary_checkpoints(spark):
            yield scratch
