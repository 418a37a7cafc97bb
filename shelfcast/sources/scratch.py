"""Scratch space on the cluster's shared storage.

Intermediate results are written there rather than cached on executors, so they survive executor loss.
"""

import tempfile
import uuid
from contextlib import AbstractContextManager
from functools import cache
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfcast.session import session_settings
from shelfcast.sources.location import Location

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_LOW_FOOTPRINT_SETTINGS = {
    # Without this, shuffle files stay on the executors until the JVM garbage-collects the plan that produced them.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several copies in off-heap memory, so keep batches small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12000000",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
    )


@cache
def _get_application_temp_dir(spark: SparkSession, parent: str) -> Location:
    return Location(spark, parent).make_temporary_folder()


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique scratch path whose contents are deleted when the application exits."""
    return (
        _get_application_temp_dir(spark, get_checkpoint_dir(spark)) / uuid.uuid4().hex
    )


def resolve_output_location(spark: SparkSession, output_dir: str | None) -> Location:
    """Return ``output_dir`` as a location, or a scratch location if the caller only needs the returned DataFrame."""
    return (
        Location(spark, str(output_dir)) if output_dir else new_scratch_location(spark)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    Spark then uses the actual size on disk to decide whether to broadcast the result in a join.
    """
    return new_scratch_location(df.sparkSession).write_table(df)


def low_footprint_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which writes clean up shuffle files on completion and use small Arrow batches."""
    return session_settings(spark, _LOW_FOOTPRINT_SETTINGS)


class Workspace:
    """A context manager that stores a job's intermediate tables and deletes them on exit.

    Shuffle files are cleaned up as soon as each table is written, so a long job only needs enough disk space for
    its largest step rather than for all steps combined.
    """

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_location(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for use within the ``with`` block."""
        return self._write(df, self._folder / uuid.uuid4().hex)

    def measure(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like ``save``, but also return the aggregate ``metric`` observed during the write."""
        observation = Observation()
        saved_df = self.save(df.observe(observation, metric.alias("figure")))
        return saved_df, observation.get["figure"]

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` outside the workspace so it remains available after the ``with`` block."""
        return self._write(df, new_scratch_location(df.sparkSession))

    @staticmethod
    def _write(df: DataFrame, target: Location) -> DataFrame:
        with low_footprint_writes(df.sparkSession):
            return target.write_table(df)
