"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that is read more than once, or that feeds the next step of a loop, is written as Parquet and read back.
Unlike a cached DataFrame it survives the loss of any executor, cuts the lineage, and tells the optimizer its true
size. The files go when the enclosing :func:`scratch_scope` ends, or else with the application.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import lru_cache
from pathlib import Path
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starloom.sources.files import ManagedFolder

# Ids rarely repeat within a file, so dictionary encoding only slows the write. No reader needs a success marker.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, also put in force for MLlib's own checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = _get_session_dir(spark, Path(tempfile.gettempdir()).as_uri())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@lru_cache(maxsize=16)
def _get_session_dir(spark: SparkSession, shared: str) -> str:
    folder = ManagedFolder(spark, shared, "starloom")
    folder.remove_at_exit()
    return folder.path


def _get_current_scratch_dir(spark: SparkSession) -> str:
    return _scope.get() or _get_session_dir(spark, ensure_checkpoint_dir(spark))


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the current scratch directory."""
    return f"{_get_current_scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. DataFrames that read them must not be used afterwards."""
    folder = ManagedFolder(spark, _get_current_scratch_dir(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def lasting_scratch() -> Iterator[None]:
    """Suspend any active :func:`scratch_scope`, so tables created in the block last until the application exits."""
    token = _scope.set(None)
    try:
        yield
    finally:
        _scope.reset(token)


@dataclass(frozen=True)
class StagedTable:
    """A scratch table and the metrics observed while writing it."""

    df: DataFrame
    figures: dict[str, Any]
    folder: ManagedFolder

    @property
    def n_rows(self) -> int:
        """The number of rows written."""
        return self.figures["n_rows"]

    def in_session(self, spark: SparkSession) -> Self:
        """Return the same table bound to another SparkSession."""
        return replace(
            self, df=spark.read.schema(self.df.schema).parquet(self.folder.path)
        )

    def discard(self) -> None:
        """Delete the table's files early. Call only once nothing reads them."""
        self.folder.remove()


def stage(df: DataFrame, **metrics: Column) -> StagedTable:
    """Write ``df`` to the scratch directory, observing its row count and the aggregate ``metrics`` in the same pass."""
    spark = df.sparkSession
    folder = ManagedFolder(spark, _get_current_scratch_dir(spark), "table")
    observation = Observation()
    aggregates = [expr.alias(name) for name, expr in metrics.items()]
    staged_df = _stored(
        df.observe(observation, count("*").alias("n_rows"), *aggregates), folder.path
    )
    return StagedTable(staged_df, observation.get, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back, so it is computed only once."""
    return _stored(df, new_scratch_path(df.sparkSession, "table"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
