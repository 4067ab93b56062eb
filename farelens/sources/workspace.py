"""Shared storage for checkpoints and other intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from farelens.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.RLock()
_temporary_tables: ContextVar[list[str]] = ContextVar("temporary_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder accessible to all executors.

    On a cluster it must be configured with ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary folder, which exists for the lifetime of this process.
    """
    configured = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    with _setup_lock:
        return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="farelens-", ignore_cleanup_errors=True)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder.

    Downstream steps read the checkpoint, so reusing the DataFrame or losing an executor doesn't
    rescan the source.
    """
    spark = rows.sparkSession
    with _setup_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet, which scales to billions of rows.

    Downstream steps benefit from column and partition pruning, and Spark gets accurate size
    statistics.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, prefix)
    _temporary_tables.get([]).append(path)
    rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread wrote with ``materialize_to_parquet`` in the block."""
    temp_paths: list[str] = []
    token = _temporary_tables.set(temp_paths)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for path in temp_paths:
            Folder(spark, path).remove()
