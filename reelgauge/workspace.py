"""Intermediate results that outlive any executor, kept in the shared folder named by ``spark.checkpoint.dir``.

A frame that comes from here, or straight from files, is called *saved*: it is cheap to read again and does not change.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelgauge.sizing import record_size, total_bytes
from reelgauge.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="reelgauge-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder in the shared folder. It is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, shared_folder(spark), f"{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def releasing() -> Iterator[None]:
    """On exit, delete the data that :func:`checkpoint` and :func:`materialize` wrote inside the block.

    Their DataFrames cannot be used afterwards. This keeps a long run of steps or batches from filling the shared
    folder, regardless of the session's configuration.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and return the result, recording its size in the same pass."""
    shared_folder(df.sparkSession)
    observed_df = df.observe("checkpoint_size", total_bytes(df))
    checkpointed_df = observed_df.checkpoint()
    if stack := _cleanup_stack.get():
        checkpoint_path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        stack.callback(files.remove_own_folder, df.sparkSession, checkpoint_path)
    # Read the metrics directly: an Observation waits for a listener event, which a busy application may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().get("checkpoint_size")
    if metrics.isDefined():
        record_size(checkpointed_df, metrics.get().getLong(0))
    return checkpointed_df


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Like :func:`checkpoint`, but writes Parquet so later reads get column pruning and accurate size statistics."""
    spark = df.sparkSession
    folder = scratch_folder(spark, label)
    if stack := _cleanup_stack.get():
        stack.callback(files.remove_own_folder, spark, folder)
    path = files.join_path(folder, "rows")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
