"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import is_local
from ledgerloom.storage.folders import SharedPath


class _IntermediateCopy(SharedPath):
    """A uniquely named directory created by `materialize`. This is the only kind of path the library deletes."""

    def remove(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)


_step: ContextVar[ExitStack | None] = ContextVar("step", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.path.join(tempfile.gettempdir(), "checkpoints")


def scratch_folder(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique path under this Spark application's scratch directory."""
    app_dir = (
        SharedPath(spark, _shared_root(spark))
        / f"ledgerloom-{spark.sparkContext.applicationId}"
    )
    return app_dir / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to shared storage and read it back, so that it is computed only once.

    Unlike a cache, the copy survives executor loss. Parquet also gives downstream steps column
    pruning and accurate size statistics for join planning.
    """
    folder = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(folder.path, mode="errorifexists")
    register_cleanup(_IntermediateCopy(folder.spark, folder.path).remove)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete what `materialize` wrote in this scope. The wrapped step must persist its own output."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_step.reset, _step.set(cleanup_stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register `callback` to run when the innermost `temporary_results` scope exits. No-op outside a scope."""
    if (cleanup_stack := _step.get()) is not None:
        cleanup_stack.callback(callback)
