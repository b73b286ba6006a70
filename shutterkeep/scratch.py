"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shutterkeep.sources.folders import Folder

# Scratch data is read a few times at most, so dictionary encoding is not worth its cost. It would
# also make a table of repeated values look small enough to broadcast.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_SCOPE: ContextVar[list[Folder] | None] = ContextVar(
    "scratch folders in scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shutterkeep-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when its ``scratch_scope`` or the application ends."""
    folder = Folder(spark, f"{get_shared_folder(spark)}/shutterkeep-{uuid.uuid4().hex}")
    folder.create_temporary()
    if (scope := _SCOPE.get()) is not None:
        scope.append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch folders created inside the block on exit.

    Yields a ``materialize`` bound to the outer scope, for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    folders: list[Folder] = []
    token = _SCOPE.set(folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            folder.remove_temporary()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    Unlike ``checkpoint()``, a table supports column pruning and gives the planner its actual size
    rather than an estimate that multiplies with every join in a loop.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
