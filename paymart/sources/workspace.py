"""Room for intermediate results, in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is computed into that folder survives the loss of any executor.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paymart.sources import files

# Sets the shared directory for a local session started without ``spark.checkpoint.dir``.
WORK_DIR_ENV_VAR = "PAYMART_WORK_DIR"

_INTERMEDIATES_SETTING = "spark.paymart.intermediates"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SMALL_BATCH_BYTES = 4 << 20

# Materializes a DataFrame and returns one that reads the stored result.
Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. The caller must configure it; there is no default."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] == "local":
        folder = os.environ.get(WORK_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"set spark.checkpoint.dir (or, locally, {WORK_DIR_ENV_VAR}) to a shared folder"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as a reliable checkpoint."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def _intermediates_folder(spark: SparkSession) -> str:
    return shared_folder(spark) + spark.conf.get(_INTERMEDIATES_SETTING, "")


def written(frame: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize `frame` as a new Parquet table. Unlike `checkpoint`, this gives size statistics and column pruning."""
    path = f"{within or _intermediates_folder(frame.sparkSession)}/table-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that calls `written` with a temporary directory, which is deleted on exit."""
    scratch_dir = new_folder(spark, "scratch")
    try:
        yield lambda frame: written(frame, scratch_dir)
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def own_intermediates(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's `written` tables to a new directory within the block, and delete it on exit.

    Results and models depend on these tables while they are in use, so only the caller knows when to delete them.
    """
    run_subdir = f"/run-{uuid.uuid4().hex}"
    previous_subdir = spark.conf.get(_INTERMEDIATES_SETTING, "")
    spark.conf.set(_INTERMEDIATES_SETTING, run_subdir)
    try:
        yield
    finally:
        spark.conf.set(_INTERMEDIATES_SETTING, previous_subdir)
        # A session that never used the shared directory may not have one configured.
        if spark.sparkContext.getCheckpointDir():
            file_system, hadoop_path = files.resolve_hadoop_path(
                spark, shared_folder(spark) + run_subdir
            )
            file_system.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files after each action instead of waiting for garbage collection.

    Peak disk usage of a multi-step job is then that of its largest step rather than the sum of all steps.
    """
    if was_disabled := spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true":
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within the block, limit Arrow batches sent to Python to a few megabytes, unless the session sets its own limit.

    Wide rows otherwise fill 64 MB batches, and each task holds several copies of a batch off-heap.
    """
    if was_unset := spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SMALL_BATCH_BYTES))
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_BYTES_SETTING)
