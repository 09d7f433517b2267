"""Write-audit-publish: replace a stored table without risking data loss on failure.

Spark's overwrite mode clears the target directory before writing any rows. Here new files are written to a sibling
staging directory, where they can be validated before being swapped with the existing ones.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from paymart.sources import files

# Sibling directory holding previous versions, by table name and timestamp. Any version can be read or restored.
BACKUP_NAME = "_replaced"


class AuditError(ValueError):
    """The staged data failed validation and was not published."""


@contextmanager
def replacing(
    spark: SparkSession, path: str, parts: Sequence[str] = ("",)
) -> Iterator[str]:
    """Yield a staging directory to write to and audit, and publish it to `path` if the block succeeds.

    If `parts` is given, only those subdirectories are replaced. Replaced data is backed up. If the block raises, the
    staging directory is deleted and `path` is left unchanged.
    """
    parent, name = posixpath.split(path := files.qualify_path(spark, path))
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_path = f"{path}.staged-{version}"
    backup_path = f"{parent}/{BACKUP_NAME}/{name}/{version}"
    try:
        yield staging_path
        for part in parts:
            _swap_with_rollback(
                spark,
                *(
                    f"{folder}/{part}".rstrip("/")
                    for folder in (staging_path, path, backup_path)
                ),
            )
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, staging_path)
        file_system.delete(hadoop_path, True)
    spark.catalog.refreshByPath(path)


def check_row_count(written_df: DataFrame, expected: int | None, path: str) -> int:
    """Return the row count written for `path`, from the file footers. Raise if it differs from `expected`, if given."""
    count = written_df.count()
    if expected not in (None, count):
        raise AuditError(
            f"{count} rows were written for {posixpath.basename(path)}, not {expected}"
        )
    return count


def _swap_with_rollback(
    spark: SparkSession, staging_path: str, target_path: str, backup_path: str
) -> None:
    if target_existed := files.exists(spark, target_path):
        files.rename(spark, target_path, backup_path)
    try:
        files.rename(spark, staging_path, target_path)
    except BaseException:
        if target_existed:
            files.rename(spark, backup_path, target_path)
        raise
