"""Helpers for directory listings and small marker files on any file system that Spark supports."""

import json

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Rename a file or directory within one file system. The destination must not exist."""
    (file_system, source), (_, target) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, to)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"{path} could not be renamed to {to}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a Hadoop glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any one file in `folder` that Spark would read, or None if there are none."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        path = entries.next().getPath().toString()
        if not path.rpartition("/")[2].startswith(("_", ".")):
            return path
    return None


def write_json(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small metadata dictionary to a JSON file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by `write_json`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
