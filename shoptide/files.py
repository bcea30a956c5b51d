"""File system helpers for tables on any Hadoop-compatible storage."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_dirs_with_marker(spark: SparkSession, parent: str, marker: str) -> set[str]:
    """Return the immediate subdirectories of ``parent`` that contain a file named ``marker``."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{parent}/*/{marker}")
    return {
        status.getPath().getParent().toString()
        for status in fs.globStatus(glob_path) or ()
    }


def glob_newest_first(spark: SparkSession, pattern: str) -> list[str]:
    """List paths matching ``pattern``, most recently modified first, breaking ties by descending path."""
    fs, glob_path = _resolve_hadoop_path(spark, pattern)
    matches = [
        (status.getModificationTime(), status.getPath().toString())
        for status in fs.globStatus(glob_path) or ()
    ]
    return [path for _, path in sorted(matches, reverse=True)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def folder_until_success(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory that is deleted on success and kept for recovery on failure."""
    path = f"{parent}/{uuid4().hex}"
    fs, temp_dir = _resolve_hadoop_path(spark, path)
    fs.mkdirs(temp_dir)
    yield path
    fs.delete(temp_dir, True)
