"""Folder operations on Spark's configured Hadoop file systems, and file access from executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs
from pyspark.sql import SparkSession

from bankweave.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def resolve_executor_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return a PyArrow file system and path for Python code on executors, which cannot use Spark's Hadoop file system."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist and return its fully qualified URI."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return qualified_uri(spark, path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, randomly named folder under ``parent``. Only that folder is deleted on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. If the target already exists, raise ``OSError`` and leave it unchanged."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"could not rename {source} to {target}")
