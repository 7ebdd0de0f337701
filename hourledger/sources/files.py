"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching `pattern`."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sorted(match.getPath().toString() for match in matches)


def get_folder_stats(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's part file count and total size in bytes."""
    fs, part_glob = resolve_hadoop_path(spark, f"{folder}/part-*")
    size = fs.getContentSummary(part_glob.getParent()).getLength()
    return len(fs.globStatus(part_glob) or []), size


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    fs, destination = resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], destination
    ):
        raise FileExistsError(f"cannot move {source} to {target}")


def partition_folder(spark: SparkSession, root: str, values: Mapping[str, str]) -> str:
    """Return the folder under `root` that Spark uses for the given partition values."""
    utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return "/".join(
        [root, *(utils.getPartitionPathString(*pair) for pair in values.items())]
    )
