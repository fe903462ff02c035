"""File utilities that use the Hadoop FileSystem API to work with any storage the cluster is configured for."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, or an empty list if the directory does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def find_last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path by name that matches a glob pattern, without fetching the others from the JVM."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def base_name(path: str) -> str:
    """Return the final component of a path."""
    return path.rsplit("/", 1)[-1]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path, so readers never see a partial write."""
    fs, target_path = get_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    if not fs.rename(get_fs_and_path(spark, draft)[1], target_path):
        raise OSError(f"could not rename {draft} to {path}")
