"""Helpers for small marker files on any Hadoop file system: HDFS, an object store or local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Join path segments, preserving the URI scheme."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def list_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each entry directly under ``folder``, keyed by name."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return {
        entry.getPath().getName(): entry.getLen()
        for entry in file_system.listStatus(hadoop_path)
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, by writing a temporary file and renaming it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if exists(spark, target):
        raise FileExistsError(target)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {path} to {target}")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
