"""Helpers for small JSON documents and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, location = hadoop_path(spark, path)
    return file_system.exists(location)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, location = hadoop_path(spark, path)
    return file_system.exists(location) and file_system.getFileStatus(location).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    file_system, location = hadoop_path(spark, folder)
    if not file_system.exists(location):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(location)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    file_system, location = hadoop_path(spark, path)
    return file_system.makeQualified(location).toString()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory. Raises ``FileExistsError`` instead of overwriting ``target``."""
    file_system, location = hadoop_path(spark, path)
    if exists(spark, target) or not file_system.rename(
        location, hadoop_path(spark, target)[1]
    ):
        raise FileExistsError(target)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read the JSON document at ``path``."""
    file_system, location = hadoop_path(spark, path)
    stream = file_system.open(location)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document atomically. Raises ``FileExistsError`` instead of overwriting ``path``."""
    file_system, location = hadoop_path(spark, path)
    temp_path = location.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    if file_system.exists(location) or not file_system.rename(temp_path, location):
        raise FileExistsError(path)


class VersionedJsonStore:
    """A directory of versioned documents (``1.json``, ``2.json``, ...) in which the highest version is current."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number}.json"

    def last_number(self) -> int:
        """Return the latest version, or 0 if none. Uses binary search, as a long-running feed creates many versions."""
        low, high = 0, 1
        while exists(self._spark, self._path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if exists(self._spark, self._path(mid)) else (low, mid)
            )
        return low

    def read(self, number: int) -> Any:
        """Read version ``number``."""
        return read_json(self._spark, self._path(number))

    def write(self, number: int, document: Any) -> None:
        """Write version ``number``; fails if another writer has already committed it."""
        write_json(self._spark, self._path(number), document)
