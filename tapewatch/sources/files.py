"""File utilities for any Hadoop-compatible file system, using Spark's Hadoop client."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_TRUNCATED_FILE_ERRORS = ("ChecksumException", "EOFException")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], hadoop_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def overwrite_json(spark: SparkSession, path: str, value: Any) -> None:
    """Overwrite a small JSON file in place. An interrupted write can leave it truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def create_json_atomically(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file atomically, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    overwrite_json(spark, temp_path, value)
    _rename(spark, temp_path, path)


def get_or_create_json(
    spark: SparkSession, path: str, default_factory: Callable[[], Any]
) -> Any:
    """Return the value stored at ``path``, creating it with ``default_factory()`` if missing."""
    if exists(spark, path):
        return read_json(spark, path)
    value = default_factory()
    create_json_atomically(spark, path, value)
    return value


class DoubleBufferedValue:
    """A small, frequently updated value persisted as JSON.

    Writes alternate between two files, so a crash can't corrupt the last saved version.
    """

    def __init__(self, spark: SparkSession, path: str, initial_value: Any) -> None:
        self._spark = spark
        self._paths = [f"{path}-even", f"{path}-odd"]
        versions = [
            self._read(file_path)
            for file_path in self._paths
            if exists(spark, file_path)
        ]
        self._version, self.value = max(
            filter(None, versions), default=(0, initial_value)
        )

    def _read(self, path: str) -> list | None:
        """Return the stored ``[version, value]``, or ``None`` if the file is truncated."""
        try:
            return read_json(self._spark, path)
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                not in _TRUNCATED_FILE_ERRORS
            ):
                raise
            return None

    def save(self, value: Any) -> None:
        self._version, self.value = self._version + 1, value
        overwrite_json(
            self._spark, self._paths[self._version % 2], [self._version, value]
        )


class ScratchFolder:
    """A uniquely named temporary folder under ``parent``. The library deletes nothing else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self._spark = spark
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"

    def publish_as(self, target: str) -> None:
        """Rename the completed folder to ``target``, which must not already exist."""
        _rename(self._spark, self.path, target)
        self.path = target

    def discard(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
