"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths are equal when fully qualified."""
    first, second = (
        fs.makeQualified(hadoop_path)
        for fs, hadoop_path in (_get_fs_and_path(spark, p) for p in (path, other))
    )
    return first.equals(second)


def create_folder_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """If `path` does not exist, call `write` on a hidden sibling staging path, then rename that to `path`.

    This prevents a stream that monitors the parent directory from seeing partial writes.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        staging_path = (
            f"{fs.makeQualified(hadoop_path).getParent()}/_draft-{uuid.uuid4().hex}"
        )
        write(staging_path)
        if not fs.rename(_get_fs_and_path(spark, staging_path)[1], hadoop_path):
            raise OSError(f"could not rename {staging_path} to {path}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match `pattern`, in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List the names of the files and directories in `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def count_sequential_paths(
    spark: SparkSession, path_for_index: Callable[[int], str]
) -> int:
    """Count the existing paths for indexes 0, 1, 2, ... in O(log n) lookups. Assumes there are no gaps."""

    def is_missing(index: int) -> bool:
        return not exists(spark, path_for_index(index))

    upper_bound = 1
    while not is_missing(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound), True, upper_bound // 2, upper_bound - 1, key=is_missing
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small UTF-8 file unless it already exists."""
    create_folder_if_absent(
        spark, path, lambda staging_path: write_text(spark, staging_path, text)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file to `target`, overwriting any existing file."""
    source_fs, source_path = _get_fs_and_path(spark, source)
    target_fs, target_path = _get_fs_and_path(spark, target)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path), target_fs.create(target_path), target_fs.getConf()
    )


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a directory that is recursively deleted on application exit, and return a callback to delete it early."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)
