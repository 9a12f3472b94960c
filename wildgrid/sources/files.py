"""File utilities for any Hadoop-compatible file system available to the Spark session."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or []) > 0


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes of a file or directory tree."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def get_file_fingerprints(spark: SparkSession, pattern: str) -> list[tuple[int, ...]]:
    """Return the file count, size and modification time of each match, for change detection.

    Object stores have no directory modification times, so the ``_SUCCESS`` marker's is used.
    """
    fingerprints = []
    for glob in (pattern, f"{pattern}/_SUCCESS"):
        fs, hadoop_path = _get_fs_and_path(spark, glob)
        for status in fs.globStatus(hadoop_path) or []:
            mtime = status.getModificationTime() if status.isFile() else 0
            fingerprints.append(
                (*get_disk_usage(spark, status.getPath().toString()), mtime)
            )
    return fingerprints


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``FileExistsError`` if the target exists or the rename fails."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"Cannot create {target}; is another job writing there?")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent}/wildgrid-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
