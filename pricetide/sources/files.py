"""File and folder helpers for any Hadoop file system the session is configured to use."""

from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """A file or folder's path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, skipping hidden entries as Spark does. A missing folder lists as empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_status(spark: SparkSession, pattern: str) -> list[FileStatus]:
    """Return the status of each file or folder that matches the glob pattern, sorted by path."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return [
        FileStatus(
            entry.getPath().toString(), entry.getLen(), entry.getModificationTime()
        )
        for entry in matches
    ]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path that ``glob_status`` would list, without fetching the others from the JVM."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def set_modification_time(spark: SparkSession, path: str, mtime_ms: int) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, mtime_ms, -1)


def ensure_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as required by a catalog."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, since PySpark has no file system API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
