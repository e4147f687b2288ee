"""File utilities built on Hadoop's FileSystem API, so that they work on any storage Spark can read."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in a directory that match a glob pattern. Return an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = _java_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the count and total size in bytes of the files at or under a path, which may contain wildcards."""
    fs, hadoop_path = _locate(spark, path)
    summaries = [
        fs.getContentSummary(status.getPath()) for status in fs.globStatus(hadoop_path)
    ]
    return sum(summary.getFileCount() for summary in summaries), sum(
        summary.getLength() for summary in summaries
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute, percent-encoded URI."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, destination = _locate(spark, new_path)
    if fs.exists(destination):
        raise FileExistsError(new_path)
    if not fs.rename(_locate(spark, path)[1], destination):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value, ensure_ascii=False).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(
            _java_class(spark, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        )


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)
