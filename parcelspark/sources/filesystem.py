"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Force Spark to write the ``_SUCCESS`` marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern in a directory, which need not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, without a directory listing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so readers, writers and the catalog resolve it identically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def get_dir_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory, recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or directory. Fail if the destination already exists."""
    fs, dst_path = _get_fs_and_path(spark, dst)
    if fs.exists(dst_path) or not fs.rename(_get_fs_and_path(spark, src)[1], dst_path):
        raise OSError(f"cannot rename {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories. Fail if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
