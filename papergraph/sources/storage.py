"""Small file-system helpers over the Hadoop FileSystem API.

Markers and existence checks go through the same file system the executors
use, so they work on HDFS, object stores and local folders alike.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file, e.g. a commit record."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    if not exists(spark, path):
        return []
    fs, hpath = _fs_and_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    if not exists(spark, path):
        return False
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(hpath).isFile())


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
