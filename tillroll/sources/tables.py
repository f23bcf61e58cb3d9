"""Versioned Parquet tables: write a complete new version, then publish it.

A table folder holds ``version=<id>`` subfolders. A version counts only once
Spark's job commit has written its ``_SUCCESS`` marker, and readers take the
newest committed version, so an interrupted write is never seen and a
failed load leaves the previous version in place. Older versions are kept;
pruning them is left to the operator's retention policy.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, as Spark names files."""
    fs, hpath, _ = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def file_marks(spark: SparkSession, folder: str) -> list[str]:
    """Path, length and modification time of each file in a folder and in its folders."""
    fs, hpath, _ = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    files, out = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        out.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sorted(out)


def committed_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the table's subfolders that Spark finished writing."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    folders = [status.getPath() for status in fs.listStatus(hpath) if status.isDirectory()]
    return sorted(path.getName() for path in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    return [name for name in committed_folders(spark, table_dir) if name.startswith("version=")]


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return f"{table_dir.rstrip('/')}/{versions[-1]}" if versions else None


def new_version_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version and return its path (published on commit)."""
    path = f"{table_dir.rstrip('/')}/version={new_version_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    path = current_version_path(spark, table_dir)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    fs, hpath, _ = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
