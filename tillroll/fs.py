"""Small file-system checks through the session's Hadoop file system.

Paths may live on any file system Spark can write (local, HDFS, object
stores); these helpers go through the same Hadoop client the writers use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when `path` is an existing directory."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def children(spark: SparkSession, path: str) -> list[str]:
    """The paths directly inside a folder, in name order; none when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    return sorted(str(s.getPath()) for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def is_committed(spark: SparkSession, table_path: str) -> bool:
    """True when a Spark write to `table_path` finished and left its ``_SUCCESS`` marker."""
    return exists(spark, f"{table_path.rstrip('/')}/_SUCCESS")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (never a caller's path)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename_parts(spark: SparkSession, folder: str, ending: str, new_ending: str) -> None:
    """Give the data files that this process just wrote to `folder` another file ending."""
    fs, hpath = _fs_path(spark, folder)
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("part-") and name.endswith(ending):
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, name.removesuffix(ending) + new_ending)
            fs.rename(status.getPath(), target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker), replacing it."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
