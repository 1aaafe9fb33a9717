"""Paths on any storage Spark reaches, through the Hadoop FileSystem API.

Result folders are published by renaming a finished staging folder, so a
reader either sees a complete folder or none. On HDFS and local disks a rename
is atomic; on object stores it is a copy, and the completion marker written
last is what readers should trust.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

#: Written last into a published folder; its presence means the folder is complete.
COMPLETE_MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority of its file system, as Spark names the files below it."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; the parent of ``dst`` is created if needed."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    size = fs.getFileStatus(p).getLen()
    source = fs.open(p)
    data = source.readNBytes(int(size))
    source.close()
    return bytes(data).decode()


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Length of every file below ``path``, by its path from there."""
    fs, p = _fs(spark, path)
    top = fs.getFileStatus(p).getPath().toString() if fs.exists(p) else ""
    found, files = {}, fs.listFiles(p, True) if top else None
    while files is not None and files.hasNext():
        status = files.next()
        found[status.getPath().toString()[len(top) + 1 :]] = int(status.getLen())
    return found


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``, or an empty list if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(p))


def new_run_id() -> str:
    """A sortable, colon-free run id: UTC time plus a short random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ") + "-" + uuid.uuid4().hex[:8]


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder under the cluster's shared checkpoint location (``spark.checkpoint.dir``).

    Jobs that need somewhere to write when the caller gives no location use
    this; it is shared storage on a cluster, never a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; pass an output location explicitly")
    return f"{base.rstrip('/')}/{name}"
