"""File-system metadata through Hadoop's FileSystem API.

Listing, renaming and marker checks are metadata operations that Spark itself
runs on the driver; going through Hadoop's API keeps them working on any store
the cluster is configured for (local disk, HDFS, object stores). Spark's own
file sources are not used for listing because they hide zero-byte files, and a
zero-byte snapshot is exactly the broken landing the jobs must notice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    size_bytes: int
    modified_at: dt.datetime


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (scheme included), as listings report it."""
    fs, hpath = _hadoop(spark, path)
    return fs.makeQualified(hpath).toString()


def uri_of(spark: SparkSession, path: str) -> str:
    """The URI form of a path, as Spark reports it in a scan's ``_metadata.file_path``."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, root: str) -> list[FileEntry]:
    """Every file under ``root``, recursively, hidden files and zero-byte files included."""
    fs, hpath = _hadoop(spark, root)
    if not fs.exists(hpath):
        return []
    out: list[FileEntry] = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        out.append(
            FileEntry(
                path=st.getPath().toString(),
                size_bytes=int(st.getLen()),
                modified_at=dt.datetime.fromtimestamp(st.getModificationTime() / 1000, tz=dt.UTC),
            )
        )
    return out


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Direct children of a folder as ``(name, is_directory)``."""
    fs, hpath = _hadoop(spark, path)
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(hpath)]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder to a new, not yet existing name (atomic on HDFS and local disk)."""
    fs, hsrc = _hadoop(spark, src)
    _, hdst = _hadoop(spark, dst)
    if fs.exists(hdst):
        raise FileExistsError(dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    fs, hpath = _hadoop(spark, path)
    fs.delete(hpath, True)
