"""Published tables that are replaced whole, and history tables upserted by snapshot.

Published table
    A folder holding numbered versions ``v0000000001``, ``v0000000002``, ...; the
    current table is the highest version whose Spark job committed (it holds the
    ``_SUCCESS`` marker). A new result is written completely into the next
    version before it becomes current, so a run stopped at any point leaves the
    previous table readable and whole, and a rerun needs no cleanup: it simply
    takes the next free number. Before writing, the new columns (names, order,
    types) are compared with the current version, and a difference fails the
    publish with the table unchanged. Older versions stay on disk, which also
    allows reading the table as it was.

History table
    Parquet partitioned by ``snapshot_date`` and ``snapshot_file``, written with
    dynamic partition overwrite: loading a snapshot again replaces exactly its own
    partition, and other snapshots are untouched.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import re
import urllib.parse
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostersnap.sources import fs

_VERSION = re.compile(r"^v(\d{10})$")
HISTORY_PARTITIONS = ("snapshot_date", "snapshot_file")


class SchemaDriftError(ValueError):
    """A new result does not have the published table's columns."""


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    out = []
    for name, is_dir in fs.list_children(spark, path):
        m = _VERSION.match(name)
        if is_dir and m:
            out.append((int(m.group(1)), fs.exists(spark, f"{path}/{name}/_SUCCESS")))
    return sorted(out)


def _version_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/v{number:010d}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the current committed version, or None when nothing was published."""
    committed = [n for n, ok in _versions(spark, path) if ok]
    return _version_path(path, committed[-1]) if committed else None


def _columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def publish_table(df: DataFrame, path: str, format: str = "parquet") -> str:
    """Replace all rows of the published table at ``path`` with ``df``; returns the new version.

    ``format`` is any file format the session can write and read back (Parquet
    by default, or ORC); versions of one table must all use the same format.
    """
    spark = df.sparkSession
    current = current_version(spark, path)
    if current is not None:
        old = _columns(spark.read.format(format).load(current).schema)
        new = _columns(df.schema)
        if old != new:
            raise SchemaDriftError(f"columns differ from the published table at {path}: {old} != {new}")
    versions = _versions(spark, path)
    number = (versions[-1][0] + 1) if versions else 1
    target = _version_path(path, number)
    marked = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    marked.mode("errorifexists").format(format).save(target)
    return target


def read_published(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The current version of a published table."""
    current = current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.format(format).load(current)


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session option for the duration of a block (such as resolving one read)."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def upsert_history(df: DataFrame, path: str, by_snapshot: bool = False, row_group_bytes: int | None = None) -> None:
    """Write snapshots into the history table, replacing each snapshot's earlier rows.

    ``df`` needs ``snapshot_file`` and ``_input_file_date``. Rows are rebalanced on
    the partition columns so that a large snapshot is split over several tasks
    while each task writes few files. With ``by_snapshot`` they come from files that hold
    one snapshot each, so this is so already and nothing is shuffled. A row group is the least that a task reads of a
    file; ``row_group_bytes`` limits its size. Columns that differ from the table's fail the load with the table unchanged.
    """
    spark = df.sparkSession
    if any(name.startswith("snapshot_date=") for name, _ in fs.list_children(spark, path)):
        old = _columns(read_history(spark, path).drop(*HISTORY_PARTITIONS).schema)
        new = _columns(df.drop(*HISTORY_PARTITIONS).schema)
        if old != new:
            raise SchemaDriftError(f"columns differ from the history table at {path}: {old} != {new}")
    out = df.withColumn("snapshot_date", F.to_date("_input_file_date"))
    if not by_snapshot:
        out = out.hint("rebalance", *HISTORY_PARTITIONS)
    options = {"parquet.block.size": str(row_group_bytes)} if row_group_bytes else {}
    (
        out.write.mode("overwrite")
        .options(**options)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*HISTORY_PARTITIONS)
        .parquet(path)
    )


def snapshot_partition(spark: SparkSession, path: str, day: dt.date, name: str) -> str | None:
    """Folder that holds a snapshot's rows in the history table, or None when it has none."""
    folder = f"{path}/snapshot_date={day}"
    children = (child for child, _ in fs.list_children(spark, folder))
    return next((f"{folder}/{c}" for c in children if urllib.parse.unquote(c) == f"snapshot_file={name}"), None)


def empty_partition(spark: SparkSession, path: str, partition: str) -> None:
    """Replace the rows of one partition of the history table with none."""
    schema = read_history(spark, path).drop(*HISTORY_PARTITIONS).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(partition)


def read_history(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """History rows with ``snapshot_file`` as text and ``snapshot_date`` as a date.

    Partition type inference is switched off for the read so that a snapshot
    name that looks like a number keeps its exact text.
    """
    with session_conf(spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"):
        df = spark.read.option("basePath", path).parquet(path)
    df = df.withColumn("snapshot_date", F.to_date("snapshot_date"))
    return df.select(*columns) if columns else df
