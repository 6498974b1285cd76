"""Landing snapshots as dated CSVs under one folder.

Each snapshot is stored as ``<root>/<name>``, a folder of CSV part files with a
header, so the publish job can find it by name and read it back unchanged.

All snapshots of a table are written by a single Spark job partitioned by name
into a hidden staging folder inside ``root``; a ``rebalance`` hint lets adaptive
execution split a very large snapshot over several tasks and pack small ones
together, so no task holds a whole hot snapshot. Each finished folder is then
moved to its final name, which is atomic on HDFS and local disk, so a half-written
snapshot never appears under a final name. A snapshot that already has that name
is first moved to a hidden ``_replaced-...`` folder under ``root`` and stays there,
so a landing that fails never costs the rows of an earlier one.
"""

from __future__ import annotations

import datetime as dt
import urllib.parse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.sources import fs
from rostersnap.sources.csv import READ_OPTIONS, string_schema, write_csv
from rostersnap.sources.local import small_table


def dated_name(prefix: str, day: dt.date | None = None, extension: str = "csv") -> str:
    """``<prefix>_<yyyyMMdd>.<extension>``, dated today by default."""
    day = day or dt.date.today()
    return f"{prefix}_{day:%Y%m%d}.{extension}"


def land_snapshot(df: DataFrame, root: str, name: str) -> str:
    """Store one snapshot's rows as ``<root>/<name>``, replacing an earlier one of that name."""
    spark, root = df.sparkSession, root.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    write_csv(df, staging)
    _commit(spark, staging, root, name)
    return f"{root}/{name}"


def _commit(spark: SparkSession, staged: str, root: str, name: str) -> None:
    """Give a finished folder its final name, setting aside what had that name."""
    target, aside = f"{root}/{name}", f"{root}/_replaced-{uuid.uuid4().hex[:12]}/{name}"
    if not fs.exists(spark, target):
        fs.rename(spark, staged, target)
        return
    fs.rename(spark, target, aside)
    try:
        fs.rename(spark, staged, target)
    except Exception:
        fs.rename(spark, aside, target)
        raise


def land_dated(df: DataFrame, root: str, prefix: str, as_of: dt.date | None = None) -> str:
    """Store a snapshot as ``<root>/<prefix>_<yyyyMMdd>.csv`` dated ``as_of`` (today by default).

    Landing twice on one day replaces that day's snapshot; other days are kept.
    """
    return land_snapshot(df, root, dated_name(prefix, as_of))


def land_snapshots(
    rows: DataFrame,
    root: str,
    name_col: str = "snapshot_file",
    fields: Sequence[str] | None = None,
    compression: str = "none",
) -> list[str]:
    """Store every snapshot in ``rows`` as ``<root>/<snapshot name>``; returns the names.

    ``fields`` (default: every column but ``name_col``) become the header, in that
    order. Snapshots of other names already in ``root`` are kept. ``compression`` is that of
    the part files, such as ``gzip``.
    """
    spark = rows.sparkSession
    root = root.rstrip("/")
    fields = list(fields or [c for c in rows.columns if c != name_col])
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    staged = rows.select(F.col(name_col), *[F.col(f"`{c}`") for c in fields]).hint("rebalance", name_col)
    write_csv(staged, staging, partition_by=[name_col], compression=compression)

    names = []
    marker = f"{name_col}="
    for child, is_dir in fs.list_children(spark, staging):
        if not (is_dir and child.startswith(marker)):
            continue
        name = urllib.parse.unquote(child[len(marker):])
        _commit(spark, f"{staging}/{child}", root, name)
        names.append(name)
    fs.delete_own(spark, staging)
    return sorted(names)


def _is_hidden(part: str) -> bool:
    return part.startswith(("_", "."))


def landed_files(spark: SparkSession, root: str, name: str) -> list[str]:
    """Readable data files of one landed snapshot: non-empty, not hidden, in name order."""
    base = fs.qualify(spark, root).rstrip("/") + "/" + name
    out = []
    for e in fs.list_files(spark, base):
        inner = e.path[len(base):].split("/")[1:]
        if e.size_bytes > 0 and not any(_is_hidden(p) for p in inner):
            out.append(e.path)
    return sorted(out)


def landed_row_counts(spark: SparkSession, root: str, names: Sequence[str], header: Sequence[str]) -> DataFrame:
    """Data rows read back from each landed snapshot, in one scan over all of them.

    Each row's snapshot comes from its source file through a small broadcast
    table of the listed files, so names with any characters map back exactly.
    """
    files = [(f, n) for n in names for f in landed_files(spark, root, n)]
    owners = small_table(spark, [(fs.uri_of(spark, f), n) for f, n in files], "_file string, snapshot_file string")
    df = (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", "true")
        .schema(string_schema(header))
        .csv([f for f, _ in files])
        .select(F.col("_metadata.file_path").alias("_file"))
    )
    counted = df.join(F.broadcast(owners), "_file").groupBy("snapshot_file").agg(F.count(F.lit(1)).alias("row_count"))
    return F.broadcast(owners.select("snapshot_file").distinct()).join(counted, "snapshot_file", "left").select(
        "snapshot_file", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )
