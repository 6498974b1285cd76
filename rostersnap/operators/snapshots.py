"""Snapshots held in a table of stored rows, each row tagged with its snapshot name.

The list of snapshots is found with one aggregate over the name column alone
(a columnar scan of one low-cardinality column, combined map-side), and is
collected because it is as small as the number of files. Jobs then filter the
rows by name, which reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.functions.snapshots import name_date, name_date_or_fail
from rostersnap.sources.local import small_table

MAX_SNAPSHOTS = 1_000_000


@dataclass(frozen=True)
class Snapshot:
    name: str
    date: dt.date
    rows: int


def stored_snapshots(
    rows: DataFrame,
    prefix: str | None = "excl",
    name_col: str = "snapshot_file",
    undated: str = "fail",
    max_snapshots: int = MAX_SNAPSHOTS,
) -> list[Snapshot]:
    """Snapshots in ``rows``, ordered by date then name.

    ``undated`` says what to do with a name without a valid date: ``fail`` the
    job naming it, or ``skip`` it.
    """
    files = rows.groupBy(F.col(name_col).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    files = files.filter(F.col("name").isNotNull())
    if prefix is not None:
        files = files.filter(F.col("name").startswith(prefix))
    if undated == "fail":
        files = files.withColumn("date", name_date_or_fail("name", "stored snapshot name"))
    elif undated == "skip":
        files = files.withColumn("date", name_date("name")).filter(F.col("date").isNotNull())
    else:
        raise ValueError(f"undated must be 'fail' or 'skip', not {undated!r}")
    found = files.orderBy("date", "name").limit(max_snapshots + 1).collect()
    if len(found) > max_snapshots:
        raise ValueError(f"more than {max_snapshots} snapshots in one table")
    return [Snapshot(r["name"], r["date"], int(r["rows"])) for r in found]


def newest(snapshots: Sequence[Snapshot]) -> Snapshot:
    if not snapshots:
        raise ValueError("no snapshot matches")
    return snapshots[-1]


def newest_on_or_before(snapshots: Sequence[Snapshot], day: dt.date) -> Snapshot:
    candidates = [s for s in snapshots if s.date <= day]
    if not candidates:
        raise ValueError(f"no snapshot dated on or before {day}")
    return candidates[-1]


def by_name(snapshots: Sequence[Snapshot], name: str) -> Snapshot:
    for s in snapshots:
        if s.name == name:
            return s
    raise ValueError(f"no stored snapshot named {name!r}")


def rows_of(rows: DataFrame, names: str | Sequence[str], name_col: str = "snapshot_file") -> DataFrame:
    """Rows of the named snapshot(s); the filter is pushed into the scan."""
    if isinstance(names, str):
        return rows.filter(F.col(name_col) == names)
    return rows.filter(F.col(name_col).isin(list(names)))


def snapshot_order(spark: SparkSession, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Small table ``(snapshot_file, snapshot_date, seq, next_file)`` of the ordered snapshots.

    Its size is the number of snapshots, counted when they were collected, so
    callers may broadcast it.
    """
    data = []
    for i, s in enumerate(snapshots):
        nxt = snapshots[i + 1].name if i + 1 < len(snapshots) else None
        data.append((s.name, s.date, i, nxt))
    return small_table(spark, data, "snapshot_file string, snapshot_date date, seq int, next_file string")
