"""Keeping the history table current, one run per arrival, safe to stop and rerun.

A run lists the landing folder, compares the dated snapshots with the load log,
reads only the snapshots not loaded yet (or landed again since: a changed size
or write time counts as a new arrival), writes them into the history table by
dynamic partition overwrite, and only then appends them to the load log.

A run stopped before its write commits leaves the history untouched; one stopped
after the write but before the log append loads the same snapshots again on the
next run, and the partition overwrite replaces their rows instead of adding to
them. Either way the table ends up as if every run had finished.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersnap.operators.dates import DEFAULT_DATE_COLUMNS
from rostersnap.operators.catalog import listing_check
from rostersnap.plans.ingest import ChosenSnapshot, prepare_history, read_landed
from rostersnap.sources.landing import landed_files
from rostersnap.sources import fs
from rostersnap.sources.listing import landing_root, list_landing
from rostersnap.sources.tables import empty_partition, snapshot_partition, upsert_history
from rostersnap.sources.local import small_table

LOG_SCHEMA = "snapshot_file string, snapshot_date date, total_bytes bigint, last_modified timestamp, loaded_at timestamp"


def loaded_snapshots(spark: SparkSession, log_path: str) -> DataFrame:
    """The load log: one row per snapshot load that completed."""
    if not fs.exists(spark, log_path):
        return small_table(spark, [], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def pending_snapshots(spark: SparkSession, root: str, prefix: str, log_path: str) -> list[dict]:
    """Dated landed snapshots, empty ones included, that aren't in the load log with the same size and write time."""
    catalog = listing_check(list_landing(spark, root), landing_root(spark, root), prefix)
    fresh = catalog.filter("problem is null or problem = 'empty'").join(
        loaded_snapshots(spark, log_path).select(
            F.col("snapshot_file").alias("snapshot_name"), "total_bytes", "last_modified"
        ),
        ["snapshot_name", "total_bytes", "last_modified"],
        "left_anti",
    )
    found = fresh.orderBy("snapshot_date", "snapshot_name").collect()
    return [r.asDict() for r in found]


def load_snapshots(
    spark: SparkSession,
    root: str,
    pending: Sequence[dict],
    dim: DataFrame,
    history_path: str,
    date_columns: Sequence[str] = DEFAULT_DATE_COLUMNS,
) -> None:
    """Clean, enrich and stamp the pending snapshots and upsert them into the history table.

    A snapshot landed again without rows loses its earlier rows.
    """
    chosen = [
        ChosenSnapshot(p["snapshot_name"], p["snapshot_date"], landed_files(spark, root, p["snapshot_name"]))
        for p in pending
    ]
    partitions = {c.name: snapshot_partition(spark, history_path, c.date, c.name) for c in chosen}
    again = [c for c in chosen if partitions[c.name]]
    filled = set()
    if readable := [c for c in again if c.data_files]:
        filled = {r[0] for r in read_landed(spark, root, readable).select("snapshot_file").distinct().collect()}
    if any(c.data_files for c in chosen):
        landed = prepare_history(read_landed(spark, root, chosen), dim, "snapshot_file", date_columns)
        upsert_history(landed, history_path, by_snapshot=True)
    for c in again:
        if c.name not in filled:
            empty_partition(spark, history_path, partitions[c.name])


def record_loaded(spark: SparkSession, pending: Sequence[dict], log_path: str) -> None:
    """Append the loaded snapshots to the load log (after their rows are committed)."""
    now = dt.datetime.now(dt.UTC)
    rows = [
        (p["snapshot_name"], p["snapshot_date"], p["total_bytes"], p["last_modified"], now) for p in pending
    ]
    small_table(spark, rows, LOG_SCHEMA).write.mode("append").parquet(log_path)


def incremental_ingest(
    spark: SparkSession,
    root: str,
    prefix: str,
    dim: DataFrame,
    history_path: str,
    log_path: str,
    date_columns: Sequence[str] = DEFAULT_DATE_COLUMNS,
) -> list[str]:
    """One run: load every snapshot that arrived since the last finished run; returns their names."""
    pending = pending_snapshots(spark, root, prefix, log_path)
    if not pending:
        return []
    load_snapshots(spark, root, pending, dim, history_path, date_columns)
    record_loaded(spark, pending, log_path)
    return [p["snapshot_name"] for p in pending]
