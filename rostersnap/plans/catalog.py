"""Jobs over a landing listing: which snapshots exist, which one a run would publish."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rostersnap.operators import catalog as cat
from rostersnap.plans.inputs import LANDING_ROOT, SNAPSHOT_PREFIX, listing


class NoSnapshotError(ValueError):
    """No landed entry matches the prefix."""


def _catalog(spark: SparkSession, tables_dir: str, prefix: str, root: str) -> DataFrame:
    catalog = cat.snapshot_catalog(listing(spark, tables_dir), root, prefix)
    if catalog.isEmpty():
        raise NoSnapshotError(f"no landed entry starts with {prefix!r}")
    return catalog


def snapshot_catalog(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX, root: str = LANDING_ROOT) -> DataFrame:
    """Dated snapshots in the landing folder for a prefix, with the date read from each name."""
    return _catalog(spark, tables_dir, prefix, root).select("snapshot_name", "snapshot_date")


def latest_snapshot(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX, root: str = LANDING_ROOT) -> DataFrame:
    """The single snapshot a publish run would choose; fails if it holds zero bytes."""
    return cat.latest_snapshot(_catalog(spark, tables_dir, prefix, root))


def latest_snapshot_as_of(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = SNAPSHOT_PREFIX,
    first_month_end: dt.date = dt.date(2021, 12, 31),
    last_month_end: dt.date = dt.date(2025, 1, 31),
    root: str = LANDING_ROOT,
) -> DataFrame:
    """For every month end in the range, the snapshot a run on that day would have chosen."""
    return cat.latest_snapshot_as_of(_catalog(spark, tables_dir, prefix, root), first_month_end, last_month_end)


def snapshot_listing_check(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX, root: str = LANDING_ROOT) -> DataFrame:
    """Pre-run check of every landed entry: objects, bytes, last write, date and problem."""
    return cat.listing_check(listing(spark, tables_dir), root, prefix)


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "snapshot_catalog",
    "latest_snapshot",
    "latest_snapshot_as_of",
    "snapshot_listing_check",
)
