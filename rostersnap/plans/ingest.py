"""The publish job: newest landed snapshot to one clean, enriched, stamped table.

Steps, each a DataFrame function:

1. list the landing folder and build the snapshot catalog for a name prefix;
2. choose the newest snapshot by the date in its name (ties: greater name);
3. read its header, derive the published names and fail on collisions;
4. read every field as text (blanks stay ``''``), failing on ragged rows;
5. parse the date columns, left-join the authority lookup, stamp the date;
6. publish, replacing the table whole.

Only the catalog's single chosen row reaches the driver. The roster itself flows
through one plan: CSV scan, projection, broadcast hash join with the lookup and
the Parquet write, with no shuffle of roster rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.operators.catalog import latest_snapshot, snapshot_catalog
from rostersnap.operators.clean import clean_roster
from rostersnap.operators.dates import DEFAULT_DATE_COLUMNS
from rostersnap.operators.lookup import lookup_enrich
from rostersnap.operators.provenance import stamp_from_name, stamp_provenance
from rostersnap.sources import fs
from rostersnap.sources.csv import cleaned_names, csv_string_scan, read_header
from rostersnap.sources.dimension import AUTHORITY_COLUMNS, AUTHORITY_KEY
from rostersnap.sources.landing import landed_files
from rostersnap.sources.listing import landing_root, list_landing
from rostersnap.sources.tables import publish_table, read_published
from rostersnap.sources.local import small_table


class SnapshotError(ValueError):
    """The landing folder has no usable snapshot."""


@dataclass(frozen=True)
class ChosenSnapshot:
    name: str
    date: dt.date
    data_files: list[str]


def landing_catalog(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Snapshots landed under ``root`` whose names start with ``prefix``, with their dates and sizes."""
    return snapshot_catalog(list_landing(spark, root), landing_root(spark, root), prefix)


def choose_latest(spark: SparkSession, root: str, prefix: str) -> ChosenSnapshot:
    """The newest snapshot under ``root`` for ``prefix``, with its readable data files."""
    top = latest_snapshot(landing_catalog(spark, root, prefix)).collect()
    if not top:
        raise SnapshotError(f"no snapshot under {root} matches the prefix {prefix!r}")
    name, date = top[0]["snapshot_name"], top[0]["snapshot_date"]
    files = landed_files(spark, root, name)
    if not files:
        raise SnapshotError(f"the newest snapshot {name} holds no data files")
    return ChosenSnapshot(name, date, files)


def enrich_and_stamp(
    cleaned: DataFrame, dim: DataFrame, snapshot_date: dt.date | None = None, name_col: str | None = None
) -> DataFrame:
    """Join the authority attributes and stamp the snapshot date (fixed or read per row)."""
    enriched = lookup_enrich(cleaned, dim, on=AUTHORITY_KEY, attributes=AUTHORITY_COLUMNS)
    if snapshot_date is not None:
        return stamp_provenance(enriched, snapshot_date)
    if name_col is None:
        raise ValueError("give a snapshot date or the column holding snapshot names")
    return stamp_from_name(enriched, name_col)


def prepare_stored(
    raw: DataFrame,
    dim: DataFrame,
    snapshot_date: dt.date,
    date_columns: Sequence[str] = DEFAULT_DATE_COLUMNS,
) -> DataFrame:
    """Published rows of one snapshot held as stored raw rows (raw columns only)."""
    return enrich_and_stamp(clean_roster(raw, date_columns), dim, snapshot_date)


def prepare_history(
    raw: DataFrame,
    dim: DataFrame,
    name_col: str = "snapshot_file",
    date_columns: Sequence[str] = DEFAULT_DATE_COLUMNS,
) -> DataFrame:
    """Published rows of many snapshots, each stamped with its own date; the name column leads."""
    cleaned = clean_roster(raw, date_columns, keep=(name_col,))
    return enrich_and_stamp(cleaned, dim, name_col=name_col)


def read_snapshot(spark: SparkSession, chosen: ChosenSnapshot, multiline: bool = True) -> DataFrame:
    """The chosen snapshot's rows under their published names, every field as text."""
    header = read_header(spark, chosen.data_files[0], multiline)
    names = cleaned_names(header)
    raw = csv_string_scan(spark, chosen.data_files, header, multiline)
    return raw.toDF(*names)


def ingest_latest(
    spark: SparkSession,
    root: str,
    prefix: str,
    dim: DataFrame,
    date_columns: Sequence[str] = DEFAULT_DATE_COLUMNS,
    table: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Clean, enrich and stamp the newest snapshot; publish it when ``table`` is given.

    Returns the published table read back when publishing, else the lazy result.
    """
    chosen = choose_latest(spark, root, prefix)
    rows = read_snapshot(spark, chosen, multiline)
    if not rows.columns:
        raise SnapshotError(f"the newest snapshot {chosen.name} has no columns")
    if rows.isEmpty():
        raise SnapshotError(f"the newest snapshot {chosen.name} has no rows")
    result = enrich_and_stamp(clean_roster(rows, date_columns), dim, chosen.date)
    if table is None:
        return result
    publish_table(result, table)
    return read_published(spark, table)


def read_landed(
    spark: SparkSession, root: str, snapshots: Sequence[ChosenSnapshot], name_col: str = "snapshot_file", multiline: bool = True
) -> DataFrame:
    """Raw rows of several landed snapshots in one scan, each tagged with its snapshot name.

    Every file's header is checked during the scan. The snapshot of a row comes
    from its source file through a small broadcast table of the listed files,
    whose size is the number of files just listed.
    """
    snapshots = [s for s in snapshots if s.data_files]
    if not snapshots:
        raise SnapshotError("no snapshot to read")
    header = read_header(spark, snapshots[0].data_files[0], multiline)
    files = [(fs.uri_of(spark, f), s.name) for s in snapshots for f in s.data_files]
    owners = small_table(spark, files, f"_file string, {name_col} string")
    raw = csv_string_scan(spark, [f for s in snapshots for f in s.data_files], header, multiline, path_col="_file")
    return raw.join(F.broadcast(owners), "_file").select(name_col, *[F.col(f"`{c}`") for c in header])
