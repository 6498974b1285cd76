"""Publishing jobs: the clean table of the newest (or a past) snapshot, landing, history."""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.operators import quality
from rostersnap.operators.dates import DEFAULT_DATE_COLUMNS, PARITY_DATE_COLUMNS
from rostersnap.operators.snapshots import by_name, newest, newest_on_or_before, rows_of, stored_snapshots
from rostersnap.plans.ingest import ingest_latest, prepare_history, prepare_stored
from rostersnap.plans.inputs import NAME_COL, NO_NPI, SNAPSHOT_PREFIX, authorities, exclusion_rows, raw_fields
from rostersnap.sources.csv import csv_string_scan as scan
from rostersnap.sources.csv import read_header
from rostersnap.sources.dimension import AUTHORITY_KEY
from rostersnap.sources.guard import publish_if_whole
from rostersnap.sources.landing import land_snapshots as land
from rostersnap.sources.landing import landed_files
from rostersnap.sources.landing import landed_row_counts
from rostersnap.sources.local import small_table
from rostersnap.sources.tables import publish_table, read_history, read_published, upsert_history
from rostersnap.sources.versions import VersionedTable
from rostersnap.sources.workspace import new_work_dir

#: Snapshots that are published one after the other are stored in pieces of this size, so that all tasks share each one.
SHARED_BYTES = 16 << 20


def clean_stored_snapshot(spark: SparkSession, tables_dir: str, name: str, date: dt.date) -> DataFrame:
    """Published rows of one stored snapshot, computed from the stored rows directly."""
    rows = exclusion_rows(spark, tables_dir)
    raw = rows_of(rows, name).select(*[F.col(f"`{c}`") for c in raw_fields(rows)])
    return prepare_stored(raw, authorities(spark, tables_dir), date, DEFAULT_DATE_COLUMNS)


def clean_latest_snapshot(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """The publish job's result from the stored rows: newest snapshot cleaned, enriched, stamped."""
    top = newest(stored_snapshots(exclusion_rows(spark, tables_dir), prefix))
    return clean_stored_snapshot(spark, tables_dir, top.name, top.date)


def exclusions_as_of_date(
    spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2023, 6, 30), prefix: str = SNAPSHOT_PREFIX
) -> DataFrame:
    """The published table as it looked on ``as_of``: the newest snapshot dated on or before it."""
    chosen = newest_on_or_before(stored_snapshots(exclusion_rows(spark, tables_dir), prefix), as_of)
    return clean_stored_snapshot(spark, tables_dir, chosen.name, chosen.date)


def land_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every stored snapshot as a dated CSV and count the rows read back from each."""
    rows = exclusion_rows(spark, tables_dir)
    root = f"{new_work_dir(spark, 'landing')}/landing"
    names = land(rows, root, NAME_COL)
    return landed_row_counts(spark, root, names, raw_fields(rows))


def csv_string_scan(spark: SparkSession, tables_dir: str, name: str = "excl_r_20241215.csv") -> DataFrame:
    """Land one stored snapshot, then read it back with every field as text."""
    rows = exclusion_rows(spark, tables_dir)
    root = f"{new_work_dir(spark, 'scan')}/landing"
    land(rows_of(rows, name), root, NAME_COL)
    files = landed_files(spark, root, name)
    header = read_header(spark, files[0])
    return scan(spark, files, header)


def _ingest_all(spark: SparkSession, tables_dir: str, date_columns: tuple[str, ...], prefix: str) -> DataFrame:
    work = new_work_dir(spark, "ingest")
    land(exclusion_rows(spark, tables_dir), f"{work}/landing", NAME_COL)
    return ingest_latest(
        spark, f"{work}/landing", prefix, authorities(spark, tables_dir), date_columns, table=f"{work}/published"
    )


def ingest_latest_exclusions(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Land every snapshot, then publish the newest one and read the published table back."""
    return _ingest_all(spark, tables_dir, DEFAULT_DATE_COLUMNS, prefix)


def ingest_latest_exclusions_parity(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """The publish job in the preset that also parses the waiver-state column as a date."""
    return _ingest_all(spark, tables_dir, PARITY_DATE_COLUMNS, prefix)


def publish_exclusions_table(
    spark: SparkSession, tables_dir: str, first: str = "excl_20241115.csv", prefix: str = SNAPSHOT_PREFIX
) -> DataFrame:
    """Publish an older snapshot, then the newest one over it; read the table back."""
    snaps = stored_snapshots(exclusion_rows(spark, tables_dir), prefix)
    older, top = by_name(snaps, first), newest(snaps)
    table = f"{new_work_dir(spark, 'publish')}/published"
    publish_table(clean_stored_snapshot(spark, tables_dir, older.name, older.date), table)
    publish_table(clean_stored_snapshot(spark, tables_dir, top.name, top.date), table)
    return read_published(spark, table)



def history_rows(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Every row of every dated snapshot, cleaned, enriched and stamped with its own date."""
    rows = exclusion_rows(spark, tables_dir)
    dated = [s.name for s in stored_snapshots(rows, prefix, undated="skip")]
    return prepare_history(rows_of(rows, dated), authorities(spark, tables_dir), NAME_COL)


def snapshot_history_backfill(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX, path: str | None = None) -> DataFrame:
    """Load all dated snapshots into the history table at ``path`` (by default a new one), by snapshot; read it back.

    The rows of a snapshot replace its earlier ones, so a run may be repeated after a stop.
    """
    history = history_rows(spark, tables_dir, prefix)
    path = path or f"{new_work_dir(spark, 'history')}/history"
    upsert_history(history, path)
    return read_history(spark, path, history.columns)


def published_table_versions(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX, name: str | None = None) -> DataFrame:
    """Publish every snapshot in turn under one table name; describe the versions still stored.

    All snapshots are cleaned and enriched in one pass, and each is then published from its own partition.
    """
    history = history_rows(spark, tables_dir, prefix)
    work = new_work_dir(spark, "versions")
    upsert_history(history, f"{work}/history", row_group_bytes=SHARED_BYTES)
    stored = read_history(spark, f"{work}/history")
    table = VersionedTable(spark, name or f"exclusions_{work.rpartition('-')[2]}")
    for snapshot in stored_snapshots(exclusion_rows(spark, tables_dir), prefix):
        rows = stored.filter((F.col("snapshot_date") == F.lit(snapshot.date)) & (F.col(NAME_COL) == snapshot.name))
        table.publish(rows.select(*[c for c in history.columns if c != NAME_COL]), snapshot.name)
    versions = table.versions()
    found = [
        spark.table(version.table).agg(
            F.lit(version.source).alias(NAME_COL),
            F.to_date(F.max("_input_file_date")).alias("snapshot_date"),
            F.count("*").alias("rows"),
            F.count("ssa_num").alias("matched_rows"),
            F.lit(version == versions[-1]).alias("current"),
        )
        for version in versions
    ]
    return reduce(DataFrame.union, found)


def guarded_publish(spark: SparkSession, arrivals: DataFrame, names: list[str], dim: DataFrame, name: str | None = None) -> DataFrame:
    """Publish the snapshots ``names`` in turn from raw rows, refusing broken downloads; one row per arrival.

    A snapshot without rows, or without over a tenth of the provider numbers last published, is refused. The last two
    columns describe the published table after each arrival. ``name`` is the table's, by default a new one.
    """
    work = new_work_dir(spark, "guarded")
    history = prepare_history(rows_of(arrivals, names), dim, NAME_COL)
    upsert_history(history, f"{work}/history", row_group_bytes=SHARED_BYTES)
    stored = read_history(spark, f"{work}/history", history.columns)
    table, log, shown = VersionedTable(spark, name or f"exclusions_{work.rpartition('-')[2]}"), [], None
    for snapshot in names:
        decision = publish_if_whole(table, rows_of(stored, snapshot).drop(NAME_COL), snapshot, "npi", NO_NPI)
        if decision.accepted or (shown is None and table.versions()):
            shown = spark.table(table.name).agg(F.to_date(F.max("_input_file_date")), F.count("*")).first()
        log.append((snapshot, *astuple(decision), *(shown or (None, None))))
    return small_table(
        spark, log, "snapshot_file string, compared_with string, known_npis bigint, missing_npis bigint, accepted boolean, published_date date, published_rows bigint"
    )


def minimum_term_check(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Exclusions of the newest snapshot whose authority states a term in years, and whether it has passed.

    29 February becomes 28 February where the last year has none; a term that ends after the year 9999 never passes.
    """
    years = F.regexp_extract("excl_description", r"(?i)(?:term|period): ([0-9]+) year", 1)
    stated = clean_latest_snapshot(spark, tables_dir, prefix).withColumn("term_years", years.try_cast("int"))
    last_year = F.year("excldate") + F.col("term_years").cast("bigint")
    ended = stated.filter("excldate is not null and term_years is not null").withColumn(
        "earliest_end", F.when(last_year <= 9999, F.add_months("excldate", F.when(last_year <= 9999, F.col("term_years")) * 12))
    )
    passed = F.coalesce(F.col("earliest_end") <= F.to_date("_input_file_date"), F.lit(False)).alias("passed")
    names = ["npi", "lastname", "firstname", "busname", "excltype", "ssa_num", "excldate", "term_years", "earliest_end"]
    return ended.select(*names, passed)


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Split the newest snapshot into published rows and quarantined rows with reasons.

    Rows without a reason are cleaned, enriched, stamped and published; the
    others go, raw and with their reasons, to a quarantine table. Both tables
    are written, the row counts are checked to add up to the snapshot, and the
    quarantine table is returned.
    """
    rows = exclusion_rows(spark, tables_dir)
    top = newest(stored_snapshots(rows, prefix))
    fields = raw_fields(rows)
    dim = authorities(spark, tables_dir)
    clean, quarantined = quality.quarantine_split(
        rows_of(rows, top.name), fields, dim, AUTHORITY_KEY, "EXCLTYPE", "EXCLDATE", ["DOB", "REINDATE", "WAIVERDATE"]
    )
    work = new_work_dir(spark, "quarantine")
    publish_table(prepare_stored(clean, dim, top.date, DEFAULT_DATE_COLUMNS), f"{work}/published")
    publish_table(quarantined, f"{work}/quarantine")
    published = read_published(spark, f"{work}/published").count()
    quarantined = read_published(spark, f"{work}/quarantine")
    if published + quarantined.count() != top.rows:
        raise RuntimeError(f"published and quarantined rows do not add up to the {top.rows} rows of {top.name}")
    return quarantined


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "clean_latest_snapshot",
    "exclusions_as_of_date",
    "land_snapshots",
    "csv_string_scan",
    "ingest_latest_exclusions",
    "ingest_latest_exclusions_parity",
    "publish_exclusions_table",
    "published_table_versions",
    "minimum_term_check",
    "snapshot_history_backfill",
    "quarantine_invalid_rows",
)
