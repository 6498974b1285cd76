"""Snapshot catalog over a landing listing ``(path, size_bytes, modified_at)``.

A landed snapshot is the first path component under the landing root: a plain
file, or a folder of part files whose hidden files and markers belong to it. Its
date is read from its name (see :mod:`rostersnap.functions.snapshots`); file
write times play no part in choosing a snapshot.

The catalog has one row per snapshot, so it is as small as the number of landed
files; the window in :func:`latest_snapshot_as_of` orders it in one task for
that reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostersnap.functions.snapshots import name_date, name_date_or_fail


def _component(root: str) -> F.Column:
    root = root.rstrip("/") + "/"
    rel = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    return F.substring_index(rel, "/", 1)


def snapshot_objects(listing: DataFrame, root: str) -> DataFrame:
    """One row per first path component under ``root``: object count, bytes, last write."""
    root = root.rstrip("/") + "/"
    under = listing.filter(F.col("path").startswith(root))
    return under.groupBy(_component(root).alias("snapshot_name")).agg(
        F.count(F.lit(1)).alias("object_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def snapshot_catalog(listing: DataFrame, root: str, prefix: str) -> DataFrame:
    """Snapshots whose name starts with ``prefix`` (case counts), with the date from the name.

    Columns: ``snapshot_name, snapshot_date, object_count, total_bytes, last_modified``.
    A matching name without a valid date fails the query, naming the entry.
    Zero-byte entries are listed; the extension is not checked.
    """
    objects = snapshot_objects(listing, root).filter(F.col("snapshot_name").startswith(prefix))
    return objects.select(
        "snapshot_name",
        name_date_or_fail("snapshot_name", "landed snapshot").alias("snapshot_date"),
        "object_count",
        "total_bytes",
        "last_modified",
    )


def latest_snapshot(catalog: DataFrame) -> DataFrame:
    """The one snapshot to publish: greatest date, then greatest name; fails if it is empty."""
    top = catalog.orderBy(F.desc("snapshot_date"), F.desc("snapshot_name")).limit(1)
    empty = F.raise_error(F.concat(F.lit("the newest snapshot is empty: "), F.col("snapshot_name")))
    return top.select(
        F.when(F.col("total_bytes") > 0, F.col("snapshot_name")).otherwise(empty.cast("string")).alias("snapshot_name"),
        "snapshot_date",
    )


def latest_snapshot_as_of(catalog: DataFrame, first_month_end: dt.date, last_month_end: dt.date) -> DataFrame:
    """For each month end in the range, the snapshot a run on that day would have chosen.

    Each catalog entry is the choice from its own date until the next entry's
    date, so every entry emits the month ends inside that span and no entry is
    paired with another. Months before the first snapshot have no row.
    """
    order = Window.orderBy("snapshot_date", "snapshot_name")
    spans = catalog.select("snapshot_name", "snapshot_date").withColumn(
        "_next", F.lead("snapshot_date").over(order)
    )
    lo = F.greatest(F.col("snapshot_date"), F.lit(first_month_end))
    hi = F.least(F.coalesce(F.date_sub("_next", 1), F.lit(last_month_end)), F.lit(last_month_end))
    spans = spans.select("snapshot_name", "snapshot_date", lo.alias("_lo"), hi.alias("_hi")).filter(
        F.col("_lo") <= F.col("_hi")
    )
    months = F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("interval 1 month"))
    ends = spans.select("snapshot_name", "snapshot_date", "_lo", "_hi", F.explode(months).alias("_month"))
    ends = ends.withColumn("as_of", F.last_day("_month"))
    ends = ends.filter((F.col("as_of") >= F.col("_lo")) & (F.col("as_of") <= F.col("_hi")))
    return ends.select("as_of", "snapshot_name", "snapshot_date")


def listing_check(listing: DataFrame, root: str, prefix: str) -> DataFrame:
    """Per landed entry: objects, bytes, last write, date, and the problem that would stop a run.

    ``problem`` is ``other_prefix`` when the name does not start with ``prefix``,
    else ``no_date`` when the name has no valid date, else ``empty`` when the
    entry holds zero bytes, else null.
    """
    objects = snapshot_objects(listing, root)
    date = name_date("snapshot_name")
    problem = (
        F.when(~F.col("snapshot_name").startswith(prefix), F.lit("other_prefix"))
        .when(date.isNull(), F.lit("no_date"))
        .when(F.col("total_bytes") == 0, F.lit("empty"))
    )
    return objects.select(
        "snapshot_name",
        "object_count",
        "total_bytes",
        "last_modified",
        date.alias("snapshot_date"),
        problem.alias("problem"),
    )
