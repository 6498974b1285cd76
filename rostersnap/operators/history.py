"""Histories built from the ordered snapshots: validity intervals and first/last sightings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostersnap.operators.clean import blank_nulls

INTERVAL_COLUMNS = ("valid_from", "valid_to", "snapshots")


def _cols(names: Sequence[str]) -> list[F.Column]:
    return [F.col(f"`{c}`") for c in names]


def validity_intervals(
    rows: DataFrame,
    order: DataFrame,
    fields: Sequence[str],
    name_col: str = "snapshot_file",
    closing_col: str | None = None,
) -> DataFrame:
    """Each maximal run of consecutive snapshots that lists a distinct row.

    ``order`` is the small snapshot table ``(snapshot_file, snapshot_date, seq)``.
    Runs are found as gaps and islands: within one tuple, ``seq`` minus its rank
    is constant along a run. Rows are shuffled once, by a 64-bit hash of the
    tuple; the window then holds one tuple's sightings, at most one per
    snapshot, however skewed any single column is. The hash leads the window's
    keys (the exact fields follow it), so sorting compares one number instead
    of every text column. ``valid_to`` is the date of the first snapshot after
    the run, null when the run reaches the last snapshot. ``closing_col``, when
    given, adds the name of that closing snapshot.
    """
    seqs = F.broadcast(order.select(F.col("snapshot_file").alias("_f"), "seq"))
    tagged = rows.join(seqs, F.col(name_col) == F.col("_f"))
    blanked = blank_nulls(tagged.select(*_cols(fields), "seq"), fields)
    hashed = blanked.withColumn("_h", F.xxhash64(*_cols(fields)))
    present = hashed.repartition("_h").distinct()
    run = F.col("seq") - F.row_number().over(Window.partitionBy("_h", *_cols(fields)).orderBy("seq"))
    runs = present.withColumn("_run", run).groupBy("_h", *fields, "_run").agg(
        F.min("seq").alias("_first"), F.max("seq").alias("_last"), F.count(F.lit(1)).alias("snapshots")
    )
    dates = F.broadcast(
        order.select(F.col("seq").alias("_s"), F.col("snapshot_date").alias("_d"), F.col("snapshot_file").alias("_n"))
    )
    starts = dates.select(F.col("_s").alias("_fs"), F.col("_d").alias("valid_from"))
    ends = dates.select((F.col("_s") - 1).alias("_ls"), F.col("_d").alias("valid_to"), F.col("_n").alias("_closing"))
    out = runs.join(starts, F.col("_first") == F.col("_fs")).join(ends, F.col("_last") == F.col("_ls"), "left")
    extra = [F.col("_closing").alias(closing_col)] if closing_col else []
    return out.select(*_cols(fields), "valid_from", "valid_to", F.col("snapshots").cast("bigint"), *extra)


def merge_snapshot_into_intervals(
    intervals: DataFrame, snapshot_rows: DataFrame, snapshot_date, fields: Sequence[str]
) -> DataFrame:
    """Fold the next snapshot into an interval table, closing runs that end.

    Open runs (``valid_to`` null) whose row is listed again stay open and count
    one more snapshot; open runs whose row is gone close at ``snapshot_date``;
    listed rows without an open run start a new one. Closed runs pass through.
    """
    closed = intervals.filter(F.col("valid_to").isNotNull())
    open_runs = intervals.filter(F.col("valid_to").isNull()).withColumn("_open", F.lit(True))
    listed = blank_nulls(snapshot_rows.select(*_cols(fields)), fields).distinct().withColumn("_listed", F.lit(True))
    day = F.lit(snapshot_date).cast("date")
    keyed_open = open_runs.withColumn("_h", F.xxhash64(*_cols(fields)))
    keyed_listed = listed.withColumn("_h", F.xxhash64(*_cols(fields)))
    both = keyed_open.join(keyed_listed, ["_h", *fields], "full_outer")
    merged = both.select(
        *_cols(fields),
        F.when(F.col("_open").isNull(), day).otherwise(F.col("valid_from")).alias("valid_from"),
        F.when(F.col("_open") & F.col("_listed").isNull(), day).cast("date").alias("valid_to"),
        F.when(F.col("_open").isNull(), F.lit(1))
        .when(F.col("_listed").isNull(), F.col("snapshots"))
        .otherwise(F.col("snapshots") + 1)
        .cast("bigint")
        .alias("snapshots"),
    )
    return closed.unionByName(merged)


def first_last_seen(
    rows: DataFrame, order: DataFrame, key: str, latest: str, name_col: str = "snapshot_file"
) -> DataFrame:
    """Per key value: first and last snapshot date, number of snapshots, whether ``latest`` has it.

    Keys are first reduced to one row per (key, snapshot), combined map-side, so
    a key's repeats inside a file never travel.
    """
    dates = F.broadcast(order.select(F.col("snapshot_file").alias("_f"), F.col("snapshot_date").alias("_d")))
    tagged = rows.select(F.col(f"`{key}`").alias("_k"), F.col(name_col)).join(dates, F.col(name_col) == F.col("_f"))
    per_file = tagged.select("_k", "_f", "_d").distinct()
    return per_file.groupBy(F.col("_k").alias(key)).agg(
        F.min("_d").alias("first_seen"),
        F.max("_d").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.max(F.col("_f") == F.lit(latest)).alias("in_latest"),
    )
