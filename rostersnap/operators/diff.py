"""Comparing snapshots as multisets of rows.

A row is the tuple of its raw fields with null read as ``''``, compared exactly.
Counting copies per tuple is an aggregation keyed by the whole tuple, so the
work spreads evenly however skewed single columns are. Where only numbers of tuples are
asked for, the key is the tuple's SHA-256 digest, a fraction of its size in memory, and
the number of tasks follows the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersnap.operators.clean import blank_nulls


#: Rows that a task counts, about; a task holds each distinct one in memory.
TASK_ROWS = 1 << 19


def _cols(names: Sequence[str]) -> list[F.Column]:
    return [F.col(f"`{c}`") for c in names]


def tuple_digest(fields: Sequence[str]) -> F.Column:
    """SHA-256 of a tuple of texts, null read as ``''``; their lengths lead, so no two tuples are written alike."""
    texts = [F.coalesce(c, F.lit("")) for c in _cols(fields)]
    return F.unhex(F.sha2(F.concat(F.concat_ws(",", *[F.octet_length(t).cast("string") for t in texts]), F.lit(";"), *texts), 256))


def tuple_copies(rows: DataFrame, fields: Sequence[str], name_col: str = "snapshot_file", **kept: F.Column) -> DataFrame:
    """``(name, digest, *kept, copies)``: how often each distinct tuple occurs in each snapshot.

    ``kept`` are small values computed from the tuple.
    """
    keyed = rows.select(F.col(name_col), tuple_digest(fields).alias("digest"), *[c.alias(k) for k, c in kept.items()])
    tasks = rows.count() // TASK_ROWS + 1
    return keyed.repartition(tasks, "digest").groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("copies"))


def snapshot_diff(
    rows: DataFrame, old: str, new: str, fields: Sequence[str], name_col: str = "snapshot_file"
) -> DataFrame:
    """Tuples whose copy count differs between ``old`` and ``new``.

    ``change`` is ``added`` when ``new`` holds more copies, else ``removed``;
    ``copies`` is the absolute difference. Old plus added minus removed gives new.
    """
    two = rows.filter(F.col(name_col).isin(old, new))
    blanked = blank_nulls(two.select(F.col(name_col), *_cols(fields)), fields)
    counts = blanked.groupBy(*fields).agg(
        F.sum(F.when(F.col(name_col) == new, 1).otherwise(0)).cast("bigint").alias("_new"),
        F.sum(F.when(F.col(name_col) == old, 1).otherwise(0)).cast("bigint").alias("_old"),
    )
    changed = counts.filter(F.col("_new") != F.col("_old"))
    return changed.select(
        F.when(F.col("_new") > F.col("_old"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *_cols(fields),
        F.abs(F.col("_new") - F.col("_old")).alias("copies"),
    )


def change_counts(
    rows: DataFrame, order: DataFrame, fields: Sequence[str], name_col: str = "snapshot_file"
) -> DataFrame:
    """Rows added and removed by every snapshot against the one before it.

    ``order`` is the small snapshot table ``(snapshot_file, next_file, ...)``.
    Each row counts once for its own snapshot and once, as a "previous" copy,
    for the next snapshot, so one aggregation keyed by ``(snapshot, tuple)``
    yields both counts; no snapshot is paired with another and no tuple is
    compared with another. Output: ``snapshot_file, rows, added, removed`` for
    every snapshot in ``order``; the first one has no previous rows.
    """
    links = F.broadcast(order.select(F.col("snapshot_file").alias("_f"), F.col("next_file").alias("_next")))
    tagged = rows.join(links, F.col(name_col) == F.col("_f"))
    keyed = tagged.select("_f", "_next", tuple_digest(fields).alias("digest"))
    sides = F.array(
        F.struct(F.col("_f").alias("f"), F.lit(1).alias("cur"), F.lit(0).alias("prev")),
        F.struct(F.col("_next").alias("f"), F.lit(0).alias("cur"), F.lit(1).alias("prev")),
    )
    spread = keyed.select("digest", F.explode(sides).alias("_s")).filter(F.col("_s.f").isNotNull())
    per_tuple = spread.groupBy(F.col("_s.f").alias("snapshot_file"), "digest").agg(
        F.sum("_s.cur").alias("cur"), F.sum("_s.prev").alias("prev")
    )
    return per_tuple.groupBy("snapshot_file").agg(
        F.sum("cur").cast("bigint").alias("rows"),
        F.sum(F.greatest(F.col("cur") - F.col("prev"), F.lit(0))).cast("bigint").alias("added"),
        F.sum(F.greatest(F.col("prev") - F.col("cur"), F.lit(0))).cast("bigint").alias("removed"),
    )
