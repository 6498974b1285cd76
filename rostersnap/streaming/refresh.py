"""Keeping the published table on the newest snapshot while files keep arriving.

The stream watches the landing folder for new files of snapshots with the given
prefix (a file source over ``<root>/<prefix>*`` that reads only file metadata,
never contents). Each micro-batch names the snapshots that arrived; the newest
of them by date, then name, is published only if it is newer than the snapshot
published so far, so a late old file never replaces a newer one. A snapshot is
always read whole from its landed folder, not from the files of one batch.

Progress is checkpointed by Structured Streaming, so a restarted stream neither
skips nor repeats an arrival. The publish log records which snapshot each batch
published; a batch replayed after a crash finds its own entry and does nothing,
and a batch that published but crashed before logging publishes the same
snapshot again, which leaves the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rostersnap.functions.snapshots import name_date
from rostersnap.operators.clean import clean_roster
from rostersnap.operators.dates import DEFAULT_DATE_COLUMNS
from rostersnap.plans.ingest import ChosenSnapshot, enrich_and_stamp, read_snapshot
from rostersnap.sources.landing import landed_files
from rostersnap.sources import fs
from rostersnap.sources.listing import landing_root
from rostersnap.sources.tables import publish_table
from rostersnap.sources.local import small_table

#: Snapshots count by the date in their name, so files with an old write time must not be skipped.
MAX_FILE_AGE = "36500d"
ARRIVAL_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
PUBLISH_LOG_SCHEMA = "batch_id bigint, snapshot_name string, snapshot_date date"


def published_so_far(spark: SparkSession, log_path: str) -> list[tuple]:
    if not fs.exists(spark, log_path):
        return []
    return [tuple(r) for r in spark.read.schema(PUBLISH_LOG_SCHEMA).parquet(log_path).collect()]


def _newest_arrival(batch: DataFrame, qroot: str, prefix: str) -> tuple[dt.date, str] | None:
    rel = F.substring(F.col("path"), len(qroot) + 1, 1 << 30)
    names = batch.select(F.substring_index(rel, "/", 1).alias("n")).distinct()
    dated = names.filter(F.col("n").startswith(prefix)).select("n", name_date("n").alias("d")).filter("d is not null")
    top = dated.orderBy(F.desc("d"), F.desc("n")).limit(1).collect()
    return (top[0]["d"], top[0]["n"]) if top else None


def start_refresh(
    spark: SparkSession,
    root: str,
    prefix: str,
    dim: DataFrame,
    table: str,
    checkpoint: str,
    date_columns: Sequence[str] = DEFAULT_DATE_COLUMNS,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has arrived and stops."""
    qroot = landing_root(spark, root)
    log_path = f"{checkpoint.rstrip('/')}_published"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        log = published_so_far(spark, log_path)
        if any(b == batch_id for b, _, _ in log):
            return
        arrived = _newest_arrival(batch, qroot, prefix)
        if arrived is None:
            return
        current = max(((d, n) for _, n, d in log), default=None)
        if current is not None and arrived <= current:
            return
        day, name = arrived
        files = landed_files(spark, root, name)
        if not files:
            return
        rows = read_snapshot(spark, ChosenSnapshot(name, day, files))
        publish_table(enrich_and_stamp(clean_roster(rows, date_columns), dim, day), table)
        small_table(spark, [(batch_id, name, day)], PUBLISH_LOG_SCHEMA).write.mode("append").parquet(log_path)

    arrivals = (
        spark.readStream.format("binaryFile")
        .schema(ARRIVAL_SCHEMA)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(f"{root.rstrip('/')}/{prefix}*")
        .select("path")
    )
    writer = arrivals.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
