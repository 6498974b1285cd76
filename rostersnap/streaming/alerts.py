"""Alerts on roster members that turn up on the exclusion list as snapshots arrive.

Each micro-batch of raw rows is matched with the roster, and member and exclusion pairs
without an alert so far are added to the alert table. A batch has a partition of its own
there and only looks at the others. If a run stops after writing and before its progress
is recorded, the batch comes again and writes the same partition again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rostersnap.functions.dates import compact_date
from rostersnap.functions.snapshots import name_date
from rostersnap.operators.matching import matches, with_keys
from rostersnap.sources import fs

LOG = logging.getLogger(__name__)
ALERTS = "member_id bigint, EXCLTYPE string, EXCLDATE string, alert_file string, alert_date date, batch bigint"
ALERT_KEY = ["member_id", "EXCLTYPE", "EXCLDATE"]


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts so far, each once."""
    if not fs.exists(spark, table):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(table)


def new_alerts(rows: DataFrame, members: DataFrame) -> DataFrame:
    """One alert per member and exclusion in ``rows``, from the first snapshot by date, then name."""
    names = ["NPI", "LASTNAME", "FIRSTNAME", "DOB", "EXCLTYPE", "EXCLDATE"]
    arrived = F.min(F.struct(name_date("snapshot_file").alias("alert_date"), F.col("snapshot_file").alias("alert_file"))).alias("arrived")
    listed = rows.groupBy(*[F.coalesce(c, F.lit("")).alias(c) for c in names]).agg(arrived)
    parties = with_keys(listed, "LASTNAME", "FIRSTNAME", "LASTNAME").withColumn("born", compact_date("DOB"))
    found = matches(members, parties, ("npi", "name")).select("member_id", "party.EXCLTYPE", "party.EXCLDATE", "party.arrived")
    return found.groupBy(ALERT_KEY).agg(F.min("arrived").alias("arrived")).select(*ALERT_KEY, "arrived.alert_file", "arrived.alert_date")


def written(batch_id: int) -> None:
    """Called when a batch's alerts are in the table and before its progress is recorded."""
    LOG.info("alerts of batch %d are written", batch_id)


def start_alerts(arrivals: DataFrame, members: DataFrame, table: str, checkpoint: str, prefix: str = "excl") -> StreamingQuery:
    """Raise alerts for all rows that have arrived, then stop; run it again after further arrivals.

    ``arrivals`` is a stream of raw rows with their ``snapshot_file``, ``members`` come from
    ``members_with_keys``. ``table`` and ``checkpoint`` belong together.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        known = read_alerts(batch.sparkSession, table).filter(F.col("batch") != batch_id)
        found = new_alerts(batch.filter(F.col("snapshot_file").startswith(prefix)), members).join(known, ALERT_KEY, "left_anti")
        out = found.withColumn("batch", F.lit(batch_id).cast("bigint")).write.partitionBy("batch")
        out.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)
        written(batch_id)

    return arrivals.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
