"""Jobs that follow the whole run of snapshots: drifting columns and how long exclusions last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostersnap.functions.dates import compact_date
from rostersnap.operators.drift import column_profiles
from rostersnap.operators.lookup import lookup_enrich
from rostersnap.operators.snapshots import snapshot_order, stored_snapshots
from rostersnap.operators.survival import life_table
from rostersnap.plans.inputs import NAME_COL, SNAPSHOT_PREFIX, authorities, exclusion_rows, raw_fields, valid_npi
from rostersnap.sources.dimension import AUTHORITY_KEY


def column_drift_report(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per snapshot and raw column: filled rows, distinct values, values never seen before and the longest one.

    A jump of ``new_values`` or ``max_length`` shows that the publisher changed a format or a code.
    """
    rows = exclusion_rows(spark, tables_dir)
    order = snapshot_order(spark, stored_snapshots(rows, prefix))
    return column_profiles(rows, raw_fields(rows), order, NAME_COL)


def exclusion_life_table(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per legal authority and full year since exclusions took effect: how many were listed, for how long, and removed.

    An exclusion is a provider number with an effective date. It is listed from the first snapshot with it until the
    day before the one after the last; gaps count as listed. Those that the newest snapshot still lists are observed
    up to it and not removed. Each counts under every authority of its last rows, unmatched keys together under null.
    """
    rows = exclusion_rows(spark, tables_dir)
    order = snapshot_order(spark, stored_snapshots(rows, prefix)).select(NAME_COL, "seq", "snapshot_date")
    listed = rows.filter(valid_npi()).select(
        "NPI", compact_date("EXCLDATE").alias("born"), F.coalesce("EXCLTYPE", F.lit("")).alias("excltype"), NAME_COL
    )
    spans = listed.filter("born is not null").join(F.broadcast(order), NAME_COL).groupBy("NPI", "born", "excltype").agg(
        F.min("seq").alias("first"), F.max("seq").alias("last")
    )
    exclusion = Window.partitionBy("NPI", "born")
    whole = spans.withColumns({"start": F.min("first").over(exclusion), "seq": F.max("last").over(exclusion)}).filter("last = seq")
    following = F.lead("snapshot_date").over(Window.orderBy("seq"))
    ends = order.select("seq", F.date_sub(F.coalesce(following, "snapshot_date"), 1).alias("last_day"), following.isNotNull().alias("ended"))
    starts = order.select(F.col("seq").alias("start"), F.col("snapshot_date").alias("first_day"))
    dated = whole.join(F.broadcast(starts), "start").join(F.broadcast(ends), "seq")
    named = lookup_enrich(dated, authorities(spark, tables_dir), AUTHORITY_KEY, ["ssa_num"])
    lives = named.select("NPI", "ssa_num", "born", "first_day", "last_day", "ended").distinct()
    return life_table(lives, "ssa_num").withColumnsRenamed({"lives": "exclusions", "days": "listed_days", "ends": "removals"})


# Jobs of this module that take (spark, tables_dir).
JOBS = ("column_drift_report", "exclusion_life_table")
