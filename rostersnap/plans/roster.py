"""Jobs that hold an outside roster of staff and vendors against the exclusion list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostersnap.functions.dates import compact_date
from rostersnap.operators.matching import LISTED, listed_parties, matches, members_with_keys, with_keys
from rostersnap.operators.snapshots import newest, rows_of, snapshot_order, stored_snapshots
from rostersnap.plans.inputs import NAME_COL, SNAPSHOT_PREFIX, exclusion_rows, read_table
from rostersnap.sources.workspace import new_work_dir


def roster_screening(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Every listed party of the newest snapshot that a roster member matches, with the strongest evidence."""
    rows = exclusion_rows(spark, tables_dir)
    parties = listed_parties(rows_of(rows, newest(stored_snapshots(rows, prefix)).name))
    members = members_with_keys(read_table(spark, tables_dir, "outside_roster"))
    return matches(members, parties).select("member_id", *[F.col(f"party.{c}") for c in LISTED], "basis")


def exposed_periods(exclusions: DataFrame, members: DataFrame) -> DataFrame:
    """``(member_id, first_day, last_day, exposed_days)``: days under an exclusion within an engagement.

    ``exclusions`` are ``(member_id, since, until)``, ``members`` ``(member_id, start_date, end_date)``, all days
    included. Exclusions that overlap are joined first, so no day counts twice.
    """
    earlier = Window.partitionBy("member_id").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("since") > F.max("until").over(earlier), F.lit(True))
    through = Window.partitionBy("member_id").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, 0)
    marked = exclusions.filter("since <= until").withColumn("starts", starts)
    runs = marked.withColumn("run", F.count_if("starts").over(through)).groupBy("member_id", "run").agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )
    first, last = F.greatest("since", "start_date"), F.least("until", "end_date")
    cut = runs.join(members, "member_id").select("member_id", first.alias("first"), last.alias("last")).filter("first <= last")
    days = F.sum(F.datediff("last", "first") + 1).cast("bigint")
    return cut.groupBy("member_id").agg(F.min("first").alias("first_day"), F.max("last").alias("last_day"), days.alias("exposed_days"))


def member_listings(spark: SparkSession, tables_dir: str, order: DataFrame) -> DataFrame:
    """``(member_id, since, seqs)``: the snapshots that list a roster member, per exclusion date (null if none is valid).

    The rows of all snapshots are reduced to one per party and exclusion before names are folded. ``seqs`` holds at
    most one number per snapshot.
    """
    rows = exclusion_rows(spark, tables_dir)
    seen = rows.join(F.broadcast(order.select(NAME_COL, "seq")), NAME_COL).withColumn("since", compact_date("EXCLDATE"))
    names = ["NPI", "LASTNAME", "FIRSTNAME", "DOB"]
    spells = seen.groupBy(*names, "since").agg(F.sort_array(F.collect_set("seq")).alias("seqs"))
    parties = with_keys(spells, "LASTNAME", "FIRSTNAME", "LASTNAME").withColumn("born", compact_date("DOB")).drop(*names[1:])
    found = matches(members_with_keys(read_table(spark, tables_dir, "outside_roster")), parties, ("npi", "name"))
    listed = found.select("member_id", F.col("party.since").alias("since"), F.explode("party.seqs").alias("seq"))
    return listed.groupBy("member_id", "since").agg(F.collect_set("seq").alias("seqs"))


def exclusion_periods(listings: DataFrame, order: DataFrame) -> DataFrame:
    """``(member_id, since, until)``: an exclusion starts on its date and ends the day before the first file after its last listing."""
    ends = order.select("seq", "snapshot_date").withColumn("next_date", F.lead("snapshot_date").over(Window.orderBy("seq")))
    until = F.coalesce(F.date_sub("next_date", 1), "snapshot_date").alias("until")
    last = listings.filter("since is not null").select("member_id", "since", F.array_max("seqs").alias("seq"))
    return last.join(F.broadcast(ends), "seq").select("member_id", "since", until)


def roster_exposure(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """The days on which roster members were engaged while excluded, up to the newest snapshot."""
    snaps = stored_snapshots(exclusion_rows(spark, tables_dir), prefix)
    order, today = snapshot_order(spark, snaps), F.lit(newest(snaps).date)
    members = read_table(spark, tables_dir, "outside_roster")
    engaged = members.select("member_id", "start_date", F.least(F.coalesce("end_date", today), today).alias("end_date"))
    return exposed_periods(exclusion_periods(member_listings(spark, tables_dir, order), order), engaged)


def excluded_payments(spark: SparkSession, tables_dir: str, payments: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """``payments`` (with ``member_id`` and ``paid_on``) made to roster members on a day under an exclusion.

    ``excluded_since`` is the start of the earliest exclusion that covers the day. ``listed_then`` tells whether the
    newest snapshot of that day listed the member already, null before the first snapshot. Everything known of a
    member is one row, so payments are joined once, never multiplied or grouped.
    """
    snaps = stored_snapshots(exclusion_rows(spark, tables_dir), prefix)
    first_list = F.lit(newest(snaps[:1]).date)
    order = snapshot_order(spark, snaps)
    work = new_work_dir(spark, "payments")
    member_listings(spark, tables_dir, order).write.parquet(f"{work}/listings")
    listings = spark.read.parquet(f"{work}/listings")
    excluded = exclusion_periods(listings, order).groupBy("member_id").agg(F.collect_list(F.struct("since", "until")).alias("_periods"))
    in_force = order.select("seq", F.col("snapshot_date").alias("from"), F.lead("snapshot_date").over(Window.orderBy("seq")).alias("to"))
    seen = listings.select("member_id", F.explode("seqs").alias("seq")).distinct().join(F.broadcast(in_force), "seq")
    lists = seen.groupBy("member_id").agg(F.collect_list(F.struct("from", "to")).alias("_lists"))
    paid = payments.join(excluded.join(lists, "member_id"), "member_id")
    day = F.col("paid_on")
    covering = F.filter("_periods", lambda p: (p["since"] <= day) & (p["until"] >= day))
    listed = F.exists("_lists", lambda s: (s["from"] <= day) & (s["to"].isNull() | (s["to"] > day)))
    found = paid.withColumn("excluded_since", F.array_min(covering)["since"]).filter("excluded_since is not null")
    return found.select(*payments.columns, "excluded_since", F.when(day >= first_list, listed).alias("listed_then"))


# Jobs of this module that take (spark, tables_dir).
JOBS = ("roster_screening", "roster_exposure")
