"""Jobs across snapshots: diffs, change counts, validity intervals, sightings of providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostersnap.functions.dates import compact_date
from rostersnap.operators import diff
from rostersnap.operators.history import first_last_seen, merge_snapshot_into_intervals, validity_intervals
from rostersnap.operators.snapshots import Snapshot, by_name, newest, rows_of, snapshot_order, stored_snapshots
from rostersnap.operators.lookup import lookup_enrich
from rostersnap.plans.inputs import NAME_COL, SNAPSHOT_PREFIX, authorities, exclusion_rows, raw_fields, valid_npi
from rostersnap.sources.dimension import AUTHORITY_KEY
from rostersnap.sources.local import small_table
from rostersnap.sources.tables import publish_table, read_published, session_conf
from rostersnap.sources.workspace import new_work_dir


def snapshot_diff_latest(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Rows the newest snapshot added or dropped against the one before it, with copy counts."""
    rows = exclusion_rows(spark, tables_dir)
    snaps = stored_snapshots(rows, prefix)
    if len(snaps) < 2:
        raise ValueError("a diff needs at least two snapshots")
    return diff.snapshot_diff(rows, snaps[-2].name, snaps[-1].name, raw_fields(rows), NAME_COL)


def snapshot_change_counts(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """For every snapshot after the first: its rows and the rows added and removed since the previous."""
    rows = exclusion_rows(spark, tables_dir)
    snaps = stored_snapshots(rows, prefix)
    order = snapshot_order(spark, snaps)
    counts = diff.change_counts(rows, order, raw_fields(rows), NAME_COL)
    previous = small_table(
        spark, [(b.name, a.name) for a, b in zip(snaps, snaps[1:], strict=False)], "snapshot_file string, previous_file string"
    )
    out = counts.join(F.broadcast(previous), "snapshot_file")
    return out.select("snapshot_file", "previous_file", "rows", "added", "removed")


# Interval table layout: ``closed`` is partitioned by the snapshot that closed each
# run; ``open`` is a published table of the runs still open, which also records the
# last snapshot merged. Switching to a new version of ``open`` completes a merge.
CLOSED_BY = "closed_by"
THROUGH = "merged_through"


def write_intervals(df: DataFrame, path: str) -> None:
    """Write closed runs, replacing only their partitions, and then switch to the new open runs."""
    (
        df.filter(F.col(CLOSED_BY).isNotNull())
        .hint("rebalance", CLOSED_BY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(CLOSED_BY)
        .parquet(f"{path}/closed")
    )
    publish_table(df.filter(F.col(CLOSED_BY).isNull()).drop(CLOSED_BY), f"{path}/open")


def read_intervals(spark: SparkSession, path: str) -> DataFrame:
    """The interval table with its layout columns (``closed_by`` as text, null when open)."""
    with session_conf(spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"):
        open_runs = read_published(spark, f"{path}/open").withColumn(CLOSED_BY, F.lit(None).cast("string"))
        return spark.read.schema(open_runs.schema).parquet(f"{path}/closed").unionByName(open_runs)


def merge_into_interval_table(
    spark: SparkSession, path: str, snapshot_rows: DataFrame, snapshot: Snapshot, fields: list[str]
) -> bool:
    """Fold the next snapshot into the interval table; returns False when it was already merged.

    Only the open runs are read, and only the new open runs and the runs this
    snapshot closed are written. A merge that stopped midway left the old open
    runs current, so a rerun repeats it whole; until then the runs it closed show
    both ways. A rerun of a finished merge changes nothing.
    """
    open_runs = read_published(spark, f"{path}/open")
    through = {r[0] for r in open_runs.select(THROUGH).distinct().collect()}
    if through == {snapshot.name}:
        return False
    merged = merge_snapshot_into_intervals(
        open_runs.drop(THROUGH), snapshot_rows, snapshot.date, fields
    )
    closing = F.when(F.col("valid_to").isNotNull(), F.lit(snapshot.name))
    write_intervals(
        merged.withColumn(CLOSED_BY, closing).withColumn(THROUGH, F.lit(snapshot.name)), path
    )
    return True


def row_validity_intervals(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Each unbroken run of snapshots listing a distinct row, kept as a maintained interval table.

    The interval table is built in one pass over every snapshot but the newest
    (gaps and islands) and the newest snapshot is then merged into it the way
    each new snapshot is merged as it arrives: runs it continues stay open, runs
    it drops close at its date, and rows it adds open new runs.
    """
    rows = exclusion_rows(spark, tables_dir)
    snaps = stored_snapshots(rows, prefix)
    fields = raw_fields(rows)
    if len(snaps) < 2:
        return validity_intervals(rows, snapshot_order(spark, snaps), fields, NAME_COL)
    earlier, last = snaps[:-1], snaps[-1]
    base = validity_intervals(
        rows_of(rows, [s.name for s in earlier]), snapshot_order(spark, earlier), fields, NAME_COL, CLOSED_BY
    )
    path = f"{new_work_dir(spark, 'intervals')}/intervals"
    write_intervals(base.withColumn(THROUGH, F.lit(earlier[-1].name)), path)
    merge_into_interval_table(spark, path, rows_of(rows, last.name).select(*fields), last, fields)
    return read_intervals(spark, path).select(*fields, "valid_from", "valid_to", "snapshots")


def npi_first_last_seen(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per provider number: first and last snapshot date, snapshot count, and whether the newest lists it."""
    rows = exclusion_rows(spark, tables_dir)
    snaps = stored_snapshots(rows, prefix)
    order = snapshot_order(spark, snaps)
    seen = first_last_seen(rows.filter(valid_npi()), order, "NPI", newest(snaps).name, NAME_COL)
    return seen.withColumnRenamed("NPI", "npi")


def dropped_npis_latest(
    spark: SparkSession, tables_dir: str, old: str = "excl_20241115.csv", prefix: str = SNAPSHOT_PREFIX
) -> DataFrame:
    """Provider numbers an older snapshot listed that the newest one no longer lists, with their old rows."""
    rows = exclusion_rows(spark, tables_dir)
    snaps = stored_snapshots(rows, prefix)
    old_name, new_name = by_name(snaps, old).name, newest(snaps).name
    before = rows_of(rows, old_name).filter(valid_npi())
    counts = before.groupBy(F.col("NPI").alias("npi")).agg(F.count(F.lit(1)).cast("bigint").alias("old_rows"))
    # The "no number" values are dropped on both sides before the join, so the
    # hot key never reaches a shuffle; the newest side is reduced to distinct numbers.
    after = rows_of(rows, new_name).filter(valid_npi()).select(F.col("NPI").alias("npi")).distinct()
    return counts.join(after, "npi", "left_anti")


# Days after the effective date within which a new exclusion counts as listed on time.
ON_TIME_DAYS = 45


def listing_lag_report(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """How promptly exclusions reach the list: per snapshot, the exclusions it lists first.

    An exclusion is a (provider number, effective date) pair with a real number
    and a valid date; its first snapshot is the earliest in date-then-name
    order that lists it. Lag is that snapshot's date minus the effective date.
    Pairs are reduced to their first snapshot by one aggregation (the "no
    number" value is left out, so no hot key remains), then summarised per
    snapshot.
    """
    rows = exclusion_rows(spark, tables_dir)
    snaps = stored_snapshots(rows, prefix)
    order = F.broadcast(snapshot_order(spark, snaps).select(F.col("snapshot_file").alias("_f"), "seq", "snapshot_date"))
    dated = rows.filter(valid_npi() & F.col("EXCLDATE").rlike(r"^[0-9]{8}\z")).select(
        "NPI", compact_date("EXCLDATE").alias("_eff"), F.col(NAME_COL)
    ).filter(F.col("_eff").isNotNull())
    tagged = dated.join(order, F.col(NAME_COL) == F.col("_f"))
    first = tagged.groupBy("NPI", "_eff").agg(F.min("seq").alias("seq"))
    listed = first.join(order, "seq").withColumn("_lag", F.datediff("snapshot_date", "_eff"))
    return listed.groupBy(F.col("_f").alias(NAME_COL), "snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("new_exclusions"),
        F.count_if(F.col("_lag") < 0).cast("bigint").alias("listed_early"),
        F.count_if(F.col("_lag").between(0, ON_TIME_DAYS)).cast("bigint").alias("listed_on_time"),
        F.count_if(F.col("_lag") > ON_TIME_DAYS).cast("bigint").alias("listed_late"),
        F.min("_lag").alias("min_lag_days"),
        F.max("_lag").alias("max_lag_days"),
        F.avg("_lag").alias("avg_lag_days"),
    )



def authority_changes(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Provider numbers whose authority keys changed from the previous snapshot listing them.

    Per (provider number, snapshot) the distinct authority keys (as stored, null
    read as ``''``) are gathered, sorted; the set is small, since it holds one
    provider's keys in one file, and the "no number" values are left out so no
    hot key is gathered. A window per provider number, holding at most one row
    per snapshot, compares each listing with the one before it.
    """
    rows = exclusion_rows(spark, tables_dir)
    snaps = stored_snapshots(rows, prefix)
    order = F.broadcast(snapshot_order(spark, snaps).select(F.col("snapshot_file").alias("_f"), "seq"))
    listed = rows.filter(valid_npi()).select("NPI", F.coalesce("EXCLTYPE", F.lit("")).alias("_k"), F.col(NAME_COL))
    tagged = listed.join(order, F.col(NAME_COL) == F.col("_f"))
    keys = tagged.groupBy("NPI", "_f", "seq").agg(F.sort_array(F.collect_set("_k")).alias("new_keys"))
    w = Window.partitionBy("NPI").orderBy("seq")
    paired = keys.select(
        F.col("NPI").alias("npi"),
        F.col("_f").alias("snapshot_file"),
        F.lag("_f").over(w).alias("previous_file"),
        F.lag("new_keys").over(w).alias("old_keys"),
        "new_keys",
    )
    return paired.filter(F.col("previous_file").isNotNull() & (F.col("old_keys") != F.col("new_keys")))


# Separator between fields when a name or an address is compared as one text (a control character
# that stored values do not contain).
FIELD_SEP = "\u001f"
NAME_FIELDS = ("LASTNAME", "FIRSTNAME", "MIDNAME", "BUSNAME")
ADDRESS_FIELDS = ("ADDRESS", "CITY", "STATE", "ZIP")


def listing_changes(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Provider numbers whose listed name or address differs from the previous snapshot listing them.

    Per (provider number, snapshot) the distinct names and the distinct
    addresses (fields exactly as stored, null read as ``''``) are gathered and
    sorted; each set holds one provider's values in one file, and the "no
    number" values are left out. A window per provider number, at most one row
    per snapshot, compares each listing with the one before it.
    """
    rows = exclusion_rows(spark, tables_dir)
    snaps = stored_snapshots(rows, prefix)
    order = F.broadcast(snapshot_order(spark, snaps).select(F.col("snapshot_file").alias("_f"), "seq"))

    def joined(cols: tuple[str, ...]) -> F.Column:
        return F.concat_ws(FIELD_SEP, *[F.coalesce(F.col(c), F.lit("")) for c in cols])

    listed = rows.filter(valid_npi()).select(
        "NPI", joined(NAME_FIELDS).alias("_name"), joined(ADDRESS_FIELDS).alias("_addr"), F.col(NAME_COL)
    )
    tagged = listed.join(order, F.col(NAME_COL) == F.col("_f"))
    sets = tagged.groupBy("NPI", "_f", "seq").agg(
        F.sort_array(F.collect_set("_name")).alias("_names"), F.sort_array(F.collect_set("_addr")).alias("_addrs")
    )
    w = Window.partitionBy("NPI").orderBy("seq")
    paired = sets.select(
        F.col("NPI").alias("npi"),
        F.col("_f").alias("snapshot_file"),
        F.lag("_f").over(w).alias("previous_file"),
        (F.lag("_names").over(w) != F.col("_names")).alias("name_changed"),
        (F.lag("_addrs").over(w) != F.col("_addrs")).alias("address_changed"),
    )
    return paired.filter(F.col("previous_file").isNotNull() & (F.col("name_changed") | F.col("address_changed")))


def reinstatement_events(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Each time a provider number leaves the list, with the reinstatement date its last listing carried.

    A provider number leaves after a snapshot that lists it when the next
    snapshot (in date-then-name order) does not. ``last_reindate`` is the
    greatest valid reinstatement date on its rows in that last listing;
    ``reinstated_by_removal`` says whether that date falls on or before the
    date of the first snapshot without it. Rows are reduced to one per
    (provider number, snapshot) before the per-provider window, which holds at
    most one row per snapshot; the "no number" values are left out.
    """
    rows = exclusion_rows(spark, tables_dir)
    snaps = stored_snapshots(rows, prefix)
    order = snapshot_order(spark, snaps)
    seqs = F.broadcast(order.select(F.col("snapshot_file").alias("_f"), "seq", F.col("snapshot_date").alias("_d")))
    listed = rows.filter(valid_npi()).select("NPI", compact_date("REINDATE").alias("_rein"), F.col(NAME_COL))
    per_snapshot = listed.join(seqs, F.col(NAME_COL) == F.col("_f")).groupBy("NPI", "_f", "seq").agg(
        F.max("_rein").alias("last_reindate")
    )
    following = F.lead("seq").over(Window.partitionBy("NPI").orderBy("seq"))
    exits = per_snapshot.withColumn("_next_seen", following).filter(
        (F.col("seq") < len(snaps) - 1) & (F.col("_next_seen").isNull() | (F.col("_next_seen") > F.col("seq") + 1))
    )
    gone = F.broadcast(
        order.select((F.col("seq") - 1).alias("_prev"), F.col("snapshot_file").alias("removed_in"), F.col("snapshot_date").alias("_gone_on"))
    )
    out = exits.join(gone, F.col("seq") == F.col("_prev"))
    return out.select(
        F.col("NPI").alias("npi"),
        F.col("_f").alias("last_listed_in"),
        "removed_in",
        "last_reindate",
        F.coalesce(F.col("last_reindate") <= F.col("_gone_on"), F.lit(False)).alias("reinstated_by_removal"),
    )


def exact_quantiles(values: DataFrame, group: str, value: str, shares: dict[str, float]) -> DataFrame:
    """Per group: for each share, the smallest value with at least that share of the rows at or below it.

    Only the counts of distinct values are sorted, so a group of any number of rows is summed up by all tasks first.
    """
    counts = values.groupBy(group, value).agg(F.count("*").alias("_n"))
    ordered = Window.partitionBy(group)
    placed = counts.withColumns({"_to": F.sum("_n").over(ordered.orderBy(value)), "_all": F.sum("_n").over(ordered)})
    found = [F.min(F.when(F.col("_to") >= F.col("_all") * share, F.col(value))).alias(name) for name, share in shares.items()]
    return placed.groupBy(group).agg(F.sum("_n").alias("rows"), *found)


def reinstatement_lag(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per legal authority: days from a recorded reinstatement date to the provider number's removal from the list.

    A number is removed when a snapshot lists it and the next one doesn't. Each removal counts once per distinct
    authority and date on the number's last rows. Keys without an authority fall together under null.
    """
    rows = exclusion_rows(spark, tables_dir)
    snaps = stored_snapshots(rows, prefix)
    order = snapshot_order(spark, snaps)
    listed = rows.filter(valid_npi()).join(F.broadcast(order.select(NAME_COL, "seq")), NAME_COL)
    held = F.collect_set(F.struct(F.coalesce("EXCLTYPE", F.lit("")).alias("excltype"), compact_date("REINDATE").alias("reindate")))
    per_file = listed.groupBy("NPI", "seq").agg(held.alias("held"))
    next_seen = F.lead("seq").over(Window.partitionBy("NPI").orderBy("seq"))
    gone = per_file.withColumn("next_seen", next_seen).filter("next_seen is null or next_seen > seq + 1")
    removed = order.select((F.col("seq") - 1).alias("seq"), F.col("snapshot_date").alias("removed_on"))
    dated = gone.join(F.broadcast(removed), "seq").select("NPI", "seq", "removed_on", F.inline("held")).filter("reindate is not null")
    named = lookup_enrich(dated, authorities(spark, tables_dir), AUTHORITY_KEY, ["ssa_num"])
    lags = named.select("NPI", "seq", "ssa_num", F.datediff("removed_on", "reindate").cast("bigint").alias("lag")).distinct()
    shares = {"min_days": 0.0, "p25_days": 0.25, "median_days": 0.5, "p75_days": 0.75, "max_days": 1.0}
    return exact_quantiles(lags, "ssa_num", "lag", shares).withColumnRenamed("rows", "lags")


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "reinstatement_lag",
    "reinstatement_events",
    "listing_changes",
    "authority_changes",
    "snapshot_diff_latest",
    "snapshot_change_counts",
    "row_validity_intervals",
    "npi_first_last_seen",
    "dropped_npis_latest",
    "listing_lag_report",
)
