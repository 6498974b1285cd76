"""Landings, history loads and interval merges that stop midway or arrive again."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rostersnap.operators.history import INTERVAL_COLUMNS, validity_intervals
from rostersnap.operators.snapshots import snapshot_order, stored_snapshots
from rostersnap.plans import history as intervals
from rostersnap.plans.incremental import incremental_ingest
from rostersnap.plans.ingest import SnapshotError, ingest_latest
from rostersnap.sources.csv import READ_OPTIONS
from rostersnap.sources.dimension import dimension_from_text
from rostersnap.sources.landing import land_snapshot
from rostersnap.sources.tables import SchemaDriftError, publish_table, read_history, read_published

# A made-up one-entry authority lookup and roster columns.
AUTHORITIES = "1128(a)(1)\t1320a-7(a)(1)\tProgram crime"
COLUMNS = "NPI string, EXCLTYPE string, DOB string, EXCLDATE string, REINDATE string, WAIVERDATE string, WVRSTATE string"


def _snapshot(spark, npis):
    return spark.createDataFrame([(n, "1128a1", "", "20200101", "00000000", "00000000", "") for n in npis], COLUMNS)


def _landed(spark, path):
    return sorted(r["NPI"] for r in spark.read.options(**READ_OPTIONS).csv(path).collect())


def test_failed_second_landing_keeps_the_first(spark, scratch):
    path = land_snapshot(_snapshot(spark, ["1", "2"]), scratch, "excl_20240101.csv")
    broken = _snapshot(spark, ["3"]).withColumn("NPI", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        land_snapshot(broken, scratch, "excl_20240101.csv")
    assert _landed(spark, path) == ["1", "2"]
    land_snapshot(_snapshot(spark, ["4"]), scratch, "excl_20240101.csv")
    assert _landed(spark, path) == ["4"]


def test_reload_without_rows_clears_a_snapshot_and_undated_names_are_skipped(spark, scratch):
    root, table, log = f"{scratch}/landing", f"{scratch}/history", f"{scratch}/loaded"
    dim = dimension_from_text(spark, AUTHORITIES)
    land_snapshot(_snapshot(spark, ["1"]), root, "excl_20240101.csv")
    land_snapshot(_snapshot(spark, ["2"]), root, "excl_20240201.csv")
    land_snapshot(_snapshot(spark, ["note"]), root, "excl_notes.csv")
    assert incremental_ingest(spark, root, "excl", dim, table, log) == ["excl_20240101.csv", "excl_20240201.csv"]
    land_snapshot(_snapshot(spark, ["1"]).limit(0), root, "excl_20240101.csv")
    assert incremental_ingest(spark, root, "excl", dim, table, log) == ["excl_20240101.csv"]
    assert [r["npi"] for r in read_history(spark, table).collect()] == ["2"]


def test_history_refuses_other_columns(spark, scratch):
    root, table, log = f"{scratch}/landing", f"{scratch}/history", f"{scratch}/loaded"
    dim = dimension_from_text(spark, AUTHORITIES)
    land_snapshot(_snapshot(spark, ["1"]), root, "excl_20240101.csv")
    incremental_ingest(spark, root, "excl", dim, table, log)
    land_snapshot(_snapshot(spark, ["2"]).withColumn("EXTRA", F.lit("x")), root, "excl_20240201.csv")
    with pytest.raises(SchemaDriftError):
        incremental_ingest(spark, root, "excl", dim, table, log)
    assert [r["npi"] for r in read_history(spark, table).collect()] == ["1"]


def test_newest_snapshot_without_rows_leaves_the_published_table(spark, scratch):
    root, table = f"{scratch}/landing", f"{scratch}/published"
    dim = dimension_from_text(spark, AUTHORITIES)
    land_snapshot(_snapshot(spark, ["1"]), root, "excl_20240101.csv")
    ingest_latest(spark, root, "excl", dim, table=table)
    land_snapshot(_snapshot(spark, ["1"]).limit(0), root, "excl_20240201.csv")
    with pytest.raises(SnapshotError, match="no rows"):
        ingest_latest(spark, root, "excl", dim, table=table)
    assert read_published(spark, table).count() == 1


def test_published_table_is_readable_where_job_markers_are_off(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        publish_table(spark.range(3), f"{scratch}/table")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert read_published(spark, f"{scratch}/table").count() == 3


def test_interval_merge_stopped_between_its_two_writes_is_repeated_whole(spark, scratch, monkeypatch):
    listed = [("s_20240101.csv", "a"), ("s_20240101.csv", "b"), ("s_20240201.csv", "b"), ("s_20240201.csv", "c")]
    rows = spark.createDataFrame(listed, "snapshot_file string, A string")
    first, second = snaps = stored_snapshots(rows, "s")
    path, part = f"{scratch}/intervals", rows.filter(F.col("snapshot_file") == second.name).select("A")
    start = validity_intervals(
        rows.filter(F.col("snapshot_file") == first.name), snapshot_order(spark, [first]), ["A"], closing_col=intervals.CLOSED_BY
    )
    intervals.write_intervals(start.withColumn(intervals.THROUGH, F.lit(first.name)), path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(intervals, "publish_table", stop)
        with pytest.raises(KeyboardInterrupt):
            intervals.merge_into_interval_table(spark, path, part, second, ["A"])
    assert intervals.merge_into_interval_table(spark, path, part, second, ["A"])
    wanted = validity_intervals(rows, snapshot_order(spark, snaps), ["A"])
    columns = ["A", *INTERVAL_COLUMNS]
    found = intervals.read_intervals(spark, path)
    assert Counter(map(tuple, found.select(columns).collect())) == Counter(map(tuple, wanted.select(columns).collect()))
