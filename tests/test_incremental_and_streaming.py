import datetime as dt
import os
import time
from pathlib import Path

from pyspark.sql import functions as F

from rostersnap.plans.incremental import incremental_ingest, load_snapshots, loaded_snapshots, pending_snapshots
from rostersnap.plans.publish import snapshot_history_backfill
from rostersnap.sources.dimension import dimension_from_text
from rostersnap.sources.landing import land_snapshot
from rostersnap.sources.tables import read_history, read_published
from rostersnap.streaming.refresh import start_refresh

# A made-up one-entry authority lookup and roster columns.
AUTHORITIES = "1128(a)(1)\t1320a-7(a)(1)\tProgram crime"
COLUMNS = "NPI string, EXCLTYPE string, DOB string, EXCLDATE string, REINDATE string, WAIVERDATE string, WVRSTATE string"


def _snapshot(spark, npis):
    return spark.createDataFrame([(n, "1128a1", "", "20200101", "00000000", "00000000", "") for n in npis], COLUMNS)


def _history(spark, path):
    return sorted((r["snapshot_file"], r["npi"]) for r in read_history(spark, path).collect())


def test_incremental_runs_load_each_snapshot_once_and_survive_a_stop(spark, scratch):
    root, history, log = f"{scratch}/landing", f"{scratch}/history", f"{scratch}/loaded"
    dim = dimension_from_text(spark, AUTHORITIES)
    land_snapshot(_snapshot(spark, ["1", "2"]), root, "excl_20240101.csv")
    assert incremental_ingest(spark, root, "excl", dim, history, log) == ["excl_20240101.csv"]
    assert incremental_ingest(spark, root, "excl", dim, history, log) == []

    land_snapshot(_snapshot(spark, ["2", "3"]), root, "excl_20240201.csv")
    # Stopped after writing rows but before recording the load: the next run loads it again.
    load_snapshots(spark, root, pending_snapshots(spark, root, "excl", log), dim, history)
    assert incremental_ingest(spark, root, "excl", dim, history, log) == ["excl_20240201.csv"]
    assert _history(spark, history) == [
        ("excl_20240101.csv", "1"), ("excl_20240101.csv", "2"), ("excl_20240201.csv", "2"), ("excl_20240201.csv", "3")]

    time.sleep(1.1)
    land_snapshot(_snapshot(spark, ["9"]), root, "excl_20240101.csv")
    assert incremental_ingest(spark, root, "excl", dim, history, log) == ["excl_20240101.csv"]
    assert _history(spark, history) == [("excl_20240101.csv", "9"), ("excl_20240201.csv", "2"), ("excl_20240201.csv", "3")]
    assert loaded_snapshots(spark, log).count() == 3

    # Landed again as a file of zero bytes: its rows go, those of the other snapshot stay.
    for part in Path(root, "excl_20240201.csv").iterdir():
        part.write_bytes(b"")
    assert incremental_ingest(spark, root, "excl", dim, history, log) == ["excl_20240201.csv"]
    assert incremental_ingest(spark, root, "excl", dim, history, log) == []
    assert _history(spark, history) == [("excl_20240101.csv", "9")]


def test_stream_publishes_only_newer_snapshots(spark, scratch):
    root, table, checkpoint = f"{scratch}/landing", f"{scratch}/published", f"{scratch}/checkpoint"
    dim = dimension_from_text(spark, AUTHORITIES)

    def run():
        start_refresh(spark, root, "excl", dim, table, checkpoint).awaitTermination()
        return sorted(r["npi"] for r in read_published(spark, table).collect())

    land_snapshot(_snapshot(spark, ["a"]), root, "excl_20240201.csv")
    assert run() == ["a"]
    land_snapshot(_snapshot(spark, ["late"]), root, "excl_20231201.csv")
    land_snapshot(_snapshot(spark, ["other"]), root, "other_20250101.csv")
    assert run() == ["a"]
    land_snapshot(_snapshot(spark, ["b", "c"]), root, "excl_r_20240201.csv")
    assert run() == ["b", "c"]
    assert run() == ["b", "c"]
    stamp = read_published(spark, table).select(F.max("_input_file_date")).first()[0]
    assert stamp == dt.datetime(2024, 2, 1)


def test_stream_keeps_newer_snapshots_with_old_write_times(spark, scratch):
    root, table, checkpoint = f"{scratch}/landing", f"{scratch}/published", f"{scratch}/checkpoint"
    dim = dimension_from_text(spark, AUTHORITIES)
    land_snapshot(_snapshot(spark, ["a"]), root, "excl_20240201.csv")
    start_refresh(spark, root, "excl", dim, table, checkpoint).awaitTermination()
    land_snapshot(_snapshot(spark, ["b"]), root, "excl_20240301.csv")
    old = time.time() - 10 * 86_400
    for part in Path(root, "excl_20240301.csv").iterdir():
        os.utime(part, (old, old))
    start_refresh(spark, root, "excl", dim, table, checkpoint).awaitTermination()
    assert [r["npi"] for r in read_published(spark, table).collect()] == ["b"]


def test_backfill_may_be_repeated(spark, small_tables, scratch):
    first = snapshot_history_backfill(spark, small_tables, path=f"{scratch}/history").groupBy("snapshot_file").count().collect()
    again = snapshot_history_backfill(spark, small_tables, path=f"{scratch}/history").groupBy("snapshot_file").count().collect()
    assert sorted(first) == sorted(again) != []
