import datetime as dt

import pytest
from pyspark.sql import functions as F

from rostersnap.operators.catalog import latest_snapshot, latest_snapshot_as_of, snapshot_catalog
from rostersnap.plans.ingest import SnapshotError, choose_latest, ingest_latest
from rostersnap.sources.dimension import dimension_from_text
from rostersnap.sources.landing import land_snapshot
from rostersnap.sources.listing import LISTING_SCHEMA
from rostersnap.sources.tables import SchemaDriftError, publish_table, read_published

# A made-up two-entry authority lookup.
AUTHORITIES = "1128(a)(1)\t1320a-7(a)(1)\tProgram crime\n1128(b)(4)\t1320a-7(b)(4)\tLoss of license"

ROSTER_COLUMNS = "`Record ID` string, EXCLTYPE string, DOB string, EXCLDATE string, REINDATE string, WAIVERDATE string, WVRSTATE string"


def _roster(spark, n, reindate="00000000"):
    rows = [(f"{k:010d}", "1128a1" if k % 2 else "1128b1", "", "20200101", reindate, "00000000", "TX" if k == 0 else "") for k in range(n)]
    return spark.createDataFrame(rows, ROSTER_COLUMNS)


def _listing(spark, rows):
    return spark.createDataFrame([(p, s, dt.datetime(2024, 1, 1)) for p, s in rows], LISTING_SCHEMA)


def test_catalog_counts_folders_once_and_fails_on_undated_names(spark):
    listing = _listing(spark, [
        ("/l/excl_20240215.csv/part-0.csv", 10), ("/l/excl_20240215.csv/_SUCCESS", 0),
        ("/l/excl_20240115.csv", 5), ("/l/other_20250101.csv", 5), ("/l/archive/excl_20191215.csv", 5),
    ])
    cat = snapshot_catalog(listing, "/l/", "excl").collect()
    assert sorted((r["snapshot_name"], r["object_count"], r["total_bytes"]) for r in cat) == [
        ("excl_20240115.csv", 1, 5), ("excl_20240215.csv", 2, 10)]
    bad = _listing(spark, [("/l/excl_notes.txt", 3)])
    with pytest.raises(Exception, match="excl_notes.txt"):
        snapshot_catalog(bad, "/l/", "excl").collect()


def test_latest_ties_go_to_the_greater_name_and_empty_newest_fails(spark):
    listing = _listing(spark, [("/l/roster_a_20240215.csv", 3), ("/l/roster_b_20240215.csv", 3), ("/l/roster_20240301.csv", 0)])
    cat = snapshot_catalog(listing, "/l/", "roster")
    with pytest.raises(Exception, match="empty"):
        latest_snapshot(cat).collect()
    top = latest_snapshot(cat.filter(F.col("total_bytes") > 0)).collect()
    assert top[0]["snapshot_name"] == "roster_b_20240215.csv"


def test_as_of_picks_newest_on_or_before_each_month_end(spark):
    listing = _listing(spark, [("/l/x_20240115.csv", 1), ("/l/x_20240310.csv", 1), ("/l/x_b_20240310.csv", 1)])
    out = latest_snapshot_as_of(snapshot_catalog(listing, "/l/", "x"), dt.date(2023, 12, 31), dt.date(2024, 4, 30))
    got = {r["as_of"].isoformat(): r["snapshot_name"] for r in out.collect()}
    assert got == {"2024-01-31": "x_20240115.csv", "2024-02-29": "x_20240115.csv",
                   "2024-03-31": "x_b_20240310.csv", "2024-04-30": "x_b_20240310.csv"}


def test_ingest_picks_by_name_date_not_by_write_order(spark, scratch):
    root = f"{scratch}/landing"
    land_snapshot(_roster(spark, 6), root, "roster_20240215.csv")
    land_snapshot(_roster(spark, 4), root, "roster_20240115.csv")
    land_snapshot(_roster(spark, 2), root, "roster_z_20231215.csv")
    land_snapshot(_roster(spark, 2), root, "other_20250101.csv")
    chosen = choose_latest(spark, root, "roster")
    assert chosen.name == "roster_20240215.csv" and chosen.date == dt.date(2024, 2, 15)
    dim = dimension_from_text(spark, AUTHORITIES)
    out = ingest_latest(spark, root, "roster", dim, table=f"{scratch}/published")
    assert out.columns == ["record_id", "excltype", "dob", "excldate", "reindate", "waiverdate", "wvrstate",
                           "ssa_num", "42_usc_num", "excl_description", "_input_file_date"]
    assert dict(out.dtypes)["_input_file_date"] == "timestamp_ntz"
    assert dict(out.dtypes)["dob"] == "date"
    rows = out.collect()
    assert len(rows) == 6
    assert {r["ssa_num"] for r in rows} == {"1128(a)(1)", None}
    assert {r["_input_file_date"] for r in rows} == {dt.datetime(2024, 2, 15)}
    again = ingest_latest(spark, root, "roster", dim, table=f"{scratch}/published")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_ingest_fails_without_match_or_on_empty_newest(spark, scratch):
    root = f"{scratch}/landing"
    land_snapshot(_roster(spark, 2), root, "roster_20240115.csv")
    with pytest.raises(SnapshotError):
        choose_latest(spark, root, "nothing")
    open(f"{root}/roster_20240301.csv", "w").close()
    with pytest.raises(Exception, match="empty"):
        choose_latest(spark, root, "roster")


def test_repeated_authority_key_fails(spark, scratch):
    root = f"{scratch}/landing"
    land_snapshot(_roster(spark, 2), root, "roster_20240115.csv")
    dim = dimension_from_text(spark, AUTHORITIES + "\n1128(a)1\tx\ty")
    with pytest.raises(Exception, match="1128a1"):
        ingest_latest(spark, root, "roster", dim)


def test_publish_replaces_rows_and_refuses_new_columns(spark, scratch):
    table = f"{scratch}/published"
    big = spark.range(5).select(F.col("id").cast("string").alias("a"))
    small = spark.range(2).select(F.col("id").cast("string").alias("a"))
    publish_table(big, table)
    publish_table(small, table)
    assert sorted(r["a"] for r in read_published(spark, table).collect()) == ["0", "1"]
    with pytest.raises(SchemaDriftError):
        publish_table(small.withColumn("b", F.lit(1)), table)
    assert read_published(spark, table).columns == ["a"]


def test_stopped_publish_leaves_previous_table_whole(spark, scratch):
    table = f"{scratch}/published"
    publish_table(spark.range(3).select(F.col("id").cast("string").alias("a")), table)
    failing = spark.range(0, 100, 1, 4).select(
        F.when(F.col("id") == 77, F.raise_error(F.lit("stopped"))).otherwise(F.col("id").cast("string")).alias("a")
    )
    with pytest.raises(Exception):
        publish_table(failing, table)
    assert sorted(r["a"] for r in read_published(spark, table).collect()) == ["0", "1", "2"]
    publish_table(spark.range(1).select(F.col("id").cast("string").alias("a")), table)
    assert [r["a"] for r in read_published(spark, table).collect()] == ["0"]


def test_dated_landing_replaces_the_same_day_and_keeps_others(spark, scratch):
    from rostersnap.plans.ingest import landing_catalog
    from rostersnap.sources.landing import land_dated

    root = f"{scratch}/landing"
    land_dated(_roster(spark, 3), root, "roster", dt.date(2024, 1, 15))
    land_dated(_roster(spark, 5), root, "roster", dt.date(2024, 2, 15))
    land_dated(_roster(spark, 1), root, "roster", dt.date(2024, 2, 15))
    cat = {r["snapshot_name"]: r["snapshot_date"] for r in landing_catalog(spark, root, "roster").collect()}
    assert cat == {"roster_20240115.csv": dt.date(2024, 1, 15), "roster_20240215.csv": dt.date(2024, 2, 15)}
    dim = dimension_from_text(spark, AUTHORITIES)
    assert ingest_latest(spark, root, "roster", dim).count() == 1


def test_a_plain_csv_file_is_a_snapshot_too(spark, scratch):
    import os

    root = f"{scratch}/landing"
    land_snapshot(_roster(spark, 4), root, "roster_20240115.csv")
    os.makedirs(root, exist_ok=True)
    # A made-up delivered file with a quoted comma, a doubled quote and a blank date.
    with open(f"{root}/roster_20240201.csv", "w", encoding="utf-8") as fh:
        fh.write('Record ID,EXCLTYPE,DOB,EXCLDATE,REINDATE,WAIVERDATE,WVRSTATE\n')
        fh.write('0000000007,1128a1,,20200101,00000000,00000000,TX\n')
        fh.write('"0000000008","1128b1","19800101","2020""01",00000000,00000000,""\n')
    out = ingest_latest(spark, root, "roster", dimension_from_text(spark, AUTHORITIES))
    got = {r["record_id"]: r for r in out.collect()}
    assert set(got) == {"0000000007", "0000000008"}
    assert got["0000000007"]["ssa_num"] == "1128(a)(1)" and got["0000000007"]["dob"] is None
    assert got["0000000008"]["excldate"] is None and got["0000000008"]["wvrstate"] == ""
    assert got["0000000008"]["dob"] == dt.date(1980, 1, 1)
