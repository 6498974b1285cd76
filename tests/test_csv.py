import pytest
from pyspark.sql import functions as F

from rostersnap.operators.headers import header_mapping
from rostersnap.sources.csv import HeaderError, csv_string_scan, read_header
from rostersnap.sources.landing import land_snapshot, land_snapshots, landed_row_counts
from rostersnap.sources import fs

# Made-up awkward values for the round trip: quotes, backslashes, newlines, padding, blanks.
AWKWARD = [
    ("007", "", None, "NA"),
    ('a "q" b', "a\\", "line1\nline2", " padded "),
    ("NULL", "x,y", '"', 'tail\\"'),
    ("cr\rlf", "é", "", "#c"),
    ("a", "a", "a", "a"),
    ("a", "a", "a", "a"),
]
HEADER = ["ID", "Bus. Name", "Note", "Extra"]


def _files(spark, folder):
    return sorted(e.path for e in fs.list_files(spark, folder) if e.size_bytes and "/_" not in e.path and "/." not in e.path)


def test_round_trip_keeps_every_value_and_blanks_nulls(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "ID string, `Bus. Name` string, Note string, Extra string")
    path = land_snapshot(df, f"{scratch}/landing", "roster_20240101.csv")
    files = _files(spark, path)
    header = read_header(spark, files[0])
    assert header == HEADER
    back = [tuple(r) for r in csv_string_scan(spark, files, header).collect()]
    expected = [tuple("" if v is None else v for v in row) for row in AWKWARD]
    assert sorted(back) == sorted(expected)


@pytest.mark.parametrize("body", ["a,b,c\n1,2,3\n4,5\n", "a,b,c\n1,2,3\n4,5,6,7\n"])
def test_ragged_rows_fail_the_read(spark, scratch, body):
    path = f"{scratch}/ragged.csv"
    with open(path, "w") as fh:
        fh.write(body)
    with pytest.raises(Exception, match="(?i)malformed"):
        csv_string_scan(spark, path, ["a", "b", "c"]).collect()


def test_header_collisions_and_empty_names_fail():
    assert [m[2] for m in header_mapping(["Record ID", "Bus. Name", "ZIP-Code"])] == ["record_id", "bus_name", "zipcode"]
    with pytest.raises(HeaderError):
        header_mapping(["A-B", "AB"])
    with pytest.raises(HeaderError):
        header_mapping(["NPI", "%"])
    with pytest.raises(HeaderError):
        header_mapping(["NPI", "npi"])


def test_bom_header_is_read_as_plain_name(spark, scratch):
    path = f"{scratch}/bom.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿NPI,Bus. Name\n1,2\n")
    assert [m[2] for m in header_mapping(read_header(spark, path))] == ["npi", "bus_name"]


def test_landing_replaces_same_name_and_keeps_others(spark, scratch):
    root = f"{scratch}/landing"
    first = spark.createDataFrame([("a", "x1", "1"), ("a", "x2", "2"), ("b", "y", "3")], "snapshot_file string, A string, B string")
    first = first.withColumn("snapshot_file", F.concat(F.lit("s_2024010"), F.col("snapshot_file"), F.lit(".csv")))
    land_snapshots(first, root)
    again = spark.createDataFrame([("s_2024010a.csv", "z", "9")], "snapshot_file string, A string, B string")
    land_snapshots(again, root)
    counts = dict(landed_row_counts(spark, root, ["s_2024010a.csv", "s_2024010b.csv"], ["A", "B"]).collect())
    assert counts == {"s_2024010a.csv": 1, "s_2024010b.csv": 1}
    aside, *names = sorted(n for n, _ in fs.list_children(spark, root))
    assert names == ["s_2024010a.csv", "s_2024010b.csv"]
    assert aside.startswith("_replaced-")
    assert dict(landed_row_counts(spark, f"{root}/{aside}", ["s_2024010a.csv"], ["A", "B"]).collect()) == {"s_2024010a.csv": 2}


def test_names_with_spaces_and_plus_signs_land_count_and_ingest(spark, scratch):
    from rostersnap.plans.ingest import choose_latest

    root = f"{scratch}/land ing"
    rows = spark.createDataFrame(
        [("excl a+b_20240101.csv", "x", "1"), ("excl a+b_20240101.csv", "y", "2"), ("excl%c_20240201.csv", "z", "3")],
        "snapshot_file string, A string, B string",
    )
    names = land_snapshots(rows, root)
    assert names == ["excl a+b_20240101.csv", "excl%c_20240201.csv"]
    counts = dict(landed_row_counts(spark, root, names, ["A", "B"]).collect())
    assert counts == {"excl a+b_20240101.csv": 2, "excl%c_20240201.csv": 1}
    assert choose_latest(spark, root, "excl").name == "excl%c_20240201.csv"
