import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rostersnap.functions.dates import compact_date, is_compact_date
from rostersnap.functions.names import authority_key, clean_column_name
from rostersnap.functions.snapshots import name_date

VALID = {"20200229": "2020-02-29", "00010101": "0001-01-01", "99991231": "9999-12-31"}
INVALID = ["", "00000000", "20230229", "20231301", "2020011", "2020-01-01", "00000101", "+120200101",
           "+2020010", "0000101 ", " 20200101", "20200101\n", "２０２００１０１", None]


def test_compact_dates_accept_only_real_eight_digit_dates(spark):
    rows = [(v,) for v in list(VALID) + INVALID]
    out = spark.createDataFrame(rows, "s string").select("s", compact_date("s").alias("d"), is_compact_date("s").alias("ok"))
    got = {r["s"]: (r["d"], r["ok"]) for r in out.collect()}
    for text, iso in VALID.items():
        assert got[text][0].isoformat() == iso and got[text][1] is True
    for text in INVALID:
        assert got[text] == (None, False), text


def test_snapshot_name_date_reads_eight_characters_before_extension(spark):
    rows = [("excl_20240215.csv",), ("excl_r_20241215.csv",), ("excl_20220315.zip",), ("README.txt",), ("archive",), ("x",)]
    out = dict(spark.createDataFrame(rows, "n string").select("n", name_date("n")).collect())
    assert str(out["excl_20240215.csv"]) == "2024-02-15"
    assert str(out["excl_r_20241215.csv"]) == "2024-12-15"
    assert str(out["excl_20220315.zip"]) == "2022-03-15"
    assert out["README.txt"] is None and out["archive"] is None and out["x"] is None


def test_header_rule_examples():
    assert clean_column_name("Record ID") == "record_id"
    assert clean_column_name("Bus. Name") == "bus_name"
    assert clean_column_name("ZIP-Code") == "zipcode"
    assert clean_column_name("Année (N°)") == "année_n"
    assert clean_column_name(" Pad Me ") == "_pad_me_"
    assert clean_column_name("﻿NPI") == "npi"
    assert clean_column_name("%") == ""


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_header_rule_is_idempotent_and_case_blind(raw):
    once = clean_column_name(raw)
    assert clean_column_name(once) == once
    assert clean_column_name(raw.lower()) == once
    if raw.isascii():
        assert clean_column_name(raw.upper()) == once


@settings(max_examples=50, deadline=None)
@given(st.lists(st.text(alphabet=string.printable + "éÉ()", max_size=20), min_size=1, max_size=20))
def test_authority_key_keeps_ascii_alphanumerics_and_is_idempotent(spark, sections):
    df = spark.createDataFrame([(s,) for s in sections], "s string")
    once = df.select(authority_key("s").alias("k"))
    for r, s in zip(once.collect(), sections, strict=True):
        assert r["k"] == "".join(c for c in s if c.isascii() and c.isalnum())
    twice = once.select(authority_key("k").alias("k2"), F.col("k"))
    assert all(r["k"] == r["k2"] for r in twice.collect())
