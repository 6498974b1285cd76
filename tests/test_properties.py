import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rostersnap.operators.catalog import latest_snapshot, snapshot_catalog
from rostersnap.operators.dates import PARITY_DATE_COLUMNS, coerce_dates
from rostersnap.operators.lookup import derive_key, lookup_enrich
from rostersnap.plans.ingest import choose_latest, ingest_latest, read_snapshot
from rostersnap.sources import fs
from rostersnap.sources.csv import csv_string_scan, read_header
from rostersnap.sources.dimension import dimension_from_text, inline_dimension
from rostersnap.sources.landing import land_snapshot
from rostersnap.sources.listing import LISTING_SCHEMA
from rostersnap.sources.tables import publish_table, read_published

# Text that CSV writers tend to damage: quotes, separators, line breaks, backslashes, padding.
AWKWARD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\\\n\r\t;éÉ#\'-')), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(AWKWARD_TEXT, st.one_of(st.none(), AWKWARD_TEXT)), min_size=1, max_size=8))
def test_landing_then_scanning_returns_the_same_strings(spark, scratch, rows):
    df = spark.createDataFrame(rows, "A string, B string")
    name = f"t{random.randint(0, 10**9)}_20240101.csv"
    path = land_snapshot(df, f"{scratch}/landing", name)
    files = sorted(e.path for e in fs.list_files(spark, path) if e.size_bytes and "/_" not in e.path and "/." not in e.path)
    back = sorted(tuple(r) for r in csv_string_scan(spark, files, read_header(spark, files[0])).collect())
    assert back == sorted((a, "" if b is None else b) for a, b in rows)


def test_lookup_keeps_the_row_count_and_derived_keys_are_stable(spark, tables):
    rows = spark.read.parquet(f"{tables}/exclusion_rows.parquet")
    dim = dimension_from_text(spark, "1411(b)(4)\tx\ty\n1411(a)(1)\tx\tz")
    out = lookup_enrich(rows.withColumnRenamed("EXCLTYPE", "excltype"), dim, "excltype")
    assert out.count() == rows.count()
    keyed = derive_key(dim, "excltype", "again")
    assert keyed.filter(F.col("again") != F.col("excltype")).count() == 0


def test_latest_ignores_listing_order(spark):
    entries = [(f"/l/x_2024{m:02d}15.csv", 1, dt.datetime(2024, 12 - m, 1)) for m in range(1, 10)]
    entries.append(("/l/x_b_20240915.csv", 1, dt.datetime(2020, 1, 1)))
    picks = set()
    for seed in range(4):
        random.Random(seed).shuffle(entries)
        listing = spark.createDataFrame(entries, LISTING_SCHEMA).repartition(3)
        picks.add(latest_snapshot(snapshot_catalog(listing, "/l/", "x")).first()["snapshot_name"])
    assert picks == {"x_b_20240915.csv"}


def test_parity_preset_types_waiver_state_as_date_even_when_all_null(spark):
    df = spark.createDataFrame([("TX", "20200101", "", "00000000", "")], "wvrstate string, dob string, excldate string, reindate string, waiverdate string")
    out = coerce_dates(df, PARITY_DATE_COLUMNS)
    assert dict(out.dtypes)["wvrstate"] == "date" and out.first()["wvrstate"] is None
    other = coerce_dates(spark.createDataFrame([("2020-01-31",)], "d string"), ["d"], fmt="yyyy-MM-dd")
    assert other.first()["d"] == dt.date(2020, 1, 31)


def test_inline_dimension_splits_lines_exactly(spark):
    dim = inline_dimension(spark, "a|b |c\nd||f ", ["x", "y", "z"], sep="|")
    assert [tuple(r) for r in dim.collect()] == [("a", "b ", "c"), ("d", "", "f ")]


def test_ingest_scans_only_the_chosen_snapshot(spark, scratch):
    root = f"{scratch}/landing"
    cols = "NPI string, EXCLTYPE string, DOB string, EXCLDATE string, REINDATE string, WAIVERDATE string, WVRSTATE string"
    one = spark.createDataFrame([("1", "1128a1", "", "20200101", "", "", "")], cols)
    land_snapshot(one, root, "excl_20240101.csv")
    land_snapshot(one, root, "excl_20240301.csv")
    chosen = choose_latest(spark, root, "excl")
    files = read_snapshot(spark, chosen).inputFiles()
    assert files and all("excl_20240301.csv" in f for f in files)
    dim = dimension_from_text(spark, "1128(a)(1)\tx\ty")
    plan = ingest_latest(spark, root, "excl", dim)._jdf.queryExecution().executedPlan().toString()
    assert "excl_20240101.csv" not in plan


def test_publish_in_another_format(spark, scratch):
    table = f"{scratch}/published_orc"
    publish_table(spark.range(3).select(F.col("id").cast("string").alias("a")), table, format="orc")
    assert read_published(spark, table, format="orc").count() == 3


def test_small_tables_keep_types_and_values_at_any_size(spark):
    from rostersnap.sources.local import INLINE_ROWS, small_table

    ddl = "name string, n bigint, day date, at timestamp"
    when = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.UTC)
    for size in (0, 3, 1_000, INLINE_ROWS + 5):
        rows = [(f"r{i}", i, dt.date(2024, 1, 1), when) for i in range(size)]
        df = small_table(spark, rows, ddl)
        assert df.dtypes == [("name", "string"), ("n", "bigint"), ("day", "date"), ("at", "timestamp")]
        assert df.count() == size
        if size:
            first = df.orderBy("n").first()
            assert (first["name"], first["day"], first["at"]) == ("r0", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, 3, 4, 5))
    # Made-up awkward metadata values: quotes, line breaks, accents, microseconds, a null.
    odd = [('a "q"\n,é', 2**62, None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456, tzinfo=dt.UTC))]
    got = small_table(spark, odd, ddl).first()
    assert (got["name"], got["n"], got["day"], got["at"].microsecond) == ('a "q"\n,é', 2**62, None, 123456)
