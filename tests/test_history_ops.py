import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from rostersnap.operators.diff import change_counts, snapshot_diff
from rostersnap.operators.history import INTERVAL_COLUMNS, merge_snapshot_into_intervals, validity_intervals
from rostersnap.operators.snapshots import snapshot_order, stored_snapshots
from rostersnap.plans.inputs import exclusion_rows, raw_fields
from rostersnap.sources.tables import read_history, upsert_history

SCHEMA = "snapshot_file string, A string, B string"


def _rows(spark):
    # Made-up rows: repeats inside a file, nulls, a row that leaves and comes back.
    data = [
        ("s_20240101.csv", "x", "1"), ("s_20240101.csv", "x", "1"), ("s_20240101.csv", "y", None),
        ("s_20240201.csv", "x", "1"), ("s_20240201.csv", "y", ""), ("s_20240201.csv", "z", "3"),
        ("s_20240301.csv", "y", ""), ("s_20240301.csv", "x", "1"), ("s_20240301.csv", "x", "1"), ("s_20240301.csv", "x", "1"),
        ("s_b_20240301.csv", "z", "3"),
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_change_counts_obey_the_row_law(spark):
    rows = _rows(spark)
    snaps = stored_snapshots(rows, "s")
    got = {r["snapshot_file"]: r for r in change_counts(rows, snapshot_order(spark, snaps), ["A", "B"]).collect()}
    names = [s.name for s in snaps]
    assert names == ["s_20240101.csv", "s_20240201.csv", "s_20240301.csv", "s_b_20240301.csv"]
    for prev, cur in zip(names, names[1:]):
        assert got[cur]["rows"] == got[prev]["rows"] + got[cur]["added"] - got[cur]["removed"]
    assert (got["s_20240201.csv"]["added"], got["s_20240201.csv"]["removed"]) == (1, 1)


def test_diff_rebuilds_new_from_old(spark):
    rows = _rows(spark)
    d = snapshot_diff(rows, "s_20240201.csv", "s_20240301.csv", ["A", "B"]).collect()
    old = Counter([("x", "1"), ("y", ""), ("z", "3")])
    for r in d:
        key = (r["A"], r["B"])
        old[key] += r["copies"] if r["change"] == "added" else -r["copies"]
    assert +old == Counter([("y", ""), ("x", "1"), ("x", "1"), ("x", "1")])


def test_folding_snapshots_into_intervals_equals_the_batch_intervals(spark, small_tables):
    rows = exclusion_rows(spark, small_tables)
    fields = raw_fields(rows)
    snaps = stored_snapshots(rows, "excl")
    batch = validity_intervals(rows, snapshot_order(spark, snaps), fields)
    intervals = spark.createDataFrame([], batch.schema)
    for s in snaps:
        intervals = merge_snapshot_into_intervals(
            intervals, rows.filter(F.col("snapshot_file") == s.name).select(*fields), s.date, fields
        ).checkpoint()
    cols = fields + list(INTERVAL_COLUMNS)
    assert Counter(map(tuple, intervals.select(cols).collect())) == Counter(map(tuple, batch.select(cols).collect()))


def test_history_upsert_replaces_only_the_reloaded_snapshot(spark, scratch):
    path = f"{scratch}/history"
    def batch(name, values):
        return spark.createDataFrame(
            [(name, v, dt.datetime(2024, 1, int(name[-6:-4]))) for v in values],
            "snapshot_file string, v string, _input_file_date timestamp_ntz",
        )
    upsert_history(batch("s_20240101.csv", ["a", "b"]).unionByName(batch("s_20240102.csv", ["c"])), path)
    upsert_history(batch("s_20240101.csv", ["z"]), path)
    got = sorted((r["snapshot_file"], r["v"]) for r in read_history(spark, path).collect())
    assert got == [("s_20240101.csv", "z"), ("s_20240102.csv", "c")]


def test_quarantine_regenerates_every_extra_copy(spark):
    from rostersnap.operators import quality
    from rostersnap.sources.dimension import dimension_from_text

    # Made-up rows: one row repeated more times than a chunk holds, one bad key, one clean row.
    dim = dimension_from_text(spark, "1128(a)(1)\tx\ty")
    many = quality.COPY_CHUNK * 2 + 3
    rows = spark.createDataFrame(
        [("1128a1", "20200101", "")] * many + [("nope", "20200101", ""), ("1128a1", "2020", "")] + [("1128a1", "20200102", "")],
        "K string, E string, D string",
    )
    clean, bad = quality.quarantine_split(rows, ["K", "E", "D"], dim, "excltype", "K", "E", ["D"])
    assert clean.count() + bad.count() == rows.count()
    got = Counter((r["K"], r["E"], tuple(r["reasons"])) for r in bad.collect())
    assert got == Counter({("1128a1", "20200101", ("duplicate",)): many - 1, ("nope", "20200101", ("unknown_excltype",)): 1,
                           ("1128a1", "2020", ("bad_excldate",)): 1})
    assert sorted(tuple(r) for r in clean.collect()) == [("1128a1", "20200101", ""), ("1128a1", "20200102", "")]


def test_interval_table_merges_snapshot_by_snapshot_and_reruns_change_nothing(spark, scratch):
    from rostersnap.plans.history import CLOSED_BY, THROUGH, merge_into_interval_table, read_intervals, write_intervals

    rows = _rows(spark)
    snaps = stored_snapshots(rows, "s")
    fields = ["A", "B"]
    path = f"{scratch}/intervals"
    first = validity_intervals(rows.filter(F.col("snapshot_file") == snaps[0].name), snapshot_order(spark, snaps[:1]), fields, closing_col=CLOSED_BY)
    write_intervals(first.withColumn(THROUGH, F.lit(snaps[0].name)), path)
    for s in snaps[1:]:
        part = rows.filter(F.col("snapshot_file") == s.name).select(*fields)
        assert merge_into_interval_table(spark, path, part, s, fields)
        assert not merge_into_interval_table(spark, path, part, s, fields)
    cols = fields + list(INTERVAL_COLUMNS)
    table = read_intervals(spark, path)
    batch = validity_intervals(rows, snapshot_order(spark, snaps), fields)
    assert Counter(map(tuple, table.select(cols).collect())) == Counter(map(tuple, batch.select(cols).collect()))
    closers = {r[CLOSED_BY] for r in table.filter(F.col("valid_to").isNotNull()).collect()}
    assert closers <= {s.name for s in snaps}
