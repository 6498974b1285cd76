import itertools
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rostersnap.operators import diff
from rostersnap.operators.diff import change_counts, tuple_copies
from rostersnap.operators.drift import column_profiles
from rostersnap.operators.lookup import lookup_enrich
from rostersnap.operators.matching import similar_names
from rostersnap.operators.quality import duplicate_rows
from rostersnap.operators.records import connected_components
from rostersnap.operators.screening import shortened_forms
from rostersnap.sources.csv import csv_string_scan
from rostersnap.sources.landing import land_snapshots, landed_files
from rostersnap.sources.tables import read_history, upsert_history


def test_lookup_above_the_broadcast_bound_uses_a_shuffle_join_with_the_same_rows(spark):
    # Made-up rows where one key holds most of the rows, as the authority key does.
    facts = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        F.col("id"),
    )
    dim = spark.range(60).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"), F.col("id").alias("attr"))
    small = lookup_enrich(facts, dim, "key", ["attr"])
    large = lookup_enrich(facts, dim, "key", ["attr"], max_broadcast_rows=10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = large._jdf.queryExecution().executedPlan().toString()
        rows_large = sorted(map(tuple, large.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert rows_large == sorted(map(tuple, small.collect()))
    assert large.filter(F.col("attr").isNull()).count() == 1000


def test_components_settle_on_a_long_chain(spark):
    # A chain of 40 nodes where each consecutive pair shares one key, plus a separate pair.
    edges = [(i, f"k{i}") for i in range(40)] + [(i + 1, f"k{i}") for i in range(39)] + [(100, "z"), (101, "z")]
    df = spark.createDataFrame(edges, "node bigint, key string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert {got[i] for i in range(40)} == {0}
    assert got[100] == got[101] == 100


def test_landing_splits_a_hot_snapshot_over_several_files(spark, scratch):
    from rostersnap.sources import fs
    from rostersnap.sources.landing import land_snapshots, landed_row_counts

    # Made-up rows: one snapshot holds nine tenths of them.
    rows = spark.range(20000, numPartitions=8).select(
        F.when(F.col("id") % 10 == 0, F.lit("cold_20240101.csv")).otherwise(F.lit("hot_20240201.csv")).alias("snapshot_file"),
        F.sha2(F.col("id").cast("string"), 256).alias("A"),
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        land_snapshots(rows, f"{scratch}/landing")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    hot = [e for e in fs.list_files(spark, f"{scratch}/landing/hot_20240201.csv") if e.path.endswith(".csv") and "/." not in e.path]
    assert len(hot) > 1
    counts = dict(landed_row_counts(spark, f"{scratch}/landing", ["cold_20240101.csv", "hot_20240201.csv"], ["A"]).collect())
    assert counts == {"cold_20240101.csv": 2000, "hot_20240201.csv": 18000}


def test_similar_names_are_found_without_sending_one_side_to_every_task(spark):
    """Pairs up to two edits apart all meet, though their pieces are shuffled; the names are made up."""
    words = ["".join(w) for n in range(1, 6) for w in itertools.product("AB", repeat=n)] + ["MARLOWE", "MARLOW", "HARLOWE", "MRALOWE", "OMARLOWE"]
    names = spark.range(1).select(F.lit("k").alias("kind"), F.explode(F.array(*map(F.lit, words))).alias("name"))
    found = similar_names(names, names, "kind", "name")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    near = names.alias("a").crossJoin(names.alias("b")).filter("levenshtein(a.name, b.name) <= 2").select("a.name", "b.name")
    assert set(found.select("a.name", "b.name").collect()) == set(near.collect())


def test_names_that_share_only_a_first_name_are_not_compared():
    """Parties are compared if they share a shortened form; the names are made up."""
    forms = {name: set(shortened_forms(name).tolist()) for name in ("MARLOWEFENNICK", "HARLOWFENNICK", "QUINSONFENNICK", "BELBELFENNICK")}
    close = {pair for pair in itertools.combinations(forms, 2) if forms[pair[0]] & forms[pair[1]]}
    assert close == {("MARLOWEFENNICK", "HARLOWFENNICK")}


def grouped_by(df) -> str:
    """The keys of all aggregations in the plan."""
    return " ".join(re.findall(r"Aggregate\(keys=\[(.*?)\]", df._jdf.queryExecution().executedPlan().toString()))


def test_tuples_are_counted_without_holding_their_texts(spark):
    """Long rows take no more memory than short ones, and tuples that only look alike when joined stay apart."""
    tuples = [("f", "ab", "c"), ("f", "a", "bc"), ("f", "a", "bc"), ("f", "", "1"), ("f", None, "1"), ("f", "x" * 5000, ""), ("g", "a", "bc")]
    rows = spark.createDataFrame(tuples, "snapshot_file string, one string, two string")
    copies = tuple_copies(rows, ["one", "two"])
    assert sorted((r["snapshot_file"], r["copies"]) for r in copies.collect()) == [("f", 1), ("f", 1), ("f", 2), ("f", 2), ("g", 1)]
    order = spark.createDataFrame([("f", "g"), ("g", None)], "snapshot_file string, next_file string")
    counts = change_counts(rows, order, ["one", "two"])
    assert {tuple(r) for r in counts.collect()} == {("f", 6, 6, 0), ("g", 1, 0, 5)}
    for keys in (grouped_by(copies), grouped_by(counts)):
        assert "digest" in keys and not re.search("one|two", keys)


def test_column_profiles_hold_a_value_once_for_many_deliveries(spark):
    """Value ``i`` of ``a`` is held by deliveries ``i`` to 149, more than fit into one number; ``b`` is empty at first."""
    rows = spark.range(150).selectExpr("concat('d', id) AS name", "explode(sequence(0, id)) AS v", "id")
    rows = rows.selectExpr("name", "cast(v AS string) AS a", "if(id < 100, '', 'same') AS b")
    order = spark.range(150).selectExpr("concat('d', id) AS name", "cast(id AS int) AS seq")
    profiles = column_profiles(rows, ["a", "b"], order, "name")
    expected = {(f"d{i}", "a", i + 1, i + 1, 1, len(str(i))) for i in range(150)}
    expected |= {(f"d{i}", "b", *((i + 1, 1, int(i == 100), 4) if i >= 100 else (0, 0, 0, 0))) for i in range(150)}
    assert {tuple(r) for r in profiles.collect()} == expected
    assert not re.search(r"value#\d+[^ ]*, name#|name#\d+[^ ]*, column_name", grouped_by(profiles))


def test_files_of_one_snapshot_each_are_loaded_without_a_shuffle(spark, scratch):
    """Compressed landed files read back unchanged, and each task writes the rows that it read."""
    rows = spark.range(900).selectExpr("'excl_20240115.csv' AS snapshot_file", "concat(' ', id, ',\"') AS text")
    land_snapshots(rows.repartition(3), f"{scratch}/landed", compression="gzip")
    files = landed_files(spark, f"{scratch}/landed", "excl_20240115.csv")
    assert files and all(f.endswith(".gz") for f in files)
    landed = csv_string_scan(spark, files, ["text"]).selectExpr("'excl_20240115.csv' AS snapshot_file", "text", "timestamp_ntz'2024-01-15' AS _input_file_date")
    upsert_history(landed.union(landed).union(landed), f"{scratch}/history", by_snapshot=True)
    stored = spark.read.parquet(f"{scratch}/history")
    assert len(stored.inputFiles()) == 3 * len(files)
    assert sorted(r["text"] for r in stored.collect()) == sorted(3 * [r["text"] for r in rows.collect()])


def test_repeated_rows_are_found_without_holding_their_texts(spark):
    rows = spark.createDataFrame([("f", "a", None), ("f", "a", ""), ("f", "a", ""), ("f", "", "a"), ("g", "a", "")], "snapshot_file string, one string, two string")
    found = duplicate_rows(rows, ["one", "two"])
    assert [tuple(r) for r in found.collect()] == [("f", 1, 2)]
    assert not re.search("one|two", grouped_by(found))


def test_tasks_that_count_rows_follow_their_number(spark, monkeypatch):
    monkeypatch.setattr(diff, "TASK_ROWS", 10)
    rows = spark.range(100).selectExpr("'one' AS snapshot_file", "cast(id % 60 AS string) AS name")
    copies = diff.tuple_copies(rows, ["name"])
    assert copies.rdd.getNumPartitions() == 11
    assert sorted(r["copies"] for r in copies.collect()) == [1] * 20 + [2] * 40


def test_many_tasks_can_read_one_stored_snapshot(spark, scratch):
    rows = spark.range(0, 50_000, 1, 1).selectExpr("sha2(cast(id AS string), 256) AS name", "'one' AS snapshot_file", "timestamp'2024-01-01' AS _input_file_date")
    upsert_history(rows, f"{scratch}/history", row_group_bytes=1 << 18)
    (file,) = Path(scratch).glob("history/*/*/*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 3
    assert read_history(spark, f"{scratch}/history").count() == 50_000
