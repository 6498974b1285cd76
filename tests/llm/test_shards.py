from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rostersnap.llm.shards import shard_of, shard_tree, with_slots


def placed(spark, tree, n=4000):
    return [r[0] for r in spark.range(n).select("id", shard_of(F.col("id"), tree).alias("shard")).orderBy("id").select("shard").collect()]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    before = placed(spark, shard_tree(40))
    for n in (41, 42):
        after = placed(spark, shard_tree(n))
        moved = {b for a, b in zip(before, after, strict=True) if a != b}
        assert moved == {n - 1}
        before = after
    assert min(Counter(before).values()) > 50 and len(set(before)) == 42


def test_a_changed_weight_moves_rows_only_into_or_out_of_its_region(spark):
    tree = shard_tree(16)
    grown = [replace(s, weight=3.0) if s.number == 2 else s for s in tree]
    moves = {(a, b) for a, b in zip(placed(spark, tree), placed(spark, grown), strict=True) if a != b}
    assert moves and all(b < 8 for _, b in moves)
    assert all(b == 2 for a, b in moves if a < 4)
    shares = Counter(placed(spark, grown))
    assert 2.2 < shares[2] * 15 / (4000 - shares[2]) < 3.8


def test_empty_shards_and_null_keys(spark):
    tree = [replace(s, weight=0.0) for s in shard_tree(3)]
    with pytest.raises(ValueError, match="weight"):
        shard_of(F.col("id"), tree)
    only = [*tree[:2], replace(tree[2], weight=1.0)]
    assert set(placed(spark, only, 50)) == {2}
    assert spark.range(1).select(shard_of(F.lit(None), only)).first()[0] == 2


def test_slots_have_no_gaps_also_in_a_hot_shard(spark):
    rows = spark.range(0, 3000, 1, 12).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5).alias("shard"), F.lit("x").alias("at"), F.lit(9).alias("slot"))
    found = with_slots(rows)
    assert found.columns == ["id", "shard", "at", "slot"]
    slots = {}
    for row in found.collect():
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 3000
    assert with_slots(rows.limit(0)).count() == 0
