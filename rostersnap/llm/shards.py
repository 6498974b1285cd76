"""Deal rows into shards by a weighted tree of regions, racks and shards.

A row's key descends the tree. At each level every child of the current node makes a
draw from the key's hash, stretched by the child's weight, and the smallest draw wins.
A node's weight is the sum of its shards' weights. A change of weights therefore moves
rows only into subtrees that grew and out of those that shrank; all others keep theirs.
Nothing but the key and the tree decides, so no table of places is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostersnap.sources.workspace import new_work_dir

N_SHARDS = 40
RACK_SHARDS = 4
REGION_RACKS = 2


@dataclass(frozen=True)
class Shard:
    """A shard's number, its place in the tree and its share of the rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def shard_tree(n_shards: int, planned: int = N_SHARDS) -> list[Shard]:
    """Equal shards: the ``planned`` ones fill racks and regions, each later one has a region of its own.

    So one more shard beyond the plan changes no other subtree and takes rows only into itself.
    """
    region = RACK_SHARDS * REGION_RACKS
    return [
        Shard(i, f"region-{i // region}", f"rack-{i // RACK_SHARDS}") if i < planned else Shard(i, f"added-{i}", f"added-{i}")
        for i in range(n_shards)
    ]


def _nodes(children: Sequence[tuple[str, float, int]]) -> Column:
    return F.array(*[F.struct(F.lit(label).alias("label"), F.lit(float(weight)).alias("weight"), F.lit(down).alias("down")) for label, weight, down in children])


def _winner(key: Column, nodes: Column) -> Column:
    """``down`` of the node with the smallest draw: an exponential variate divided by the node's weight."""

    def draw(node: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, node["label"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / node["weight"]).alias("draw"), node["down"].alias("down"))

    return F.array_min(F.transform(nodes, draw))["down"]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to. Null keys share a shard; shards without weight get nothing."""
    regions: dict[str, dict[str, list[Shard]]] = {}
    for shard in tree:
        if shard.weight > 0:
            regions.setdefault(shard.region, {}).setdefault(shard.rack, []).append(shard)
    if not regions:
        raise ValueError("no shard has a weight above 0")
    tops, by_region, by_rack = [], [], []
    for region, racks in regions.items():
        tops.append((region, sum(s.weight for shards in racks.values() for s in shards), len(by_region)))
        inside = []
        for rack, shards in racks.items():
            inside.append((f"{region}/{rack}", sum(s.weight for s in shards), len(by_rack)))
            by_rack.append(_nodes([(f"{region}/{rack}/{s.number}", s.weight, s.number) for s in shards]))
        by_region.append(_nodes(inside))
    key = F.coalesce(key.cast("string"), F.lit(""))
    region = _winner(key, _nodes(tops))
    rack = _winner(key, F.get(F.array(*by_region), region))
    return _winner(key, F.get(F.array(*by_rack), rack))


def with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, their places 0, 1, 2, ... within each ``shard``; a column of that name is replaced.

    Rows are sorted where they are read and never shuffled. Only their counts by task
    and shard are summed up, so a shard of any size is numbered by many tasks.
    """
    spark = rows.sparkSession
    work = new_work_dir(spark, "shards")
    given = rows.drop("slot").select("shard", F.struct(*[c for c in rows.columns if c != "slot"]).alias("row"))
    given.sortWithinPartitions("shard").withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{work}/rows")
    placed = spark.read.parquet(f"{work}/rows").withColumn("task", F.shiftright("at", 33))
    runs = placed.groupBy("shard", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("task")) - F.col("n")
    runs.select("shard", "task", (before - F.col("first")).alias("shift")).write.parquet(f"{work}/runs")
    return placed.join(spark.read.parquet(f"{work}/runs"), ["shard", "task"]).select("row.*", (F.col("at") + F.col("shift")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = N_SHARDS) -> DataFrame:
    """Shard and slot of every document, and the shard it would have if one more were added."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    placed = with_slots(
        docs.select(
            "doc_id",
            (F.length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.lit("key").alias("law"),
            shard_of(F.col("doc_id"), shard_tree(n_shards)).alias("shard"),
        )
    )
    return placed.withColumn("grown_shard", shard_of(F.col("doc_id"), shard_tree(n_shards + 1, n_shards)))
