"""Connected components for record linkage, without emitting pairs.

Rows that share a link key (a provider number, a name with birth date, an
entity name with ZIP) belong to one record. Instead of pairing rows inside a
key group, every row points to its keys: a bipartite graph of ``(node, key)``
edges whose size is linear in the rows. Components are found by min-label
propagation: each key takes the smallest label of its nodes, each node the
smallest label of its keys, and then the label of its label (pointer jumping,
which halves the remaining distance, so long chains settle in a logarithmic
number of rounds), until nothing changes. The propagation steps are aggregations
combined map-side, so a key shared by very many rows is reduced inside each
task before the shuffle, and the join back to the edges is split by adaptive
skew handling. Labels are checkpointed every round to the session's reliable
checkpoint folder, which cuts the growing lineage and lets a lost executor
recompute one round instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 200


def connected_components(edges: DataFrame, node: str = "node", key: str = "key", max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(node, component)`` where component is the smallest node id linked to it.

    ``edges`` holds ``(node bigint, key)``; nodes without any key should be added
    by the caller as their own components.
    """
    e = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint()
    labels = e.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_rounds):
        key_min = e.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel"))
        node_min = e.join(key_min, "key").groupBy("node").agg(F.min("klabel").alias("best"))
        stepped = labels.join(node_min, "node", "left").select(
            "node",
            F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce(F.col("best"), F.col("label"))).alias("label"),
        )
        parents = stepped.select(F.col("node").alias("_parent"), F.col("label").alias("_grand"))
        jumped = stepped.join(parents, F.col("label") == F.col("_parent"), "left")
        updated = jumped.select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("_grand"), F.col("label"))).alias("label"),
            F.col("_old"),
        ).select("node", "label", (F.col("label") < F.col("_old")).alias("_changed")).checkpoint()
        changed = updated.filter("_changed").limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
