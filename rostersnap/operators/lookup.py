"""Enriching rows from a small lookup table by an exact key.

The lookup must have distinct keys, so a left join never multiplies rows; a
repeated key fails the job before the large side is read. The lookup is
broadcast only when its counted size is under ``max_broadcast_rows``; above that
the join is a regular shuffle join, where adaptive execution splits a hot key.
Keys match exactly: case, spaces and punctuation count, and a null key matches
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersnap.functions.names import authority_key

MAX_BROADCAST_ROWS = 100_000


class LookupKeyError(ValueError):
    """The lookup table holds a key more than once."""


def derive_key(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the authority-style join key of ``source`` (ASCII letters and digits, case kept)."""
    return df.withColumn(target, authority_key(f"`{source}`"))


def check_lookup(dim: DataFrame, key: str) -> int:
    """Number of lookup rows; fails naming a repeated key. One small aggregate job."""
    stats = (
        dim.groupBy(F.col(f"`{key}`").alias("_k"))
        .agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.sum("_c").alias("rows"), F.max("_c").alias("most"), F.max_by("_k", "_c").alias("example"))
        .first()
    )
    if stats is None or stats["rows"] is None:
        return 0
    if stats["most"] > 1:
        raise LookupKeyError(f"lookup key {stats['example']!r} occurs {stats['most']} times")
    return int(stats["rows"])


def lookup_enrich(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    attributes: Sequence[str] | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``attributes`` of ``dim`` onto ``df`` by ``on``; columns of ``df`` keep their order."""
    attributes = list(attributes or [c for c in dim.columns if c != on])
    clash = [a for a in attributes if a in df.columns]
    if clash:
        raise ValueError(f"lookup attributes already present in the rows: {clash}")
    size = check_lookup(dim, on)
    right = dim.select(F.col(f"`{on}`").alias("_lookup_key"), *[F.col(f"`{a}`") for a in attributes])
    if size <= max_broadcast_rows:
        right = F.broadcast(right)
    joined = df.join(right, F.col(f"`{on}`") == F.col("_lookup_key"), "left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], *[F.col(f"`{a}`") for a in attributes])


def key_matches(df: DataFrame, dim: DataFrame, on: str, key: str, flag: str = "matched") -> DataFrame:
    """``df`` plus a boolean ``flag``: whether ``df[on]`` equals some ``dim[key]`` exactly."""
    size = check_lookup(dim, key)
    keys = dim.select(F.col(f"`{key}`").alias("_lookup_key"), F.lit(True).alias("_hit"))
    if size <= MAX_BROADCAST_ROWS:
        keys = F.broadcast(keys)
    joined = df.join(keys, F.col(f"`{on}`") == F.col("_lookup_key"), "left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], F.coalesce(F.col("_hit"), F.lit(False)).alias(flag))
