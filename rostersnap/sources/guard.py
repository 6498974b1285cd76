"""Publishing only deliveries that look whole, so a truncated one never replaces a good table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersnap.sources.versions import VersionedTable


@dataclass(frozen=True)
class Decision:
    """What became of a delivery; the first three are None if nothing was published before."""

    compared_with: str | None
    known_keys: int | None
    missing_keys: int | None
    accepted: bool


def publish_if_whole(
    table: VersionedTable, delivery: DataFrame, source: str, key: str, no_key: tuple[str, ...] = ("",), max_missing: float = 0.1
) -> Decision:
    """Publish ``delivery`` unless it is empty or lacks over ``max_missing`` of the distinct keys that ``table`` shows.

    The published table itself is the measure, so a stopped run needs no record of its own. Nulls and the values of
    ``no_key`` aren't keys. A refused delivery leaves the table as it is.
    """

    def keys(df: DataFrame) -> DataFrame:
        return df.select(key).filter(F.col(key).isNotNull() & ~F.col(key).isin(*no_key))

    versions = table.versions()
    compared_with = known = missing = None
    if versions:
        compared_with = versions[-1].source
        shown = keys(table.spark.table(table.name)).withColumn("_arrived", F.lit(False))
        both = shown.union(keys(delivery).withColumn("_arrived", F.lit(True)))
        by_key = both.groupBy(key).agg(F.bool_and("_arrived").alias("_new"), F.bool_or("_arrived").alias("_arrived"))
        known, missing = by_key.agg(F.count_if(~F.col("_new")), F.count_if(~F.col("_arrived"))).first()
    # A delivery with known keys isn't empty, which saves a look at it.
    accepted = (missing or 0) <= max_missing * (known or 0) and ((missing or 0) < (known or 0) or not delivery.isEmpty())
    if accepted:
        table.publish(delivery, source)
    return Decision(compared_with, known, missing, accepted)
