"""Life tables: how often something ends in each year of its life."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 365


def life_table(lives: DataFrame, group: str) -> DataFrame:
    """Per ``group`` and full year of age: lives seen then, their days, how many ended, and the yearly rate.

    ``lives`` are ``(group, born, first_day, last_day, ended)``: observed from ``first_day`` to ``last_day``,
    both included, and ``ended`` if the life ended on ``last_day`` rather than going on unseen. A life that
    goes on counts with its days only. Days before ``born`` don't count.
    """
    seen = lives.select(
        group, "ended", F.greatest(F.datediff("first_day", "born"), F.lit(0)).alias("from"), F.datediff("last_day", "born").alias("to")
    ).filter("`from` <= `to`")
    years = F.sequence(F.floor(F.col("from") / YEAR).cast("int"), F.floor(F.col("to") / YEAR).cast("int"))
    aged = seen.withColumn("full_years", F.explode(years))
    start, end = F.col("full_years") * YEAR, F.col("full_years") * YEAR + YEAR - 1
    table = aged.groupBy(group, "full_years").agg(
        F.count("*").alias("lives"),
        F.sum(F.least("to", end) - F.greatest("from", start) + 1).alias("days"),
        F.count_if(F.col("ended") & (F.col("to") <= end)).alias("ends"),
    )
    return table.withColumn("yearly_rate", F.lit(float(YEAR)) * F.col("ends") / F.col("days"))
