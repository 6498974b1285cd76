"""Profiles of columns across ordered deliveries, to show when the values of a column change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Deliveries whose presence fits into one number, a bit for each.
BLOCK = 64


def column_profiles(rows: DataFrame, columns: list[str], order: DataFrame, name_col: str) -> DataFrame:
    """``(name_col, column_name, filled, distinct_values, new_values, max_length)`` per delivery and text column.

    ``order`` is the small table ``(name_col, seq)`` of all deliveries. A value is new if no earlier delivery
    holds it in the same column; null and empty texts aren't values. Columns are read one by one, so a task holds
    the values of one column only, each with the deliveries that hold it as bits of one number per ``BLOCK``.
    """
    known = rows.join(F.broadcast(order.select(name_col, "seq")), name_col)
    texts = {c: F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in columns}
    sizes = known.groupBy("seq").agg(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(t != "").alias("filled"), F.max(F.length(t)).alias("max_length")) for c, t in texts.items()]).alias("sizes")
    )
    bit = F.expr(f"shiftleft(1L, seq % {BLOCK})")
    single = [known.select(F.lit(c).alias("column_name"), t.alias("value"), F.expr(f"seq div {BLOCK}").alias("block"), bit.alias("bit")) for c, t in texts.items()]
    values = reduce(DataFrame.union, single).filter("value != ''")
    held = values.groupBy("column_name", "value", "block").agg(F.bit_or("bit").alias("bits"))
    places = F.filter(F.sequence(F.lit(0), F.lit(BLOCK - 1)), lambda i: F.getbit("bits", i) == 1)
    seqs = held.select("column_name", "value", F.transform(places, lambda i: (F.col("block") * BLOCK + i).cast("int")).alias("seqs"))
    first = F.min(F.element_at("seqs", 1)).over(Window.partitionBy("column_name", "value"))
    found = seqs.withColumn("first", first).select("column_name", "first", F.explode("seqs").alias("seq")).groupBy("seq", "column_name").agg(
        F.count("*").alias("distinct_values"), F.count_if(F.col("seq") == F.col("first")).alias("new_values")
    )
    every = order.select(name_col, "seq", F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    profiles = every.join(sizes.select("seq", F.inline("sizes")), ["seq", "column_name"], "left").join(found, ["seq", "column_name"], "left")
    return profiles.fillna(0).select(name_col, "column_name", "filled", "distinct_values", "new_values", "max_length")
