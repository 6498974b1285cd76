"""The legal-authority lookup, delivered as tab-separated lines.

Each line is ``section<TAB>cross reference<TAB>description`` with no header,
quoting or trimming: a trailing space in a description stays. The join key is the
section with everything but ASCII letters and digits removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.functions.names import authority_key

AUTHORITY_COLUMNS = ("ssa_num", "42_usc_num", "excl_description")
AUTHORITY_KEY = "excltype"


def authority_dimension(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lookup rows ``ssa_num, 42_usc_num, excl_description, excltype`` from delivered lines.

    A line without exactly three fields fails the query, naming the line.
    """
    fields = F.split(F.col(line_col), "\t")
    bad = F.raise_error(F.concat(F.lit("authority line does not have three tab-separated fields: "), F.col(line_col)))
    checked = F.when(F.size(fields) == 3, fields).otherwise(bad.cast("array<string>"))
    parsed = lines.select(checked.alias("_f"))
    out = parsed.select(*[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(AUTHORITY_COLUMNS)])
    return out.withColumn(AUTHORITY_KEY, authority_key("ssa_num"))


def inline_dimension(spark: SparkSession, text: str, columns: Sequence[str], sep: str = "\t") -> DataFrame:
    """A small table from delimited text: one row per line, no header, quoting or trimming.

    A line without exactly ``len(columns)`` fields fails the query, naming it.
    """
    lines = spark.range(1).select(F.explode(F.split(F.lit(text), "\n")).alias("line"))
    fields = F.split(F.col("line"), regex_escape(sep))
    bad = F.raise_error(F.concat(F.lit(f"line does not have {len(columns)} fields: "), F.col("line")))
    checked = F.when(F.size(fields) == len(columns), fields).otherwise(bad.cast("array<string>"))
    parsed = lines.select(checked.alias("_f"))
    return parsed.select(*[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(columns)])


def regex_escape(text: str) -> str:
    """``text`` as a literal pattern for Spark's regular-expression functions."""
    return "".join("\\" + c if not c.isalnum() and c not in ("\t", " ") else c for c in text)


def dimension_from_text(spark: SparkSession, text: str) -> DataFrame:
    """The authority lookup from its delivered text itself: one tab-separated line per row."""
    dim = inline_dimension(spark, text, AUTHORITY_COLUMNS)
    return dim.withColumn(AUTHORITY_KEY, authority_key("ssa_num"))
