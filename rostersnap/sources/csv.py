"""Snapshot CSVs: written and read back with every value intact.

Spark's CSV defaults change values silently: the default escape is a backslash
(which misreads doubled quotes), the writer trims surrounding spaces, and empty
cells read back as null. The options here make a write followed by a read return
every string exactly: doubled-quote escaping, quoted newlines kept inside their
field, no trimming, backslash as ordinary text. Empty cells and nulls both come
back as ``''``, because a roster has no notion of a missing value.

A row with too few or too many fields fails the read (``FAILFAST``), since it
points to a truncated or shifted file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostersnap.functions.names import clean_column_name

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


class HeaderError(ValueError):
    """The header of a snapshot cannot be turned into distinct published names."""


def read_header(spark: SparkSession, path: str, multiline: bool = True) -> list[str]:
    """Raw header cells of one CSV file, exactly as written (empty cells as ``''``)."""
    first = (
        spark.read.options(**{**READ_OPTIONS, "header": "false", "mode": "PERMISSIVE"})
        .option("multiLine", str(multiline).lower())
        .csv(path)
        .first()
    )
    if first is None:
        raise HeaderError(f"{path} has no header row")
    return ["" if v is None else v for v in first]


def cleaned_names(raw: Sequence[str]) -> list[str]:
    """Published names for a raw header; fails when two collide or one is empty."""
    names = [clean_column_name(r) for r in raw]
    seen: dict[str, str] = {}
    for r, n in zip(raw, names, strict=True):
        if not n:
            raise HeaderError(f"header cell {r!r} has no letters, digits or underscores left after cleaning")
        if n in seen:
            raise HeaderError(f"header cells {seen[n]!r} and {r!r} both clean to {n!r}")
        seen[n] = r
    return names


def string_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def csv_string_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    header: Sequence[str],
    multiline: bool = True,
    path_col: str | None = None,
) -> DataFrame:
    """Read snapshot CSV files whose header is ``header``, every field as text.

    Each file's header is checked against ``header`` (``enforceSchema`` off), so a
    file whose columns moved fails instead of being read under the wrong names.
    ``multiline`` must stay on when values may hold line breaks; it makes every
    file one task, so large single files without embedded newlines should turn it
    off to be split. ``path_col`` adds each row's source file (as a URI).
    """
    if isinstance(paths, str):
        paths = [paths]
    df = (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", str(multiline).lower())
        .option("enforceSchema", "false")
        .schema(string_schema(header))
        .csv(list(paths))
    )
    cols = [F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in header]
    if path_col is not None:
        cols.append(F.col("_metadata.file_path").alias(path_col))
    return df.select(cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = (), compression: str = "none") -> None:
    """Write a DataFrame as header CSV that :func:`csv_string_scan` reads back unchanged, compressed or not."""
    writer = df.write.mode(mode).options(**WRITE_OPTIONS, compression=compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
