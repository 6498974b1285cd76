"""Listing of a landing folder as a DataFrame ``(path, size_bytes, modified_at)``.

The same schema is used for a live folder and for a stored listing table, so the
catalog operators work on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostersnap.sources import fs
from rostersnap.sources.local import small_table

LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every object stored under ``root`` (recursively, hidden and empty ones included)."""
    entries = fs.list_files(spark, root)
    rows = [(e.path, e.size_bytes, e.modified_at) for e in entries]
    return small_table(spark, rows, LISTING_SCHEMA)


def landing_root(spark: SparkSession, root: str) -> str:
    """Qualified root with one trailing slash, comparable with listed paths."""
    return fs.qualify(spark, root).rstrip("/") + "/"
