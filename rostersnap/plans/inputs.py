"""Reading the input tables of the roster jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.sources.dimension import authority_dimension

# Snapshot files of the exclusion list are named excl_<yyyyMMdd>.csv.
SNAPSHOT_PREFIX = "excl"
NAME_COL = "snapshot_file"
# Folder whose entries are the landed snapshots, as it stands in the stored listing.
LANDING_ROOT = "/landing/excl_src/"
# Provider numbers that stand for "no number".
NO_NPI = ("0000000000", "")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def exclusion_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exclusion_rows")


def raw_fields(rows: DataFrame) -> list[str]:
    """The raw snapshot columns of stored rows, in table order (everything but the name)."""
    return [c for c in rows.columns if c != NAME_COL]


def authorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authority_dimension(read_table(spark, tables_dir, "authority_lines"))


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_files")


def valid_npi(col: str = "NPI") -> F.Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(*NO_NPI)
