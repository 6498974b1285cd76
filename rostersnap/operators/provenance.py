"""Recording which snapshot each row came from.

The stamp is a timestamp without time zone at midnight of the snapshot date, so
its value does not shift with the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersnap.functions.snapshots import name_date_or_fail

STAMP_COLUMN = "_input_file_date"


def stamp_provenance(df: DataFrame, snapshot_date: dt.date, name: str = STAMP_COLUMN) -> DataFrame:
    """Add the chosen snapshot's date as the last column."""
    return df.withColumn(name, F.lit(snapshot_date).cast("timestamp_ntz"))


def stamp_from_name(df: DataFrame, name_col: str = "snapshot_file", name: str = STAMP_COLUMN) -> DataFrame:
    """Add, per row, the date read from that row's snapshot name; an undated name fails the query."""
    return df.withColumn(name, name_date_or_fail(name_col).cast("timestamp_ntz"))
