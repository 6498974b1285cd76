"""Snapshot names carry their date: ``<prefix>_<yyyyMMdd>.<ext>``.

The date is read from the eight characters before the last four (the dot and a
three-letter extension), the same way for plain files and for folders of part
files. The extension itself is not checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostersnap.functions._cols import as_col
from rostersnap.functions.dates import compact_date


def name_date_text(col: str | Column) -> Column:
    """The eight characters before the last four of a snapshot name."""
    return F.substring(as_col(col), -12, 8)


def name_date(col: str | Column) -> Column:
    """The snapshot date encoded in a name, or null when it has no valid date."""
    return compact_date(name_date_text(col))


def name_date_or_fail(col: str | Column, what: str = "snapshot name") -> Column:
    """Like :func:`name_date`, but the query fails naming the entry when the date is invalid."""
    c = as_col(col)
    message = F.concat(F.lit(f"{what} has no valid yyyyMMdd date before its extension: "), c)
    return F.coalesce(name_date(c), F.raise_error(message).cast("date"))
