"""Compact ``yyyyMMdd`` dates.

The roster writes dates as eight digits, uses ``00000000`` for "no date" and
contains padded, dashed, signed and impossible values. A value counts as a date
only when it is exactly eight ASCII digits that form a real calendar date with a
year from 0001 to 9999; everything else becomes null and the row is kept.

Spark's ``try_to_date`` alone is too lenient (it accepts year 0000 and signed
years), so the text is first checked against an anchored pattern. ``\\z`` is used
instead of ``$`` because ``$`` also matches before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostersnap.functions._cols import as_col

COMPACT_DATE_FORMAT = "yyyyMMdd"
EIGHT_DIGITS = r"^[0-9]{8}\z"


def _shape_ok(c: Column) -> Column:
    return c.rlike(EIGHT_DIGITS) & (F.substring(c, 1, 4) != F.lit("0000"))


def compact_date(col: str | Column) -> Column:
    """The date a compact ``yyyyMMdd`` text stands for, or null when it is not one."""
    c = as_col(col)
    return F.when(_shape_ok(c), F.try_to_date(c, COMPACT_DATE_FORMAT))


def is_compact_date(col: str | Column) -> Column:
    """True when the text is a valid compact date; false (never null) otherwise."""
    return F.coalesce(compact_date(col).isNotNull(), F.lit(False))
