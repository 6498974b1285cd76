"""Turning compact date text into dates in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from rostersnap.functions.dates import COMPACT_DATE_FORMAT, compact_date

# Date columns of the published exclusion table. The waiver-state column holds
# state codes, so the default keeps it as text; the parity preset also parses it,
# as the original job did, which turns every state code into null.
DEFAULT_DATE_COLUMNS = ("dob", "excldate", "reindate", "waiverdate")
PARITY_DATE_COLUMNS = ("dob", "excldate", "reindate", "waiverdate", "wvrstate")


def coerce_dates(
    df: DataFrame, columns: Sequence[str] = DEFAULT_DATE_COLUMNS, fmt: str = COMPACT_DATE_FORMAT
) -> DataFrame:
    """Replace each listed text column by its date; bad values become null, rows stay.

    The default compact format also requires exactly eight ASCII digits and a
    year from 0001; another ``fmt`` is parsed by Spark's pattern alone.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"date columns not found: {missing}")
    if fmt == COMPACT_DATE_FORMAT:
        return df.withColumns({c: compact_date(f"`{c}`") for c in columns})
    return df.withColumns({c: F.try_to_date(F.col(f"`{c}`"), fmt) for c in columns})
