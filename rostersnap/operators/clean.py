"""Cleaning a roster snapshot: published names, blanks instead of nulls, parsed dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersnap.operators.dates import DEFAULT_DATE_COLUMNS, coerce_dates
from rostersnap.operators.headers import normalize_headers


def blank_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Read null as ``''`` in the given text columns (default: all but none); order is kept."""
    targets = set(df.columns if columns is None else columns)
    return df.select(
        *[(F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) if c in targets else F.col(f"`{c}`")) for c in df.columns]
    )


def clean_roster(
    raw: DataFrame,
    date_columns: Sequence[str] = DEFAULT_DATE_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rename raw headers, turn null text into ``''`` and parse the date columns.

    Columns in ``keep`` (such as the snapshot name) pass through untouched.
    """
    named = normalize_headers(raw, keep)
    text = [c for c in named.columns if c not in keep]
    return coerce_dates(blank_nulls(named, text), date_columns)
