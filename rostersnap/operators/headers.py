"""Header cleaning: raw snapshot headers to published column names.

Renaming only touches the schema, so it costs no pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rostersnap.sources.csv import cleaned_names


def header_mapping(raw: Sequence[str]) -> list[tuple[int, str, str]]:
    """``(position, raw_name, clean_name)`` for each header cell, 1-based; fails on collisions."""
    clean = cleaned_names(raw)
    return [(i + 1, r, c) for i, (r, c) in enumerate(zip(raw, clean, strict=True))]


def normalize_headers(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column except those in ``keep`` by the published-name rule."""
    raw = [c for c in df.columns if c not in keep]
    clean = iter(cleaned_names(raw))
    return df.toDF(*[c if c in keep else next(clean) for c in df.columns])
