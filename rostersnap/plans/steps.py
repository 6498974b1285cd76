"""Single steps of the publish job applied to every stored row.

These expose each step on its own, over the whole stored history, so that each
can be checked and reused: the lookup, header names, date coercion, enrichment
and provenance stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostersnap.operators.dates import DEFAULT_DATE_COLUMNS, coerce_dates as coerce
from rostersnap.operators.headers import header_mapping, normalize_headers as normalize
from rostersnap.operators.lookup import check_lookup, lookup_enrich as enrich
from rostersnap.operators.provenance import stamp_from_name
from rostersnap.plans.inputs import NAME_COL, authorities, exclusion_rows, raw_fields
from rostersnap.sources.dimension import AUTHORITY_COLUMNS, AUTHORITY_KEY
from rostersnap.sources.local import small_table


def authority_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The authority lookup with its derived join key; fails on a repeated key."""
    dim = authorities(spark, tables_dir)
    check_lookup(dim, AUTHORITY_KEY)
    return dim


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw header cell with its 1-based position and published name."""
    header = raw_fields(exclusion_rows(spark, tables_dir))
    rows = header_mapping(header)
    return small_table(spark, rows, "position int, raw_name string, clean_name string")


def coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row under published names with the four date columns parsed; nulls kept."""
    rows = normalize(exclusion_rows(spark, tables_dir), keep=(NAME_COL,))
    return coerce(rows, DEFAULT_DATE_COLUMNS)


def lookup_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with the authority attributes of its exact key; misses get nulls."""
    rows = normalize(exclusion_rows(spark, tables_dir), keep=(NAME_COL,))
    return enrich(rows, authorities(spark, tables_dir), on=AUTHORITY_KEY, attributes=AUTHORITY_COLUMNS)


def stamp_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row stamped with the date of the snapshot file it came from."""
    return stamp_from_name(exclusion_rows(spark, tables_dir), NAME_COL)


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "authority_dimension",
    "normalize_headers",
    "coerce_dates",
    "lookup_enrich",
    "stamp_provenance",
)
