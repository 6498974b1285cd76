"""Fuzzy screening of the parties on the exclusion list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.operators.screening import party_names, similar_parties
from rostersnap.plans.inputs import NAME_COL, SNAPSHOT_PREFIX, exclusion_rows


def fuzzy_name_screening(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """All parties on the list that are likely the same despite accents, case, spaces, punctuation or up to two typing errors."""
    rows = exclusion_rows(spark, tables_dir).filter(F.col(NAME_COL).startswith(prefix))
    return similar_parties(party_names(rows))


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "fuzzy_name_screening",
)
