"""Reports over the stored snapshot rows: sizes, repeats, dates, keys and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.functions.dates import compact_date
from rostersnap.functions.snapshots import name_date
from rostersnap.operators import quality, sketches
from rostersnap.operators.clean import blank_nulls
from rostersnap.operators.dates import PARITY_DATE_COLUMNS
from rostersnap.operators.lookup import lookup_enrich
from rostersnap.operators.snapshots import newest, rows_of, stored_snapshots
from rostersnap.plans.inputs import (
    NAME_COL,
    NO_NPI,
    SNAPSHOT_PREFIX,
    authorities,
    exclusion_rows,
    raw_fields,
    valid_npi,
)
from rostersnap.sources.dimension import AUTHORITY_KEY


def newest_rows(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Stored rows of the newest snapshot (greatest date in the name, then greatest name)."""
    rows = exclusion_rows(spark, tables_dir)
    return rows_of(rows, newest(stored_snapshots(rows, prefix)).name)


def rows_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored snapshot file: its date, rows, distinct rows and rows without a provider number."""
    rows = exclusion_rows(spark, tables_dir)
    sizes = quality.snapshot_sizes(rows, raw_fields(rows), F.coalesce("NPI", F.lit("")).isin(*NO_NPI), NAME_COL)
    return sizes.select(NAME_COL, name_date(NAME_COL).alias("snapshot_date"), "rows", "distinct_rows", "no_npi_rows")


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot files holding repeated lines: repeated tuples and extra copies."""
    rows = exclusion_rows(spark, tables_dir)
    return quality.duplicate_rows(rows, raw_fields(rows), NAME_COL)


def enrichment_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authority keys of the newest snapshot, their rows and whether the lookup knows them."""
    rows = newest_rows(spark, tables_dir)
    return quality.key_match_report(rows, "EXCLTYPE", authorities(spark, tables_dir), AUTHORITY_KEY)


def date_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date column of the newest snapshot: valid, blank, zero-placeholder and invalid counts."""
    rows = newest_rows(spark, tables_dir)
    columns = [c for c in raw_fields(rows) if c.lower() in PARITY_DATE_COLUMNS]
    return quality.date_quality(rows, columns)


def exclusions_by_authority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct provider numbers of the newest snapshot per legal authority.

    Rows are first reduced to one per (key, provider number), so the lookup join
    and the final grouping see distinct pairs instead of every row; unmatched keys
    fall together under a null authority.
    """
    rows = blank_nulls(newest_rows(spark, tables_dir).select("EXCLTYPE", "NPI"))
    pairs = rows.groupBy(F.col("EXCLTYPE").alias(AUTHORITY_KEY), F.col("NPI").alias("npi")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    named = lookup_enrich(pairs, authorities(spark, tables_dir), AUTHORITY_KEY, ["ssa_num", "excl_description"])
    per_npi = named.groupBy("ssa_num", "excl_description", "npi").agg(F.sum("_n").alias("_n"))
    return per_npi.groupBy("ssa_num", "excl_description").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count_if(~F.col("npi").isin(*NO_NPI)).cast("bigint").alias("distinct_npis"),
    )


def exclusions_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest snapshot per year the exclusion took effect (null when undated)."""
    rows = newest_rows(spark, tables_dir)
    year = F.year(compact_date("EXCLDATE")).alias("excl_year")
    return rows.groupBy(year).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def waiver_state_audit(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """What the waiver-state column holds across all snapshots: values, rows, codes or dates."""
    rows = exclusion_rows(spark, tables_dir).filter(F.col(NAME_COL).startswith(prefix))
    return quality.value_profile(rows, "WVRSTATE")


def approx_distinct_npis_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct provider numbers per stored snapshot file."""
    rows = exclusion_rows(spark, tables_dir)
    return sketches.approx_distinct(rows, NAME_COL, F.when(valid_npi(), F.col("NPI")), "distinct_npis")


def approx_exclusion_age_quantiles(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of exclusion age (days) at each snapshot date."""
    rows = exclusion_rows(spark, tables_dir).filter(F.col(NAME_COL).startswith(prefix))
    age = F.datediff(name_date(NAME_COL), compact_date("EXCLDATE")).cast("bigint")
    return sketches.approx_quantiles(rows, NAME_COL, age, [0.1, 0.5, 0.9], ["p10", "p50", "p90"])


def reinstated_still_listed(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per dated snapshot: rows whose reinstatement date had already passed while still listed.

    ``reinstated_rows`` have a valid reinstatement date on or before the snapshot
    date, ``scheduled_rows`` one after it. One scan and one aggregation by
    snapshot, combined map-side.
    """
    rows = exclusion_rows(spark, tables_dir).filter(F.col(NAME_COL).startswith(prefix))
    day = name_date(NAME_COL)
    rein = compact_date("REINDATE")
    per = rows.groupBy(NAME_COL).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(rein <= day).cast("bigint").alias("reinstated_rows"),
        F.count_if(rein > day).cast("bigint").alias("scheduled_rows"),
    )
    dated = per.withColumn("snapshot_date", name_date(NAME_COL)).filter(F.col("snapshot_date").isNotNull())
    return dated.select(NAME_COL, "snapshot_date", "rows", "reinstated_rows", "scheduled_rows")


def exclusions_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest snapshot per state, with lower-case and padded codes folded together.

    ``state`` is the stored code trimmed of spaces and upper-cased (null read as
    ``''``); ``raw_variants`` counts the distinct stored spellings behind it and
    ``distinct_npis`` the distinct provider numbers other than the "none" values.
    Rows are first reduced per (raw code, provider number), combined map-side,
    so the states that hold most rows cost no more than the others.
    """
    rows = blank_nulls(newest_rows(spark, tables_dir).select(F.col("STATE").alias("_raw"), "NPI"))
    pairs = rows.groupBy("_raw", "NPI").agg(F.count(F.lit(1)).alias("_n"))
    folded = pairs.withColumn("_code", F.upper(F.trim(F.col("_raw"))))
    per_npi = folded.groupBy("_code", "NPI").agg(F.sum("_n").alias("_n"))
    totals = per_npi.groupBy("_code").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count_if(~F.col("NPI").isin(*NO_NPI)).cast("bigint").alias("distinct_npis"),
    )
    variants = folded.groupBy("_code").agg(F.countDistinct("_raw").cast("bigint").alias("raw_variants"))
    joined = totals.join(variants, "_code")
    return joined.select(F.col("_code").alias("state"), "rows", "raw_variants", "distinct_npis")


# Jobs of this module that take (spark, tables_dir).
JOBS = (
    "rows_per_snapshot",
    "duplicate_row_report",
    "enrichment_match_report",
    "date_quality_report",
    "exclusions_by_authority",
    "exclusions_by_year",
    "waiver_state_audit",
    "approx_distinct_npis_per_snapshot",
    "approx_exclusion_age_quantiles",
    "reinstated_still_listed",
    "exclusions_by_state",
)
