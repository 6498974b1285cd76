"""Data-quality reports over roster rows: sizes, repeats, dates, keys, quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersnap.functions.dates import is_compact_date
from rostersnap.operators.clean import blank_nulls
from rostersnap.operators.diff import tuple_copies
from rostersnap.operators.lookup import key_matches

ZERO_DATE = "00000000"


def _blank(col: str) -> F.Column:
    return F.coalesce(F.col(f"`{col}`"), F.lit(""))


def snapshot_sizes(
    rows: DataFrame, fields: Sequence[str], no_key: F.Column, name_col: str = "snapshot_file"
) -> DataFrame:
    """Per snapshot: rows, distinct tuples and rows matching ``no_key`` (null read as no match).

    Two aggregations: by (snapshot, tuple), which spreads evenly, then by
    snapshot over the much smaller counts.
    """
    copies = tuple_copies(rows, fields, name_col, no_key=no_key)
    return copies.groupBy(name_col).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.sum(F.when(F.col("no_key"), F.col("copies")).otherwise(0)).cast("bigint").alias("no_npi_rows"),
    )


def duplicate_rows(rows: DataFrame, fields: Sequence[str], name_col: str = "snapshot_file") -> DataFrame:
    """Per snapshot holding repeated tuples: how many tuples repeat and the extra copies."""
    copies = tuple_copies(rows, fields, name_col).filter(F.col("copies") > 1)
    return copies.groupBy(name_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("duplicate_groups"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("extra_rows"),
    )


def date_quality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per date column: rows, valid dates, blanks, zero placeholders and other values.

    One scan and one aggregation for all columns, unpivoted afterwards.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        v = _blank(c)
        valid = is_compact_date(v)
        aggs += [
            F.count_if(valid).alias(f"{c}__valid"),
            F.count_if(v == "").alias(f"{c}__blank"),
            F.count_if(v == ZERO_DATE).alias(f"{c}__zeros"),
            F.count_if(~valid & (v != "") & (v != ZERO_DATE)).alias(f"{c}__invalid"),
        ]
    totals = rows.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c.lower()).alias("column_name"),
                F.col("_rows").alias("rows"),
                *[F.col(f"`{c}__{k}`").alias(k) for k in ("valid", "blank", "zeros", "invalid")],
            )
            for c in columns
        ]
    )
    return totals.select(F.inline(per_column))


def key_match_report(rows: DataFrame, key_col: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Per distinct key value (null read as ``''``): its rows and whether the lookup knows it.

    Rows are counted first (combined map-side, so a hot key costs nothing extra);
    only the distinct keys meet the lookup.
    """
    counts = rows.groupBy(_blank(key_col).alias(key_col.lower())).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return key_matches(counts, dim, key_col.lower(), dim_key)


def value_profile(rows: DataFrame, col: str) -> DataFrame:
    """Per distinct value (null read as ``''``): rows, and whether it looks like a state code or a date."""
    counts = rows.groupBy(_blank(col).alias(col.lower())).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    v = F.col(col.lower())
    return counts.select(
        v,
        "rows",
        v.rlike(r"^[A-Z]{2}\z").alias("is_state_code"),
        is_compact_date(v).alias("is_date"),
    )


# Copies of one repeated row are generated in chunks of at most this many rows,
# so even a row repeated a billion times never builds a large array in one task.
COPY_CHUNK = 4096


def quarantine_split(
    rows: DataFrame,
    fields: Sequence[str],
    dim: DataFrame,
    dim_key: str,
    key_col: str,
    effective_col: str,
    other_dates: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split rows (blanked) into publishable rows and quarantined rows with ``reasons``.

    Reasons, in order: ``unknown_excltype`` (key not in the lookup),
    ``bad_excldate`` (effective date not a valid date), ``bad_date`` (another
    date column neither blank, zero placeholder nor valid), ``duplicate`` (every
    copy of a repeated row beyond the first).

    Copies are identical, so rows are first counted per tuple (combined
    map-side, which also shrinks a huge group of copies to one row per task);
    reasons are computed once per tuple. The first copy carries the tuple's own
    reasons; the other copies are regenerated from the count, chunk by chunk and
    spread over tasks, each with ``duplicate`` added. Publishable plus
    quarantined rows equal the input rows.
    """
    blanked = blank_nulls(rows.select(*[F.col(f"`{c}`") for c in fields]), fields)
    tuples = blanked.groupBy(*fields).agg(F.count(F.lit(1)).alias("_copies"))
    tuples = key_matches(tuples, dim, key_col, dim_key, flag="_known")
    ok_other = [is_compact_date(c) | (F.col(c) == "") | (F.col(c) == ZERO_DATE) for c in other_dates]
    all_ok = ok_other[0]
    for cond in ok_other[1:]:
        all_ok = all_ok & cond
    reasons = F.array(
        F.when(~F.col("_known"), F.lit("unknown_excltype")),
        F.when(~is_compact_date(effective_col), F.lit("bad_excldate")),
        F.when(~all_ok, F.lit("bad_date")),
    )
    tuples = tuples.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))
    cols = [F.col(f"`{c}`") for c in fields]

    publishable = tuples.filter(F.size("reasons") == 0).select(*cols)
    first_bad = tuples.filter(F.size("reasons") > 0).select(*cols, "reasons")

    extra = F.col("_copies") - 1
    chunks = tuples.filter(extra > 0).select(
        *cols,
        F.concat(F.col("reasons"), F.array(F.lit("duplicate"))).alias("reasons"),
        extra.alias("_extra"),
        F.explode(F.sequence(F.lit(0), F.ceil(extra / COPY_CHUNK).cast("bigint") - 1)).alias("_chunk"),
    )
    spread = chunks.repartition(F.xxhash64(*cols, F.col("_chunk")))
    in_chunk = F.least(F.lit(COPY_CHUNK).cast("bigint"), F.col("_extra") - F.col("_chunk") * COPY_CHUNK)
    copies = spread.select(*cols, "reasons", F.explode(F.sequence(F.lit(1).cast("bigint"), in_chunk)).alias("_n"))
    quarantined = first_bad.unionByName(copies.select(*cols, "reasons"))
    return publishable, quarantined
