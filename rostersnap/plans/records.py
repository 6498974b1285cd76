"""Stable record ids: one id for all rows that describe the same excluded party."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.functions.dates import is_compact_date
from rostersnap.operators.clean import blank_nulls
from rostersnap.functions.snapshots import name_date
from rostersnap.operators.records import connected_components
from rostersnap.operators.snapshots import newest, stored_snapshots
from rostersnap.plans.inputs import NAME_COL, NO_NPI, SNAPSHOT_PREFIX, exclusion_rows, raw_fields
from rostersnap.sources.workspace import checkpoint_root


def _norm(col: str) -> F.Column:
    return F.upper(F.trim(F.col(col)))


def link_keys() -> F.Column:
    """The link keys of a node, as an array of typed keys (arrays compare exactly).

    A shared provider number (other than the "none" values); a shared last name,
    first name and valid birth date; a shared entity name and ZIP. Names are
    upper-cased and trimmed; an empty last or entity name links nothing.
    """
    npi = F.when(~F.col("NPI").isin(*NO_NPI), F.array(F.lit("npi"), F.col("NPI")))
    person = F.when(
        (_norm("LASTNAME") != "") & is_compact_date("DOB"),
        F.array(F.lit("person"), _norm("LASTNAME"), _norm("FIRSTNAME"), F.col("DOB")),
    )
    entity = F.when(_norm("BUSNAME") != "", F.array(F.lit("entity"), _norm("BUSNAME"), F.col("ZIP")))
    return F.filter(F.array(npi, person, entity), lambda k: k.isNotNull())


def linked_rows(spark: SparkSession, tables_dir: str, prefix: str, facts: dict[str, F.Column]) -> DataFrame:
    """Distinct raw rows with ``record_id``, the record each belongs to, and ``facts`` aggregated over their files.

    Ids are hashes of a row's own fields, so they are the same in every run. (Among a billion distinct rows, two
    share a 64-bit hash with a probability of about 3 %.)
    """
    checkpoint_root(spark)
    rows = exclusion_rows(spark, tables_dir)
    fields = raw_fields(rows)
    listed = blank_nulls(rows.filter(F.col(NAME_COL).startswith(prefix)), fields)
    distinct = listed.groupBy(*fields).agg(F.count("*").alias("copies"), *[fact.alias(name) for name, fact in facts.items()])
    nodes = distinct.drop("copies").withColumn("node", F.xxhash64(*fields)).checkpoint()
    edges = nodes.select("node", F.explode(link_keys()).alias("key"))
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("record_id", F.coalesce("component", "node")).drop("node", "component")


def stable_record_ids(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Every distinct row of the 'excl' snapshots with the id and size of the record it belongs to."""
    labelled = linked_rows(spark, tables_dir, prefix, {})
    sizes = labelled.groupBy("record_id").agg(F.count(F.lit(1)).cast("bigint").alias("record_rows"))
    return labelled.join(sizes, "record_id").select(*[c for c in labelled.columns if c != "record_id"], "record_id", "record_rows")


def party_master(spark: SparkSession, tables_dir: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """One master record per excluded party: its numbers, spellings, exclusions and listing period over all files.

    Records are linked by provider number, so no number stands in two of them.
    """
    latest = newest(stored_snapshots(exclusion_rows(spark, tables_dir), prefix)).name
    day = name_date(NAME_COL)
    facts = {"first_listed": F.min(day), "last_listed": F.max(day), "listed_now": F.bool_or(F.col(NAME_COL) == latest)}
    labelled = linked_rows(spark, tables_dir, prefix, facts)

    def known(column: str, *blanks: str) -> F.Column:
        return F.array_sort(F.collect_set(F.when(~F.col(column).isin("", *blanks), F.col(column))))

    return labelled.groupBy("record_id").agg(
        known("NPI", *NO_NPI).alias("npis"),
        known("LASTNAME").alias("last_names"),
        known("BUSNAME").alias("business_names"),
        F.size(F.collect_set(F.struct("EXCLTYPE", "EXCLDATE"))).cast("bigint").alias("exclusions"),
        F.min("first_listed").alias("first_listed"),
        F.max("last_listed").alias("last_listed"),
        F.bool_or("listed_now").alias("listed_now"),
    ).drop("record_id")


# Jobs of this module that take (spark, tables_dir).
JOBS = ("stable_record_ids", "party_master")
