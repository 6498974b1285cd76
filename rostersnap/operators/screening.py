"""Find parties on a list that are likely the same despite how their names are spelled.

Names are folded first, in every script, so case, accents, spaces and punctuation don't
matter, and all spellings with one folded name are a group. Two names up to two edits
apart become equal when the right letters, at most two of each, are left out. So each
name is listed under all its shortened forms, and only names that share one are compared.
Common first names or words don't add comparisons, as a shared form covers nearly the
whole name.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersnap.operators.matching import MAX_EDITS, fold
from rostersnap.sources.workspace import new_work_dir

#: Folded names up to this length may differ by one edit, longer ones by two.
SHORT_NAME = 8
#: Odd number whose powers weigh the letters of a name by their places.
WEIGHT = 0x9E3779B97F4A7C15
#: Shortened forms that are handed on together.
FORMS_AT_ONCE = 1 << 17


def party_names(rows: DataFrame) -> DataFrame:
    """``(kind, folded, spellings, rows)``: every folded name with the ways it is stored and its number of rows.

    A party with a last name is a person, named by last and first name; others go by
    their business name. Parties without letters and digits are left out.
    """
    names = {c.lower(): F.coalesce(c, F.lit("")) for c in ("LASTNAME", "FIRSTNAME", "BUSNAME")}
    stored = rows.groupBy(*[c.alias(name) for name, c in names.items()]).agg(F.count("*").alias("rows"))
    keyed = stored.withColumns({"last": fold(F.col("lastname")), "first": fold(F.col("firstname")), "business": fold(F.col("busname"))})
    person = F.col("last") != ""
    spelling = F.when(person, F.concat_ws(", ", "lastname", "firstname")).otherwise(F.col("busname"))
    named = keyed.select(
        F.when(person, "person").otherwise("entity").alias("kind"),
        F.when(person, F.concat("last", "first")).otherwise(F.col("business")).alias("folded"),
        spelling.alias("spelling"),
        "rows",
    )
    groups = named.filter("folded != ''").groupBy("kind", "folded")
    return groups.agg(F.array_sort(F.collect_set("spelling")).alias("spellings"), F.sum("rows").alias("rows"))


@functools.cache
def _places(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers that weigh the letters of a name of ``length``, and all pairs of its letters."""
    powers = np.cumprod(np.full(length + MAX_EDITS, WEIGHT, np.uint64))
    return powers, *np.triu_indices(length, 1)


def shortened_forms(name: str) -> np.ndarray:
    """Hashes of ``name`` whole, without each letter, and if it isn't short without every two letters.

    A hash is the weighted sum of the letters, so those of shortened forms come from sums over parts of the name.
    """
    letters = np.frombuffer(name.encode("utf-32-le"), np.uint32).astype(np.uint64)
    n = len(letters)
    powers, i, j = _places(n)
    # Sums up to each letter, in its own place and moved left by one and two places.
    own, by_one, by_two = (np.concatenate(([np.uint64(0)], np.cumsum(letters * powers[k : k + n]))) for k in (2, 1, 0))
    forms = [own[n:], own[:n] + by_one[n] - by_one[1:]]
    if n > SHORT_NAME:
        forms.append(own[i] + by_one[j] - by_one[i + 1] + by_two[n] - by_two[j + 1])
    return np.unique(np.concatenate(forms)).view(np.int64)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, form)`` of ``(id, folded)``, in batches of bounded size."""
    ids, forms, size = [], [], 0

    def batch() -> pa.RecordBatch:
        return pa.record_batch({"id": np.repeat(np.array(ids, np.int64), [len(f) for f in forms]), "form": np.concatenate(forms)})

    for rows in batches:
        for number, name in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            ids.append(number)
            forms.append(shortened_forms(name))
            size += len(forms[-1])
            if size >= FORMS_AT_ONCE:
                yield batch()
                ids, forms, size = [], [], 0
    if ids:
        yield batch()


def similar_parties(parties: DataFrame) -> DataFrame:
    """``(kind, spellings, rows, other_spellings, other_rows, distance)``: all likely matches among ``party_names``.

    A name stored in several ways matches itself, with distance 0 and no other spellings.
    Each pair of different folded names appears once, the alphabetically smaller one first.
    """
    # Written once, so that the numbers of the parties stay the same wherever they are read.
    spark, path = parties.sparkSession, f"{new_work_dir(parties.sparkSession, 'parties')}/parties"
    parties.withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    parties = spark.read.parquet(path)

    # Forms are many times the names, so they carry only numbers and are never sent whole to every task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    forms = parties.select("id", "folded").repartition(tasks, "id").mapInArrow(_listed, "id bigint, form bigint")
    met = forms.alias("a").hint("merge").join(forms.alias("b"), F.col("a.form") == F.col("b.form")).filter("a.id < b.id")
    met = met.select("a.id", F.col("b.id").alias("other")).distinct()

    party = F.struct("folded", "kind", "spellings", "rows")
    pairs = met.join(parties.select("id", party.alias("a")), "id").join(parties.select(F.col("id").alias("other"), party.alias("b")), "other")
    distance = F.levenshtein("a.folded", "b.folded", MAX_EDITS)
    allowed = F.when(F.least(F.length("a.folded"), F.length("b.folded")) <= SHORT_NAME, 1).otherwise(MAX_EDITS)
    close = pairs.filter("a.kind = b.kind").withColumn("distance", distance).filter(F.col("distance").between(0, allowed))
    ordered = close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance")
    near = ordered.select("a.kind", "a.spellings", "a.rows", F.col("b.spellings").alias("other_spellings"), F.col("b.rows").alias("other_rows"), "distance")
    none = {"other_spellings": F.array().cast("array<string>"), "other_rows": F.lit(0).cast("bigint"), "distance": F.lit(0)}
    return near.union(parties.filter(F.size("spellings") > 1).withColumns(none).select(near.columns))
