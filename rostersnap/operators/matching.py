"""Match an outside roster with listed parties, by number, name, business or spelling.

Names are compared folded: decomposed, without accents, in upper case, letters and
digits only, in every script. Spellings up to two edits apart are found without
comparing all names. A listed name is cut into three pieces, and two edits leave at
least one piece whole. That piece stands in the other name too, shifted by two places
at most, so a join on pieces (and the birth date) meets every such pair. Since the piece
is part of the key, a stand-in birth date that many people share doesn't pile up.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rostersnap.functions.dates import compact_date

NO_NUMBER = ("", "0000000000")
MAX_EDITS = 2
#: The tests in order of strength; a pair is reported with the first that holds.
BASES = ("npi", "name", "business", "spelling")
LISTED = ("NPI", "LASTNAME", "FIRSTNAME", "BUSNAME", "DOB", "ZIP", "EXCLTYPE", "EXCLDATE")
_DROPPED = re.compile(r"[\W_]+")


def folded(name: str | None) -> str:
    """``name`` without accents, case, spaces and punctuation; empty for null."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.combining(c))
    return _DROPPED.sub("", letters.upper())


@F.arrow_udf(StringType())
def fold(names: pa.Array) -> pa.Array:
    """``folded`` of a column."""
    return pa.array([folded(name) for name in names.to_pylist()], pa.string())


def _text(name: str) -> Column:
    return F.coalesce(name, F.lit(""))


def listed_parties(rows: DataFrame) -> DataFrame:
    """Distinct ``LISTED`` columns of raw rows (nulls as ``''``) with their folded names and birth date."""
    distinct = rows.select(*[_text(c).alias(c) for c in LISTED]).distinct()
    return with_keys(distinct, "LASTNAME", "FIRSTNAME", "BUSNAME").withColumn("born", compact_date("DOB"))


def members_with_keys(members: DataFrame) -> DataFrame:
    """``(member_id, npi, born, zip5, last, first, business)`` of roster members."""
    named = members.select("member_id", _text("npi").alias("npi"), F.col("birth_date").alias("born"), F.substring(_text("zip"), 1, 5).alias("zip5"), "last_name", "first_name", "business_name")
    return with_keys(named, "last_name", "first_name", "business_name").drop("last_name", "first_name", "business_name")


def with_keys(df: DataFrame, last: str, first: str, business: str) -> DataFrame:
    return df.withColumns({"last": fold(F.col(last)), "first": fold(F.col(first)), "business": fold(F.col(business))})


def piece_bounds(length: Column) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of the three pieces of a name."""
    cuts = [F.floor(length * i / (MAX_EDITS + 1)).cast("int") for i in range(MAX_EDITS + 2)]
    return [(cuts[i] + 1, cuts[i + 1] - cuts[i]) for i in range(MAX_EDITS + 1)]


def _piece(number: int, length: Column, text: Column) -> Column:
    return F.xxhash64(F.lit(number), length, text)


def own_pieces(name: Column) -> Column:
    """The three pieces of a listed name, with its length."""
    length = F.length(name)
    return F.array(*[_piece(i, length, F.substring(name, start, n)) for i, (start, n) in enumerate(piece_bounds(length))])


def possible_pieces(name: Column) -> Column:
    """Every piece that must be tried to meet each name up to two edits away from ``name``.

    Of the edits, at most ``i`` stand before piece ``i`` and at most ``MAX_EDITS - i`` after it for some whole piece,
    so it is shifted by no more than that, counted from the start and from the end of the name.
    """
    found = []
    for more in range(-MAX_EDITS, MAX_EDITS + 1):
        length = F.length(name) + more
        for i, (start, n) in enumerate(piece_bounds(length)):
            after = MAX_EDITS - i
            for shift in range(max(-i, -more - after), min(i, -more + after) + 1):
                at = start + shift
                inside = (length > 0) & (at >= 1) & (at + n - 1 <= F.length(name))
                found.append(F.when(inside, _piece(i, length, F.substring(name, at, n))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def similar_names(left: DataFrame, right: DataFrame, on: str, name: str) -> DataFrame:
    """``(left.*, right.*)`` as structs ``a`` and ``b`` with equal ``on`` and ``name`` at most two edits apart.

    Null keys and empty names match nothing. A pair may appear once for each piece it shares. Pieces are many times
    the rows they come from, so both sides are shuffled and sorted, never sent whole to every task.
    """

    def pieces(df: DataFrame, side: str, cut: Callable[[Column], Column]) -> DataFrame:
        named = df.filter((F.col(name) != "") & F.col(on).isNotNull())
        return named.select(F.struct("*").alias(side), F.explode(cut(F.col(name))).alias("piece")).withColumn("key", F.xxhash64(f"{side}.{on}", "piece")).drop("piece")

    met = pieces(left, "a", possible_pieces).hint("merge").join(pieces(right, "b", own_pieces), "key")
    return met.filter((F.col(f"a.{on}") == F.col(f"b.{on}")) & (F.levenshtein(f"a.{name}", f"b.{name}", MAX_EDITS) >= 0)).select("a", "b")


def matches(members: DataFrame, parties: DataFrame, bases: tuple[str, ...] = BASES) -> DataFrame:
    """``(member_id, party, basis)``: every pair for which a test of ``bases`` holds, with the strongest one.

    ``members`` come from ``members_with_keys``; ``parties`` have ``NPI``, ``last``, ``first`` and ``born``
    (``business`` and ``ZIP`` too for all tests), and ``party`` holds all their columns.
    """
    listed = parties.select(F.struct(*parties.columns).alias("party"))
    people = (F.col("last") != "") & F.col("born").isNotNull()

    def joined(basis: str, ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
        return ours.join(theirs, keys).select("member_id", "party", F.lit(BASES.index(basis)).alias("rank"))

    def keyed(columns: dict[str, Column]) -> DataFrame:
        return listed.select("party", *[c.alias(name) for name, c in columns.items()])

    party = {name: F.col(f"party.{name}") for name in parties.columns}
    found = []
    if "npi" in bases:
        ours = members.filter(~F.col("npi").isin(*NO_NUMBER)).select("member_id", "npi")
        found.append(joined("npi", ours, keyed({"npi": party["NPI"]}), ["npi"]))
    if "name" in bases:
        names = ["last", "first", "born"]
        found.append(joined("name", members.filter(people).select("member_id", *names), keyed({n: party[n] for n in names}), names))
    if "business" in bases:
        ours = members.filter((F.col("business") != "") & (F.col("zip5") != "")).select("member_id", "business", "zip5")
        theirs = keyed({"business": party["business"], "zip5": F.substring(party["ZIP"], 1, 5)})
        found.append(joined("business", ours, theirs, ["business", "zip5"]))
    if "spelling" in bases:
        whole = F.concat("last", "first")
        theirs = keyed({"born": party["born"], "whole": F.concat(party["last"], party["first"])})
        near = similar_names(members.select("member_id", "born", whole.alias("whole")), theirs, "born", "whole")
        found.append(near.select("a.member_id", "b.party", F.lit(BASES.index("spelling")).alias("rank")))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    best = pairs.groupBy("member_id", "party").agg(F.min("rank").alias("rank"))
    return best.select("member_id", "party", F.element_at(F.array(*map(F.lit, BASES)), F.col("rank") + 1).alias("basis"))
