"""Remove long word sequences that an earlier document already holds.

Every run of ``WINDOW`` words is an edge of a de Bruijn graph of the corpus.
Neighbouring edges that share their smallest ten-word hash (minimizer) are compacted
to one path before anything is shuffled, so a table row stands for about twenty
words. Equal paths are merged by a grouping. A minimizer with a single path doesn't
branch, and the path's first document owns all of its edges. Where paths branch,
only their distinct forms are unfolded again, from the source coordinates, and each
edge is matched by itself. The result is the same as comparing every edge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.sources.workspace import new_work_dir

WINDOW = 50
GRAM = 10
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PATH = ["minimizer", "path"]
_GONE = "struct<n_words:long,n_removed:long,kept:string>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _rolled(hashes: np.ndarray, n: int, step: int = 1) -> np.ndarray:
    """Hashes of every ``n`` entries that lie ``step`` apart."""
    length = len(hashes) - (n - 1) * step
    found = np.zeros(length, np.uint64)
    for i in range(n):
        found = _mixed(found + hashes[i * step : i * step + length] + np.uint64(1))
    return found


def edges(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ten-word grams and of all windows of at least ``WINDOW`` words."""
    grams = _rolled(np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64), GRAM)
    return grams, _rolled(grams, WINDOW // GRAM, GRAM)


def paths(text: str | None) -> tuple[np.ndarray, ...]:
    """``(minimizer, path hash, first window, windows)`` of each compacted path of a text."""
    words = WORD.findall(text or "")
    if len(words) < WINDOW:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    grams, windows = edges(words)
    places = np.arange(len(windows))
    lowest = places + np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1).argmin(1)
    starts = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    sizes = np.diff(np.r_[starts, len(windows)])
    inside = (places - np.repeat(starts, sizes)).astype(np.uint64)
    whole = np.add.reduceat(_mixed(windows + inside * np.uint64(0x9E3779B97F4A7C15)), starts)
    return grams[lowest[starts]], whole, starts, sizes


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            minimizer, path, at, n = paths(text.as_py())
            if len(at):
                columns = [pa.array(np.full(len(at), doc_id)), pa.array(minimizer.view(np.int64)), pa.array(path.view(np.int64)), pa.array(at), pa.array(n)]
                yield pa.record_batch(columns, ["doc_id", *_PATH, "at", "n"])


def _unfolded(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The window hashes of each listed path of a text."""
    found = []
    for text, wanted in zip(texts, places, strict=True):
        _, windows = edges(WORD.findall(text.as_py()))
        windows = windows.view(np.int64)
        found.append([
            {"minimizer": p["minimizer"], "path": p["path"], "windows": windows[p["at"] : p["at"] + p["n"]].tolist()} for p in wanted.as_py()
        ])
    long = pa.int64()
    return pa.array(found, pa.list_(pa.struct([("minimizer", long), ("path", long), ("windows", pa.list_(long))])))


def _cleaned(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    found = []
    for text, runs in zip(texts, repeats, strict=True):
        words = WORD.findall(text.as_py() or "")
        change = np.zeros(len(words) + 1, np.int64)
        for run in runs.as_py() or ():
            starts = run["at"] + np.array(run["inside"] if run["inside"] is not None else range(run["n"]), np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + WINDOW, -1)
        gone = np.cumsum(change)[:-1] > 0
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        found.append({"n_words": len(words), "n_removed": int(gone.sum()), "kept": kept})
    return pa.array(found, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: each text without the words of repeated windows.

    A window is repeated if its words also stand in a document with a smaller
    ``doc_id``. Null and empty texts have no words. Rows without a ``doc_id`` own
    nothing and lose nothing; a repeated ``doc_id`` must carry the same text.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "repeated-spans")
    texts = docs.select("doc_id", "text")
    known = texts.filter("doc_id is not null")
    known.mapInArrow(_paths, "doc_id long, minimizer long, path long, at long, n long").write.parquet(f"{work}/paths")
    places = spark.read.parquet(f"{work}/paths")

    places.groupBy(_PATH).agg(
        F.min(F.struct("doc_id", "at", "n")).alias("first"), F.max("doc_id").alias("last")
    ).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")
    branching = distinct.groupBy("minimizer").agg(F.count("*").alias("forms")).filter("forms > 1").select("minimizer")
    distinct.join(branching, "minimizer", "left_semi").write.parquet(f"{work}/branching")
    branches = spark.read.parquet(f"{work}/branching")

    wanted = branches.groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct(*_PATH, F.col("first.at").alias("at"), F.col("first.n").alias("n"))).alias("places")
    )
    kind = "array<struct<minimizer:long,path:long,windows:array<long>>>"
    unfolded = known.join(wanted, "doc_id").select("doc_id", F.explode(F.arrow_udf(_unfolded, kind)("text", "places")).alias("p"))
    unfolded.select("doc_id", "p.minimizer", "p.path", F.posexplode("p.windows").alias("inside", "window")).write.parquet(f"{work}/windows")
    windows = spark.read.parquet(f"{work}/windows")
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other")).filter("owner < other")
    owned = windows.join(owners.select("window", "owner"), "window").groupBy(_PATH).agg(
        F.collect_set(F.struct("inside", "owner")).alias("owned")
    )

    first = F.col("first.doc_id").alias("owner")
    repeated = distinct.filter("first.doc_id < last").select(*_PATH, first).join(owned, _PATH, "full")
    hits = places.join(repeated, _PATH).select(
        "doc_id",
        "at",
        "n",
        F.when(
            F.coalesce(F.col("owner") < F.col("doc_id"), F.lit(False)), F.lit(None)
        ).otherwise(
            F.transform(F.filter(F.coalesce("owned", F.array()), lambda w: w["owner"] < F.col("doc_id")), lambda w: w["inside"])
        ).alias("inside"),
    ).filter("inside is null or size(inside) > 0")
    by_doc = hits.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set(F.struct("at", "n", "inside")).alias("_runs"))
    cleaned = texts.join(by_doc, texts["doc_id"] == by_doc["_doc"], "left")
    return cleaned.select("doc_id", F.arrow_udf(_cleaned, _GONE)("text", "_runs").alias("c")).select("doc_id", "c.*")


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the rest."""
    cleaned = drop_repeated_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
