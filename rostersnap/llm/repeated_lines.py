"""Delete lines that occurred before.

Every line has a hash, and each hash is joined to the first document that holds it
only, never to all others. So every repeated line goes, in runs of any length and
whatever stands around it. Earlier means a smaller ``doc_id``, or an earlier place in
the same document, so a first occurrence always stays.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.sources.workspace import new_work_dir

_SHORTENED = "struct<text:string,n_lines:long,n_removed:long>"


def line_hash(line: str) -> int | None:
    """A signed hash of a line without the white space around it; None for a blank line."""
    line = line.strip()
    return int.from_bytes(xxhash.xxh64_digest(line), "big", signed=True) if line else None


def _line_hashes(texts: pa.Array) -> pa.Array:
    """The distinct hashes of each text's lines."""
    found = [{line_hash(line) for line in (text.as_py() or "").split("\n")} - {None} for text in texts]
    return pa.array([list(hashes) for hashes in found], pa.list_(pa.int64()))


def _shortened(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Texts without the lines whose hashes are ``gone`` or stood further up, and their counts of lines."""
    short, n_lines, n_removed = [], [], []
    for text, hashes in zip(texts, gone, strict=True):
        text, seen, kept, n = text.as_py(), set(hashes.as_py() or ()), [], 0
        lines = (text or "").split("\n")
        for line in lines:
            key = line_hash(line)
            n += key is not None
            if key is None or key not in seen:
                kept.append(line)
                seen.add(key)
        short.append(None if text is None else "\n".join(kept))
        n_lines.append(n)
        n_removed.append(len(lines) - len(kept))
    arrays = [pa.array(short, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64())]
    return pa.StructArray.from_arrays(arrays, ["text", "n_lines", "n_removed"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the shortened ``text``, ``n_lines`` and ``n_removed``.

    Lines are counted without blank ones, which always stay. Null texts stay null.
    Documents without a ``doc_id`` have no place in the order and only lose lines
    that stand further up in their own text.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "repeated-lines")
    hashes = F.arrow_udf(_line_hashes, "array<long>")("text")
    docs.filter("doc_id is not null").select("doc_id", hashes.alias("lines")).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines").select("doc_id", F.explode("lines").alias("line"))
    first = lines.groupBy("line").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    # Written, so that the join can split the documents of a very common line.
    first.select("line", "first_id").write.parquet(f"{work}/first")
    later = lines.join(spark.read.parquet(f"{work}/first"), "line").filter("doc_id != first_id")
    gone = later.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    marked = docs.join(gone, docs["doc_id"] == gone["_doc"], "left")
    marked = marked.withColumn("_short", F.arrow_udf(_shortened, _SHORTENED)("text", "_gone"))
    counts = {name: F.col(f"_short.{name}") for name in ("text", "n_lines", "n_removed")}
    return marked.withColumns(counts).drop("_doc", "_gone", "_short")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stood before, there or in earlier documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
