"""Find benchmark passages in documents with a distributed positional index.

Every benchmark item is cut into phrases of consecutive words. The index, a table
written once, holds the positions (postings) in the documents of every word that
some phrase contains. Each phrase is looked up by its rarest word: that word's
postings, shifted by its place in the phrase, are the only places where the phrase
can start. The whole phrase is then compared there. Everything is built-in
DataFrame functions. The small tables are written first, so Spark knows their real
size and broadcasts them only if that is below the session's limit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.sources.workspace import new_work_dir

PHRASE_WORDS = 10
#: Every character but the ASCII ones that aren't digits or lower-case letters. Java matches the negated form six times slower.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def index_words(text: Column) -> Column:
    """Words of ``text`` with A-Z in lower case; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def benchmark_phrases(items: DataFrame, n: int = PHRASE_WORDS) -> DataFrame:
    """``(item_id, phrase)``: every ``n`` consecutive words; a shorter item is one phrase."""
    words = items.select("item_id", index_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), n).alias("phrase")
    ).distinct()


def find_phrases(docs: DataFrame, items: DataFrame, n: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: an array of ``(start, length, item_id)``.

    ``start`` counts words from 1. Each input row gets its own result, also when
    ids repeat. Documents or items without words match nothing.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "phrases")
    benchmark_phrases(items, n).write.parquet(f"{work}/phrases")
    phrases = spark.read.parquet(f"{work}/phrases")
    phrases.select(F.explode("phrase").alias("word")).distinct().write.parquet(f"{work}/terms")

    keyed = docs.withColumn("_text_hash", F.xxhash64("text"))
    postings = keyed.select("doc_id", "_text_hash", F.posexplode(index_words(F.col("text"))).alias("at", "word"))
    postings.join(spark.read.parquet(f"{work}/terms"), "word").write.parquet(f"{work}/index")
    index = spark.read.parquet(f"{work}/index")
    index.groupBy("word").count().write.parquet(f"{work}/counts")

    by_word = phrases.select("item_id", "phrase", F.posexplode("phrase").alias("place", "word"))
    rarest = F.min_by(F.struct("word", "place"), F.struct(F.coalesce("count", F.lit(0)), "place")).alias("rarest")
    anchored = by_word.join(spark.read.parquet(f"{work}/counts"), "word", "left").groupBy("item_id", "phrase").agg(rarest)
    anchored.select(
        F.col("rarest.word").alias("word"),
        F.col("rarest.place").alias("place"),
        F.size("phrase").alias("length"),
        F.xxhash64("phrase").alias("phrase_hash"),
        "item_id",
    ).write.parquet(f"{work}/anchors")

    places = (
        index.join(spark.read.parquet(f"{work}/anchors"), "word")
        .withColumn("start", F.col("at") - F.col("place") + 1)
        .filter("start > 0")
        .groupBy("doc_id", "_text_hash")
        .agg(F.collect_set(F.struct("start", "length", "item_id", "phrase_hash")).alias("_places"))
        .select(F.col("doc_id").alias("_doc"), F.col("_text_hash").alias("_hash"), "_places")
    )
    same_row = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_hash") == F.col("_hash"))
    joined = keyed.join(places, same_row, "left").withColumn("_words", index_words(F.col("text")))
    # The outer transform binds the words once per row; else they would be split again for each place.
    found = F.transform(
        F.array("_words"),
        lambda words: F.filter(
            F.coalesce("_places", F.array()),
            lambda p: F.xxhash64(F.slice(words, p["start"], p["length"])) == p["phrase_hash"],
        ),
    )[0]
    return joined.withColumns({"n_words": F.size("_words").cast("long"), "matches": found}).drop(
        "_text_hash", "_doc", "_hash", "_places", "_words"
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document belong to passages of benchmark items, and of which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    matched = find_phrases(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    covered = F.array_distinct(
        F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1)))
    )
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return matched.select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
