"""Find benchmark passages whose words have moved apart, by intersecting posting lists.

Documents are indexed as postings ``(document, word, position)``. Less its place in the
phrase, each posting says where the phrase would start. The lists of the two rarest words
are intersected first, those of all words only at the places left. Lists meet in a join on
the exact position wanted, so a frequent word is never one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostersnap.llm.benchmark_overlap import PHRASE_WORDS, benchmark_phrases, index_words
from rostersnap.sources.workspace import new_work_dir


def find_near_phrases(docs: DataFrame, items: DataFrame, n: int = PHRASE_WORDS, gap: int = 1) -> DataFrame:
    """``(doc_id, item_id, start, length)``: phrases whose words all stand within ``gap`` words of their places.

    Places count from the phrase's rarest word; ``start`` is where the phrase would then begin, from 1 and
    possibly before the text. With ``gap`` 0 these are the exact phrases. Up to ``gap`` words may be inserted or
    left out between the words of a phrase. Repeated rows count once; null and empty texts match nothing.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near_phrases")
    benchmark_phrases(items, n).withColumn("phrase_id", F.monotonically_increasing_id()).write.parquet(f"{work}/phrases")
    phrases = spark.read.parquet(f"{work}/phrases")
    terms = phrases.select("phrase_id", F.size("phrase").alias("length"), F.posexplode("phrase").alias("place", "word"))

    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    postings = docs.select(row, F.posexplode(index_words(F.col("text"))).alias("at", "word"))
    postings.join(terms.select("word").distinct(), "word").write.parquet(f"{work}/index")
    index = spark.read.parquet(f"{work}/index")

    rarity = Window.partitionBy("phrase_id").orderBy("count", "place")
    ranked = terms.join(index.groupBy("word").count(), "word").withColumn("rank", F.row_number().over(rarity))
    ranked.drop("count").write.parquet(f"{work}/terms")
    ranked = spark.read.parquet(f"{work}/terms")

    found = index.join(ranked.filter("rank = 1"), "word").select("doc", "phrase_id", (F.col("at") - F.col("place")).alias("start"))
    for lists in (2, n):
        place = F.col("start") + F.col("place")
        wanted = found.join(ranked.filter(F.col("rank") <= lists), "phrase_id").withColumn("at", F.explode(F.sequence(place - gap, place + gap)))
        met = wanted.join(index, ["doc", "word", "at"]).groupBy("doc", "phrase_id", "start", "length").agg(F.count_distinct("place").alias("met"))
        found = met.filter(F.col("met") == F.least("length", F.lit(lists))).select("doc", "phrase_id", "start")
    named = found.join(phrases.select("phrase_id", "item_id", F.size("phrase").alias("length")), "phrase_id")
    return named.select("doc.doc_id", "item_id", (F.col("start") + 1).alias("start"), "length").distinct()
