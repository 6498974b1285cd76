"""Prepare ``documents`` for training: filter, remove repeats, decontaminate, tokenize.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written and read again before the next stage, so a lost executor never repeats
more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.llm import benchmark_overlap, byte_bpe, near_copies, repeated_lines, toxicity
from rostersnap.sources.workspace import new_work_dir


#: Texts that a Python process gets at a time. Spark keeps these processes, and they keep the memory of their largest batch.
BATCH_TEXTS = 2000
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with a session that hands few texts to Python at a time.

    A stage's result is only computed once it is written, so the setting outlasts the call.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        key = "spark.sql.execution.arrow.maxRecordsPerBatch"
        if not 0 < int(spark.conf.get(key)) <= BATCH_TEXTS:
            spark.conf.set(key, str(BATCH_TEXTS))
        return stage(spark, docs, tables_dir)

    return run_stage


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    whole = docs.select("text", F.struct("*").alias("doc"))
    return toxicity.with_score(whole, toxicity.train(docs, labels)).filter("score < 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated lines; those that held nothing else go."""
    shorter = repeated_lines.drop_repeated_lines(docs).filter("n_removed = 0 or n_removed < n_lines")
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", length).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, and all documents without a ``doc_id``."""
    kept = near_copies.near_copy_groups(docs.filter("doc_id is not null")).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.filter("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return benchmark_overlap.find_phrases(docs, items).filter(F.size("matches") == 0).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return byte_bpe.encode_documents(docs).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", in_small_batches(drop_toxic)),
    ("line_dedup", in_small_batches(drop_repeated_lines)),
    ("near_dedup", in_small_batches(drop_near_copies)),
    ("decontamination", in_small_batches(drop_contaminated)),
    ("tokenization", in_small_batches(tokenize)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table of documents."""
    docs, work = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
