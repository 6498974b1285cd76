"""Exact top-k inner products, pruned by segment statistics at several resolutions.

Vectors are cut into equal segments, coarse to fine. Within a segment of width w,
the product of two vectors is at most ``w * (mean * mean + deviation * deviation)``,
which is the same as a lower bound of their distance. A candidate whose bound is
below the k-th best score found so far can't be a result; only the survivors of
every resolution are multiplied exactly. Vectors travel in blocks: each block of
queries meets each block of candidates once, through a join on a shared slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
SLOTS = 64
SEGMENTS = (4, 16)
BLOCK = "size int, width int, ids binary, vectors binary"


def quantized(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, or null if any is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, whole)


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                same = batch.filter(pa.array(widths == width))
                for at in range(0, same.num_rows, rows):
                    part = same.slice(at, rows)
                    ids, values = part.column(0).to_numpy(), part.column(1).flatten().to_numpy()
                    yield pa.record_batch({
                        "size": pa.array([len(ids)], pa.int32()),
                        "width": pa.array([width], pa.int32()),
                        "ids": pa.array([ids.astype("<i8").tobytes()], pa.binary()),
                        "vectors": pa.array([values.astype("<i8").tobytes()], pa.binary()),
                    })

    return vectors.mapInArrow(pack, BLOCK)


def segment_bounds(queries: np.ndarray, rows: np.ndarray, segments: int) -> np.ndarray:
    """Upper bounds of all inner products, from means and deviations of ``segments`` parts."""
    total = np.zeros((len(queries), len(rows)))
    for q, r in zip(np.array_split(queries, segments, 1), np.array_split(rows, segments, 1), strict=True):
        total += q.shape[1] * (np.outer(q.mean(1), r.mean(1)) + np.outer(q.std(1), r.std(1)))
    return total * (1 + 1e-9 * np.sign(total)) + 1e-3


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """``(query_id, vec_id, score)`` of each query's ``k`` best rows, ties to the smaller id."""
    levels = [min(s, rows.shape[1]) for s in SEGMENTS if rows.shape[1]]
    q, r = queries.astype(float), rows.astype(float)
    coarse = segment_bounds(q, r, levels[0]) if levels else np.zeros((len(q), len(r)))
    fine = segment_bounds(q, r, levels[-1]) if levels else coarse
    for i, query in enumerate(queries):
        others = ids != query_ids[i]
        seeds = np.flatnonzero(others)
        if len(seeds) > k:
            seeds = seeds[np.argpartition(-fine[i][seeds], k - 1)[:k]]
        floor = (rows[seeds] @ query).min() if len(seeds) else 0
        left = np.flatnonzero(others & (coarse[i] >= floor))
        left = left[fine[i][left] >= floor]
        scores = rows[left] @ query
        for j in np.lexsort((ids[left], -scores))[:k]:
            yield int(query_ids[i]), int(ids[left[j]]), int(scores[j])


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for rows ``(vec_id, vector array<long>)``.

    Null vectors take no part, vectors of another length are never compared, and a
    row is no result of its own id.
    """
    asked = _blocks(queries.filter("vector is not null and vec_id is not null"), QUERY_ROWS)
    asked = asked.select(*[F.col(c).alias(f"q_{c}") for c in asked.columns], F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
    given = _blocks(candidates.filter("vector is not null and vec_id is not null"), BLOCK_ROWS)
    given = given.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(SLOTS)).cast("int"))
    pairs = given.join(asked, (given["slot"] == asked["slot"]) & (F.col("width") == F.col("q_width")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, asked_ids = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["q_ids"], "<i8")
                rows = np.frombuffer(row["vectors"], "<i8").reshape(row["size"], row["width"])
                wanted = np.frombuffer(row["q_vectors"], "<i8").reshape(row["q_size"], row["width"])
                found = list(best_of_block(asked_ids, wanted, ids, rows, k))
                columns = zip(*found, strict=True) if found else ([], [], [])
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = pairs.select("size", "width", "ids", "vectors", "q_size", "q_ids", "q_vectors").mapInArrow(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the greatest integer inner product for every fiftieth embedding."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_products(rows.filter("vec_id % 50 = 0"), rows)
