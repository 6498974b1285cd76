"""Groups of near-identical documents, by MinHash signatures and a multi-index join.

A document is its set of five-word shingles. Documents with equal sets are one
class from the start. Each class gets a signature of ``SIGNATURE`` MinHash values,
cut into chunks of four. Two signatures that differ in fewer than twice as many
places as there are chunks must, by the pigeonhole principle, have a chunk with at
most one error. Each chunk is therefore indexed four times, leaving out one value
each time, and every such pair meets under a common key.

Keys with many documents are never paired out. First each document is compared with
the most central document of each of its keys, on the full shingle sets. Only keys that
still hold more than one group are then searched for links between different groups.
Their documents are packed into blocks of bounded size, and blocks that share a key meet
once. There every document is held against all others at once, and one link is enough
for two groups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.operators.records import connected_components
from rostersnap.sources.tables import session_conf
from rostersnap.sources.workspace import new_work_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 75
CHUNKS, CHUNK = 12, 4
SIGNATURE = CHUNKS * CHUNK
MAX_DISTANCE = 2 * CHUNKS - 1
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = {upper: upper + 32 for upper in range(65, 91)}
_SEEDS = np.random.default_rng(7).integers(1, 2**63, SIGNATURE, dtype=np.uint64) | np.uint64(1)
#: Shingles in a block of documents, about; a longer document is a block by itself.
BLOCK_SHINGLES = 100_000
#: Texts, and pairs of blocks, that a Python function gets at a time.
TEXTS, BLOCKS = 2000, 4
FILTER_BITS = 1 << 25
_NIBBLES = 0x1111111111111111
_DESCRIBED = "struct<n:long,set_a:long,set_b:long,sketch:array<long>,keys:array<long>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; fewer words make one shingle, none make none."""
    words = _WORD.findall((text or "").translate(_LOWER))
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    if not words:
        return hashes
    n = min(SHINGLE_WORDS, len(words))
    rolled = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        rolled = _mixed(rolled + hashes[i : len(words) - n + 1 + i])
    return np.unique(rolled)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash under each of ``SIGNATURE`` hash functions."""
    found = np.empty(SIGNATURE, np.uint32)
    for i, seed in enumerate(_SEEDS):
        found[i] = (((shingles ^ seed) * seed) >> np.uint64(32)).min()
    return found


def chunk_keys(values: np.ndarray) -> np.ndarray:
    """Keys of all chunks, each with one of its values left out."""
    chunks, keys = values.astype(np.uint64).reshape(CHUNKS, CHUNK), []
    for left_out in range(CHUNK):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out + 1)
        for i in range(CHUNK):
            if i != left_out:
                key = _mixed(key + chunks[:, i])
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def _described(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        shingles = shingle_set(text.as_py())
        row = {"n": len(shingles), "set_a": 0, "set_b": 0, "sketch": None, "keys": None}
        if len(shingles):
            values = signature(shingles)
            nibbles = (values & np.uint32(15)).astype(np.uint64).reshape(-1, 16) << np.arange(0, 64, 4, dtype=np.uint64)
            sums = np.array([shingles.sum(), _mixed(shingles).sum()], np.uint64).view(np.int64)
            row |= {"set_a": int(sums[0]), "set_b": int(sums[1]), "keys": chunk_keys(values).tolist()}
            row["sketch"] = np.bitwise_or.reduce(nibbles, axis=1).view(np.int64).tolist()
        rows.append(row)
    long = pa.int64()
    kind = [("n", long), ("set_a", long), ("set_b", long), ("sketch", pa.list_(long)), ("keys", pa.list_(long))]
    return pa.array(rows, pa.struct(kind))


def _shingles(texts: pa.Array) -> pa.Array:
    return pa.array([shingle_set(t.as_py()).tobytes() for t in texts], pa.binary())


def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    found = []
    for x, y in zip(a, b, strict=True):
        x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
        common = len(np.intersect1d(x, y, assume_unique=True))
        found.append(100 * common >= MIN_PERCENT * (len(x) + len(y) - common))
    return pa.array(found, pa.bool_())


def _close(a: str, b: str) -> Column:
    """Whether two sketches (four bits of each value) and set sizes allow a link."""

    def differing(i: int) -> Column:
        x = F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])
        x = reduce(lambda y, n: y.bitwiseOR(F.shiftrightunsigned(x, n)), (1, 2, 3), x)
        return F.bit_count(x.bitwiseAND(F.lit(_NIBBLES)))

    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    sizes = (n * 100 >= m * MIN_PERCENT) & (m * 100 >= n * MIN_PERCENT)
    return sizes & (differing(0) + differing(1) + differing(2) <= MAX_DISTANCE)


def _written(df: DataFrame, path: str, batch_rows: int) -> DataFrame:
    """``df``, written to ``path`` and read again; its Python functions get ``batch_rows`` rows at a time, as these are long."""
    with session_conf(df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows)):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def possible_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``wanted``, and few others, found without a shuffle of ``docs``.

    Every task gets one bit for each of ``FILTER_BITS`` hashes, so this never takes more than their 4 MB.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(bits), (bucket == F.col("_bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def _confirmed(pairs: DataFrame, docs: DataFrame, path: str) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough, written to ``path``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = possible_rows(docs, wanted).join(wanted, "doc_id", "left_semi")
    sets = _written(texts.select("doc_id", F.arrow_udf(_shingles, "binary")("text").alias("set")), f"{path}-sets", TEXTS)
    first, second = (sets.select(F.col("doc_id").alias(c), F.col("set").alias(f"set_{c}")) for c in "ab")
    both = pairs.join(first, "a").join(second, "b")
    return _written(both.filter(F.arrow_udf(_similar, "boolean")("set_a", "set_b")).select("a", "b"), path, TEXTS)


def _components(classes: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("node"), F.col("b").alias("key")).union(links.select(F.col("b"), F.col("b")))
    found = connected_components(edges)
    return classes.join(found, classes["doc_id"] == found["node"], "left").select(
        "doc_id", "n", "sketch", F.coalesce("component", "doc_id").alias("component")
    )


def links_between(first: list[dict], second: list[dict]) -> Iterator[tuple[int, int]]:
    """One pair of similar documents for any two groups that have one.

    Documents are ``doc_id``, ``component`` and ``set``, the bytes of their shingles.
    """
    sets = [np.frombuffer(doc["set"], np.uint64) for doc in (*first, *second)]
    sizes = np.array([len(s) for s in sets])
    _, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    theirs, starts = numbered[ends[len(first) - 1] :], ends[len(first) - 1 : -1] - ends[len(first) - 1]
    groups = np.array([doc["component"] for doc in second])
    here, linked = np.zeros(numbered.max() + 1, bool), set()
    for i, doc in enumerate(first):
        own = numbered[ends[i] - sizes[i] : ends[i]]
        here[own] = True
        common = np.add.reduceat(here[theirs], starts, dtype=np.int64)
        here[own] = False
        similar = 100 * common >= MIN_PERCENT * (sizes[i] + sizes[len(first) :] - common)
        for j in np.flatnonzero(similar & (groups != doc["component"])):
            pair = frozenset((doc["component"], int(groups[j])))
            if pair not in linked:
                linked.add(pair)
                yield doc["doc_id"], second[j]["doc_id"]


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            first, second = (column[i].as_py() for column in batch.columns)
            found = list(links_between(first, second))
            yield pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _links_across(keyed: DataFrame, grouped: DataFrame, texts: DataFrame, work: str) -> DataFrame:
    """Links ``(a, b)`` between different groups of ``grouped`` whose documents share a key."""
    spark = keyed.sparkSession
    placed = keyed.select("key", "doc_id").join(grouped.select("doc_id", "component", "n"), "doc_id")
    mixed = placed.groupBy("key").agg(F.min("component").alias("home"), F.max("component").alias("high")).filter("home < high")
    placed.join(mixed.select("key", "home"), "key").write.parquet(f"{work}/mixed")
    mixed = spark.read.parquet(f"{work}/mixed")
    # Documents near the same group come into the same blocks, so few blocks share a key.
    homes = mixed.groupBy("doc_id", "component", "n").agg(F.min("home").alias("home"))
    parts = homes.groupBy("home").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"))
    block = F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), F.col("parts"))).alias("block")
    homes.join(parts, "home").select("doc_id", "component", block).write.parquet(f"{work}/blocks")
    blocks = spark.read.parquet(f"{work}/blocks")
    shared = mixed.select("key", "doc_id").join(blocks, "doc_id").select("key", "block").distinct()
    meeting = shared.alias("x").join(shared.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.block") <= F.col("y.block")))
    meeting = meeting.select(F.col("x.block").alias("first"), F.col("y.block").alias("second")).distinct()
    texts = possible_rows(texts, blocks).join(blocks, "doc_id")
    sets = texts.select("block", "doc_id", "component", F.arrow_udf(_shingles, "binary")("text").alias("set"))
    packed = _written(sets.groupBy("block").agg(F.collect_list(F.struct("doc_id", "component", "set")).alias("docs")), f"{work}/packed", TEXTS)
    first, second = (packed.select(F.col("block").alias(c), F.col("docs").alias(f"{c}_docs")) for c in ("first", "second"))
    both = meeting.join(first, "first").join(second, "second").select("first_docs", "second_docs")
    return _written(both.mapInArrow(_block_links, "a long, b long"), f"{work}/across", BLOCKS)


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every ``doc_id`` of ``docs``.

    ``component_id`` is the smallest id reachable over links, and ``kept`` marks that
    document. Texts that are null or hold no words are linked with nothing. Rows
    that repeat a ``doc_id`` count once, with the smallest text.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-copies")
    texts = docs.select("doc_id", "text")
    described = texts.select("doc_id", F.arrow_udf(_described, _DESCRIBED)("text").alias("d")).select("doc_id", "d.*")
    described = _written(described, f"{work}/described", TEXTS)

    same_set = ["n", "set_a", "set_b"]
    filled = described.filter("n > 0")
    filled.groupBy(same_set).agg(F.min("doc_id").alias("doc_id")).write.parquet(f"{work}/first")
    first = spark.read.parquet(f"{work}/first")
    classes = filled.join(first.select("doc_id"), "doc_id", "left_semi").select("doc_id", "n", "sketch", "keys")

    keyed = classes.select("doc_id", F.explode("keys").alias("key"))
    keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1").write.parquet(f"{work}/sizes")
    keyed.join(spark.read.parquet(f"{work}/sizes"), "key").write.parquet(f"{work}/keyed")
    keyed = spark.read.parquet(f"{work}/keyed")
    central = keyed.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    hubs = keyed.join(central, "doc_id").groupBy("key").agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("hub"))
    stars = keyed.join(hubs, "key").filter("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()

    sketches = classes.select("doc_id", "n", "sketch")
    near = stars.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id")).join(sketches.alias("y"), F.col("b") == F.col("y.doc_id"))
    near.filter(_close("x", "y")).select("a", "b").write.parquet(f"{work}/near")
    links = _confirmed(spark.read.parquet(f"{work}/near"), texts, f"{work}/links")
    _components(sketches, links).write.parquet(f"{work}/grouped")
    grouped = spark.read.parquet(f"{work}/grouped")

    across = _links_across(keyed, grouped, texts, work)
    if not across.isEmpty():
        _components(sketches, links.union(across)).write.parquet(f"{work}/regrouped")
        grouped = spark.read.parquet(f"{work}/regrouped")

    by_set = first.join(grouped.select("doc_id", "component"), "doc_id").drop("doc_id")
    found = described.select("doc_id", *same_set).join(by_set, same_set, "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document, and which document of each group stays."""
    return near_copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
