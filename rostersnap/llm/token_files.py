"""Compressed token-id files: range asymmetric numeral coding with one shared table.

Token frequencies of the whole corpus make one static table. Documents are dealt
by ranges of ``doc_id``, and each task packs whole documents into blocks that are
coded independently by interleaved lanes. A block also stores the lanes' states
at regular checkpoints, and a checksum of the ids behind each, so readers can
start at any checkpoint and notice damage. Blocks are rows of a Parquet table,
so Spark's commit protocol covers lost executors and repeated tasks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.sources.workspace import new_work_dir

TABLE_BITS = 20
LANES = 512
CHECKPOINT_STEPS = 256
BLOCK_TOKENS = 1 << 18
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
#: Texts of about so many bytes are cut into stretches at a time.
PORTION_BYTES = 1 << 23
#: How much a process keeps of the stretches that it has met, before it starts afresh.
KNOWN_BYTES = 1 << 25
STRETCHES = 4096
#: The blanks beyond ASCII, each as the number that its UTF-8 bytes make.
WIDE_BLANKS = [int.from_bytes(chr(c).encode()) for c in range(128, 1 << 14) if chr(c).isspace()]

BLOCK_SCHEMA = (
    "shard int, first long, doc_ids array<long>, lengths array<int>,"
    " states binary, word_starts array<int>, checksums array<long>, words binary"
)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to ``2**TABLE_BITS``, at least 1 for each id that occurs."""
    seen, total = counts > 0, max(int(counts.sum()), 1)
    spare = (1 << TABLE_BITS) - int(seen.sum())
    if spare < 0:
        raise ValueError("more different ids than the frequency table has room for")
    table = np.where(seen, 1 + (counts.astype(np.float64) / total * spare).astype(np.int64), 0)
    table[int(counts.argmax())] += (1 << TABLE_BITS) - int(table.sum())
    return table.astype(np.uint64)


def encode_ids(ids: np.ndarray, table: np.ndarray) -> tuple[bytes, list[int], list[int], bytes]:
    """``(states, word_starts, checksums, words)`` of one block."""
    starts = np.cumsum(table) - table
    steps = -(-len(ids) // LANES)
    padded = np.full(steps * LANES, int(table.argmax()), np.int64)
    padded[: len(ids)] = ids
    freq, low = table[padded].reshape(steps, LANES), starts[padded].reshape(steps, LANES)
    x, words, n_words, marks = np.full(LANES, LOW), [], 0, []
    for step in range(steps - 1, -1, -1):
        full = x >= freq[step] << np.uint64(63 - TABLE_BITS)
        words.append(x[full].astype("<u4"))
        n_words += len(words[-1])
        x = np.where(full, x >> WORD, x)
        whole = x // freq[step]
        x = (whole << np.uint64(TABLE_BITS)) + (x - whole * freq[step]) + low[step]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((x.astype("<u8").tobytes(), n_words))
    marks.reverse()
    size = CHECKPOINT_STEPS * LANES
    sums = [zlib.crc32(ids[i : i + size].astype("<u4").tobytes()) for i in range(0, len(ids), size)]
    return b"".join(m[0] for m in marks), [n_words - m[1] for m in marks], sums, b"".join(w.tobytes() for w in reversed(words))


def decode_ids(n_ids: int, states: bytes, word_starts: list[int], checksums: list[int], words: bytes, table: np.ndarray) -> np.ndarray:
    """The ids of one block; fails if a checkpoint's ids don't match their checksum."""
    starts, symbols = np.cumsum(table) - table, _symbols(table.tobytes())
    stream, found = np.frombuffer(words, "<u4"), []
    size = CHECKPOINT_STEPS * LANES
    for k, at in enumerate(word_starts):
        x = np.frombuffer(states, "<u8", LANES, k * LANES * 8).astype(np.uint64)
        left = min(size, n_ids - k * size)
        out = np.empty((-(-left // LANES), LANES), np.int32)
        for step in range(len(out)):
            slot = x & np.uint64((1 << TABLE_BITS) - 1)
            out[step] = ids = symbols[slot]
            x = table[ids] * (x >> np.uint64(TABLE_BITS)) + slot - starts[ids]
            short = np.flatnonzero(x < LOW)
            x[short] = (x[short] << WORD) | stream[at : at + len(short)]
            at += len(short)
        ids = out.ravel()[:left]
        if zlib.crc32(ids.astype("<u4").tobytes()) != checksums[k]:
            raise ValueError("token block is damaged: checksum differs")
        found.append(ids)
    return np.concatenate(found) if found else np.empty(0, np.int32)


@lru_cache(maxsize=1)
def _symbols(table: bytes) -> np.ndarray:
    freq = np.frombuffer(table, np.uint64)
    return np.repeat(np.arange(len(freq), dtype=np.int32), freq.astype(np.int64))


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def id_type(tokenizer_path: str, end_id: int = 0) -> str:
    """How ids are kept between steps: 2 bytes each if all of the vocabulary fit, else 4."""
    return "<u2" if max(_tokenizer(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


@lru_cache(maxsize=1)
def _splits_words(path: str) -> bool:
    """Whether the tokenizer always ends a token at ``word_cuts``, and reads what follows as it would in the whole text."""
    tokenizer = _tokenizer(path)
    from tokenizers.pre_tokenizers import ByteLevel

    split = tokenizer.pre_tokenizer
    plain = tokenizer.normalizer is None and tokenizer.truncation is None and tokenizer.padding is None
    plain = plain and all(token.special for token in tokenizer.get_added_tokens_decoder().values())
    return plain and isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space


def word_cuts(raw: np.ndarray) -> np.ndarray:
    """Where byte-level tokenizers always end a token, as a mark for each byte of UTF-8 text but the first.

    That is before a blank or line end behind a visible character, and before a sign behind an ASCII letter.
    """
    before, here = raw[:-1], raw[1:]
    cuts = ((here == 32) | (here == 10)) & (before > 32)
    wide = np.flatnonzero(cuts & (before > 127))
    last_two = raw[wide - 1].astype(np.int32) << 8 | raw[wide]
    last_three = raw[wide - 2].astype(np.int32) << 16 | last_two
    cuts[wide[np.isin(last_two, WIDE_BLANKS) | np.isin(last_three, WIDE_BLANKS)]] = False
    letter = ((before | 32) >= 97) & ((before | 32) <= 122)
    return cuts | letter & (here > 32) & (here < 48)


class _Stretches:
    """The ids of all different stretches of text that a process has met, end to end."""

    def __init__(self, path: str, kind: str) -> None:
        self.path, self.kind = path, kind
        self.forget()

    def forget(self) -> None:
        self.texts, self.ids, self.sizes = pa.array([], pa.large_string()), np.empty(0, self.kind), np.empty(0, np.int64)

    def places(self, stretches: pa.Array) -> np.ndarray:
        """Which of the known stretches each one is; new ones are encoded."""
        if self.texts.nbytes + self.ids.nbytes + self.sizes.nbytes > KNOWN_BYTES:
            self.forget()
        # The known texts come first, so they keep their places in the dictionary.
        n_known, found = len(self.texts), pa.concat_arrays([self.texts, stretches]).dictionary_encode()
        ids, sizes, tokenizer = [self.ids], [self.sizes], _tokenizer(self.path)
        # Lists of ids take many times the memory of arrays, so only those of some stretches exist at a time.
        for at in range(n_known, len(found.dictionary), STRETCHES):
            some = found.dictionary.slice(at, STRETCHES).to_numpy(zero_copy_only=False).tolist()
            lists = [e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(lists), self.kind))
            sizes.append(np.fromiter(map(len, lists), np.int64))
        self.texts, self.ids, self.sizes = found.dictionary, np.concatenate(ids), np.concatenate(sizes)
        return found.indices.to_numpy()[n_known:]


_known_stretches = lru_cache(maxsize=1)(_Stretches)


def _encoded_portion(texts: Sequence[bytes], tokenizer_path: str, kind: str) -> Iterator[np.ndarray]:
    raw, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    starts_here = np.zeros(len(raw) + 1, bool)
    if _splits_words(tokenizer_path):
        starts_here[1:-1] = word_cuts(raw)
    starts_here[ends] = True
    at = np.flatnonzero(starts_here)
    stretches = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(raw)])
    known = _known_stretches(tokenizer_path, kind)
    places = known.places(stretches)
    ids, sizes = known.ids, known.sizes
    starts = np.cumsum(sizes) - sizes
    for first, end in pairwise(np.searchsorted(at, ends)):
        n = sizes[places[first:end]]
        yield ids[np.arange(n.sum()) + np.repeat(starts[places[first:end]] - np.cumsum(n) + n, n)]


def encoded(texts: Iterable[str], tokenizer_path: str, kind: str = "<u4") -> Iterator[np.ndarray]:
    """The ids of each text. Stretches that texts share, also with those of earlier calls, are encoded once."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(text.encode())
        size += len(waiting[-1])
        if size >= PORTION_BYTES:
            yield from _encoded_portion(waiting, tokenizer_path, kind)
            waiting, size = [], 0
    yield from _encoded_portion(waiting, tokenizer_path, kind)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = 0, kind: str = "<u4") -> DataFrame:
    """``(doc_id, ids)``: ids of each text as bytes of the number type ``kind``, then ``end_id``; a null text is empty."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        end = np.array([end_id], kind).tobytes()
        return pa.array([ids.tobytes() + end for ids in encoded((t.as_py() or "" for t in texts), tokenizer_path, kind)], pa.binary())

    return docs.select("doc_id", encode("text").alias("ids"))


def count_ids(tokens: DataFrame, kind: str = "<u4") -> np.ndarray:
    """How often each id occurs; only one number per vocabulary entry reaches the driver."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.column(0):
                part = np.bincount(np.frombuffer(row.as_py(), kind))
                if len(part) > len(total):
                    total = np.pad(total, (0, len(part) - len(total)))
                total[: len(part)] += part
        ids = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(ids, pa.int64()), "n": pa.array(total[ids], pa.int64())})

    rows = tokens.select("ids").mapInArrow(count_batches, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def write_blocks(tokens: DataFrame, table: np.ndarray, path: str, kind: str = "<u4") -> None:
    """Write ``(doc_id, ids)`` as coded blocks in ascending ``doc_id`` order (ties by their ids)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, docs, parts, waiting = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            states, word_starts, sums, words = encode_ids(np.concatenate(parts), table)
            row = {
                "shard": pa.array([shard], pa.int32()),
                "first": pa.array([first], pa.int64()),
                "doc_ids": pa.array([docs], pa.list_(pa.int64())),
                "lengths": pa.array([[len(p) for p in parts]], pa.list_(pa.int32())),
                "states": pa.array([states], pa.binary()),
                "word_starts": pa.array([word_starts], pa.list_(pa.int32())),
                "checksums": pa.array([sums], pa.list_(pa.int64())),
                "words": pa.array([words], pa.binary()),
            }
            return pa.record_batch(row)

        for batch in batches:
            for doc, ids in zip(batch.column(0), batch.column(1), strict=True):
                docs.append(doc.as_py())
                parts.append(np.frombuffer(ids.as_py(), kind))
                waiting += len(parts[-1])
                if waiting >= BLOCK_TOKENS:
                    yield block()
                    first, docs, parts, waiting = first + waiting, [], [], 0
        if docs:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, table: np.ndarray) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files at ``path``."""
    ends = spark.read.parquet(path).groupBy("shard").agg(
        F.max(F.col("first") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")
    )
    before, total = {}, 0
    for row in sorted(ends.collect()):
        before[row["shard"]], total = total, total + row["n"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(row["lengths"], np.int64)
                ids = decode_ids(int(lengths.sum()), row["states"], row["word_starts"], row["checksums"], row["words"], table)
                ends = np.cumsum(lengths)
                raw = ids.astype("<u4")
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(before[row["shard"]] + row["first"] + ends - lengths, pa.int64()),
                    "ids": pa.array([raw[e - n : e].tobytes() for e, n in zip(ends, lengths, strict=True)], pa.binary()),
                })

    return spark.read.parquet(path).mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's token ids as coded files and list what the files hold."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    work = new_work_dir(spark, "token-files")
    kind = id_type(path)
    tokenize(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, kind=kind).write.parquet(f"{work}/ids")
    tokens = spark.read.parquet(f"{work}/ids")
    table = frequency_table(count_ids(tokens, kind))
    write_blocks(tokens, table, f"{work}/blocks", kind)
    return read_tokens(spark, f"{work}/blocks", table).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
