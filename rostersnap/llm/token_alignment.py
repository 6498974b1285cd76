"""Align the tokens of two tokenizers over the same text.

Both tokenizers' tokens are laid over the text's bytes. The ends of the tokens, kept
in dictionaries from end to index, are intersected as sets; the common ends, sorted,
cut both id lists into the smallest groups that cover the same bytes. Within a group,
tokens that share a byte are linked. No token goes on after a blank, so texts are cut
there and each distinct stretch of a batch is encoded and aligned once. How often a pair of ids is linked in the whole
corpus tells which tokens stand for each other.

Most links belong to few, very common pairs. Their counts, at most ``COMMON_PAIRS`` of
them, travel to every task; the rare pairs are looked up by a join. So common pairs
never pile up in one task, and none is left out.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.llm.byte_bpe import SPLIT_PATTERN
from rostersnap.sources.workspace import new_work_dir

COMMON_PAIRS = 1 << 18
#: Ids take two bytes each if all of a vocabulary fit, else four. A set bit of the cuts marks the last token of a group.
ALIGNMENT = "struct<n_a:int,n_b:int,n_groups:int,a_ids:binary,b_ids:binary,a_cuts:binary,b_cuts:binary>"
#: Both tokenizers always end a token before a blank or line end that follows a visible character.
STRETCH = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
STRETCHES = 4096
_SCORED = "struct<n_links:long,n_best:long,count_sum:long,rare:array<struct<pair:long,n:long>>>"


def _letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _byte_level(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a byte-level BPE file, whose ids follow the order of its merges, and its tokens' lengths in bytes."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, special = _letter_bytes(), {t["content"] for t in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


@lru_cache(maxsize=1)
def _piecewise(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    """A sentencepiece model, its pieces' bytes and their lengths."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("▁" in name.lstrip("▁") or "\n" in name for name in names):
        raise ValueError(f"{path} has pieces that go on after a blank, so texts can't be cut there")
    raw = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return model, raw, np.array([len(r) for r in raw], np.int64)


def common_cuts(a_ends: Sequence[int], b_ends: Sequence[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each side stand before each place where tokens of both end."""
    a_index, b_index = dict(zip(a_ends, range(1, len(a_ends) + 1))), dict(zip(b_ends, range(1, len(b_ends) + 1)))
    common = sorted(a_index.keys() & b_index.keys())
    return list(map(a_index.get, common)), list(map(b_index.get, common))


def linked_pairs(a_ids: np.ndarray, b_ids: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray) -> np.ndarray:
    """The id pairs of all tokens that share a byte, as ``a << 32 | b``.

    Between two neighbouring ends, of whichever side, lies exactly one such pair.
    """
    a_ends, b_ends = np.cumsum(a_lengths[a_ids]), np.cumsum(b_lengths[b_ids])
    ends_here = np.zeros((2, int(a_ends[-1]) + 1), bool)
    ends_here[0, a_ends] = ends_here[1, b_ends] = True
    ends_here = ends_here[:, ends_here.any(0)]
    a_at, b_at = np.cumsum(ends_here, 1) - ends_here
    return a_ids[a_at].astype(np.int64) << 32 | b_ids[b_at]


class _Side:
    """One tokenizer's ids of many stretches of text, end to end; ``last`` marks the last token of each group."""

    def __init__(self, parts: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.ids, self.last, self.n = (np.concatenate(column) for column in zip(*parts, strict=True))
        self.starts = np.cumsum(self.n) - self.n

    def packed(self, stretches: np.ndarray) -> tuple[int, int, bytes, bytes]:
        """Tokens, groups, ids and cuts of a text made of ``stretches``."""
        n = self.n[stretches]
        at = np.arange(n.sum()) + np.repeat(self.starts[stretches] - np.cumsum(n) + n, n)
        last = self.last[at]
        return len(at), int(last.sum()), self.ids[at].tobytes(), np.packbits(last).tobytes()


def _cut_stretches(
    sides: Sequence[tuple[Sequence[Sequence[int]], np.ndarray]],
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Both sides' ids end to end, which of them end a group, and how many each stretch has; ``sides`` are ids and lengths of tokens.

    Both sides end with every stretch, so many stretches can be cut in one go.
    """
    ids = [np.fromiter(chain.from_iterable(i), "<u2" if len(lengths) <= 1 << 16 else "<u4") for i, lengths in sides]
    cuts = common_cuts(*[np.cumsum(lengths[i]).tolist() for i, (_, lengths) in zip(ids, sides, strict=True)])
    last = [np.zeros(len(i), bool) for i in ids]
    for ends, cut in zip(last, cuts, strict=True):
        ends[np.array(cut, np.int64) - 1] = True
    return [(i, ends, np.array([len(x) for x in side], np.int64)) for i, ends, (side, _) in zip(ids, last, sides, strict=True)]


def unpacked(alignment: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of side ``a`` or ``b`` of an alignment, and the sizes of its groups."""
    n, raw = alignment[f"n_{side}"], alignment[f"{side}_ids"]
    last = np.flatnonzero(np.unpackbits(np.frombuffer(alignment[f"{side}_cuts"], np.uint8), count=n))
    return np.frombuffer(raw, f"<u{len(raw) // n}").astype(np.int32), np.diff(last, prepend=-1)


def aligned(text: Column, a_path: str, b_path: str) -> Column:
    """The ids of both tokenizers and the sizes of their groups.

    Null if the text is null or empty, or if a tokenizer's bytes differ from the text's.
    Both read a space before the text.
    """

    @F.arrow_udf(ALIGNMENT)
    def align(texts: pa.Array) -> pa.Array:
        encoding, a_lengths = _byte_level(a_path)
        model, b_bytes, b_lengths = _piecewise(b_path)
        blank = [model.piece_to_id("▁")]
        index = defaultdict(count().__next__)
        texts = [np.fromiter(map(index.__getitem__, STRETCH.findall(" " + t) if t else ()), np.int32) for t in (text.as_py() for text in texts)]
        same, parts, distinct = [np.empty(0, bool)], [], iter(index)
        # Lists of ids take many times the memory of arrays, so only those of some stretches exist at a time.
        while some := list(islice(distinct, STRETCHES)):
            a_ids = [encoding.encode_ordinary(s) for s in some]
            # The model puts a blank before what it reads: the stretch's own, or one too many before a line end.
            b_ids = model.encode([s.removeprefix(" ") for s in some], num_threads=1)
            b_ids = [blank if s == " " else ids[1:] if s[0] == "\n" else ids for s, ids in zip(some, b_ids, strict=True)]
            ok = [b"".join([b_bytes[i] for i in ids]) == s.encode() for s, ids in zip(some, b_ids, strict=True)]
            same.append(np.array(ok, bool))
            a_ids, b_ids = ([i if o else [] for i, o in zip(ids, ok, strict=True)] for ids in (a_ids, b_ids))
            parts.append(_cut_stretches([(a_ids, a_lengths), (b_ids, b_lengths)]))
        same, sides = np.concatenate(same), [_Side(side) for side in zip(*parts, strict=True)]
        found: list[tuple | None] = []
        for stretches in texts:
            if not len(stretches) or not same[stretches].all():
                found.append(None)
                continue
            (n_a, n_groups, a, a_cuts), (n_b, _, b, b_cuts) = (side.packed(stretches) for side in sides)
            found.append((n_a, n_b, n_groups, a, b, a_cuts, b_cuts))
        kinds = [("n_a", pa.int32()), ("n_b", pa.int32()), ("n_groups", pa.int32())]
        kinds += [(name, pa.binary()) for name in ("a_ids", "b_ids", "a_cuts", "b_cuts")]
        columns = [pa.array([row and row[i] for row in found], kind) for i, (_, kind) in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, [name for name, _ in kinds], mask=pa.array([row is None for row in found], pa.bool_()))

    return align(text)


def _ids(alignments: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    for row in alignments:
        row = row.as_py()
        yield row and (unpacked(row, "a")[0], unpacked(row, "b")[0])


def pair_counts(alignments: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``(pair, n, best)``: how many links hold each pair, and whether no other pair of its second id is linked more often."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_lengths, b_lengths = _byte_level(a_path)[1], _piecewise(b_path)[2]
        for batch in batches:
            found = [linked_pairs(*ids, a_lengths, b_lengths) for ids in _ids(batch.column(0)) if ids]
            pairs, n = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
            yield pa.record_batch({"pair": pa.array(pairs), "n": pa.array(n)})

    work = new_work_dir(alignments.sparkSession, "token-pairs")
    counted = alignments.select("alignment").mapInArrow(count_links, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counted.withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1)).write.parquet(f"{work}/pairs")
    pairs = alignments.sparkSession.read.parquet(f"{work}/pairs")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _common(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs above a count that at most ``COMMON_PAIRS`` of them reach, sorted by pair."""
    sizes = {r["k"]: r["n"] for r in pairs.groupBy(F.length(F.bin("n")).alias("k")).agg(F.count("*").alias("n")).collect()}
    total, floor = 0, 64
    for k in sorted(sizes, reverse=True):
        total += sizes[k]
        if total > COMMON_PAIRS:
            break
        floor = k
    rows = pairs.filter(F.length(F.bin("n")) >= floor).toPandas().sort_values("pair")
    return rows["pair"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), rows["best"].to_numpy(bool)


def with_link_scores(alignments: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The rows with ``n_links``, ``n_best`` and ``count_sum`` over the links of their ``alignment``, in its place; 0 without tokens.

    ``n_best`` counts links of a pair that is its second id's most frequent one, ties
    included; ``count_sum`` adds up how often each link's pair is linked in all rows.
    """
    spark = alignments.sparkSession
    work = new_work_dir(spark, "token-links")
    pair_counts(alignments, a_path, b_path).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    known, counts, best = _common(pairs)

    @F.arrow_udf(_SCORED)
    def score(rows: pa.Array) -> pa.Array:
        a_lengths, b_lengths = _byte_level(a_path)[1], _piecewise(b_path)[2]
        found = []
        for ids in _ids(rows):
            links, n = np.unique(linked_pairs(*ids, a_lengths, b_lengths), return_counts=True) if ids else (np.empty(0, np.int64),) * 2
            at = np.searchsorted(known, links)
            common = np.zeros(len(links), bool)
            common[at < len(known)] = known[at[at < len(known)]] == links[at < len(known)]
            at, m = at[common], n[common]
            rare = [{"pair": p, "n": k} for p, k in zip(links[~common].tolist(), n[~common].tolist(), strict=True)]
            found.append({"n_links": int(n.sum()), "n_best": int(m[best[at]].sum()), "count_sum": int((m * counts[at]).sum()), "rare": rare})
        long = pa.int64()
        rare = pa.list_(pa.struct([("pair", long), ("n", long)]))
        return pa.array(found, pa.struct([("n_links", long), ("n_best", long), ("count_sum", long), ("rare", rare)]))

    row = F.struct(*[c for c in alignments.columns if c != "alignment"]).alias("row")
    scored = alignments.select(row, score("alignment").alias("s"), F.monotonically_increasing_id().alias("at"))
    scored.write.parquet(f"{work}/scored")
    scored = spark.read.parquet(f"{work}/scored")
    rare = scored.select("at", F.explode("s.rare").alias("r")).select("at", "r.pair", F.col("r.n").alias("times"))
    rare = rare.join(pairs, "pair").groupBy("at").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    sums = [(F.col(f"s.{c}") + F.coalesce(rare[c], F.lit(0))).alias(c) for c in ("n_best", "count_sum")]
    return scored.join(rare, "at", "left").select("row.*", "s.n_links", *sums)


@lru_cache(maxsize=1)
def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The letters of the ids below ``n`` with a comma, then a bar, then a semicolon behind, and which places they fill."""
    written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(n)], "S")
    letters = written.view(np.uint8).reshape(len(written), -1)
    return letters, letters > 0


def grouped_ids(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2,b3``."""
    n = 1 << 16
    while n <= max(a_ids.max(initial=0), b_ids.max(initial=0)):
        n *= 2
    a_last, b_last = np.cumsum(a_sizes) - 1, np.cumsum(b_sizes) - 1
    a_codes, b_codes = a_ids.astype(np.int64), b_ids.astype(np.int64)
    a_codes[a_last] += n
    b_codes[b_last] += 2 * n
    codes = np.empty(len(a_ids) + len(b_ids), np.int64)
    codes[np.arange(len(a_ids)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = a_codes
    codes[np.arange(len(b_ids)) + np.repeat(a_last + 1, b_sizes)] = b_codes
    letters, filled = _decimals(n)
    return letters[codes][filled[codes]].tobytes()[:-1]


def group_digest(alignment: Column) -> Column:
    """SHA-256 of ``grouped_ids`` in lower-case hexadecimals; an empty string for null."""

    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        found = []
        for row in rows:
            row = row.as_py()
            if row is None:
                found.append("")
                continue
            (a_ids, a_sizes), (b_ids, b_sizes) = unpacked(row, "a"), unpacked(row, "b")
            found.append(hashlib.sha256(grouped_ids(a_ids, b_ids, a_sizes, b_sizes)).hexdigest())
        return pa.array(found, pa.string())

    return digest(alignment)


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    work = new_work_dir(spark, "alignments")
    docs.select("doc_id", aligned(F.col("text"), *paths).alias("alignment")).write.parquet(f"{work}/aligned")
    alignments = spark.read.parquet(f"{work}/aligned")
    counted = [F.coalesce(f"alignment.{name}", F.lit(0)).cast("long").alias(name) for name in ("n_a", "n_b", "n_groups")]
    described = alignments.select("doc_id", "alignment", *counted, group_digest(F.col("alignment")).alias("groups_sha256"))
    return with_link_scores(described, *paths).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
