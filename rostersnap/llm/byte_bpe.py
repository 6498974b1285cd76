"""Byte-level BPE: whole texts to token ids and back to their exact bytes.

The ranks come from a local file of ``base64(token) rank`` lines, so no task
needs a network. Long texts are cut before blanks that follow a visible
character: no match of the split pattern ever spans such a place, so the pieces
encode to the same ids as the whole text, in memory bounded by the piece.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 50_000
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


@lru_cache(maxsize=2)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """``text`` cut at the first safe place after every ``size`` characters."""
    found, at = [], 0
    while len(text) - at > size and (cut := _SAFE_CUT.search(text, at + size)):
        found.append(text[at : cut.start()])
        at = cut.start()
    return [*found, text[at:]]


def _ranks_path(ranks_path: str | None) -> str:
    return ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_ids(text: Column, ranks_path: str | None = None) -> Column:
    """Token ids of ``text`` as ``array<int>``; a null or empty text has none."""
    path = _ranks_path(ranks_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding, ids, ends = _encoding(path), [np.empty(0, np.int32)], [0]
        for text in texts:
            parts = [encoding.encode_to_numpy(p, disallowed_special=()) for p in pieces(text.as_py() or "")]
            ids += [p.astype(np.int32) for p in parts]
            ends.append(ends[-1] + sum(map(len, parts)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))

    return encode(text)


def decoded_bytes(ids: Column, ranks_path: str | None = None) -> Column:
    """The exact bytes that ``ids`` stand for, as binary; null ids give empty bytes."""
    path = _ranks_path(ranks_path)

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        encoding = _encoding(path)
        return pa.array([encoding.decode_bytes(row.values.to_numpy() if row.is_valid else []) for row in rows], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, ranks_path: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``ids``, which replaces one of that name."""
    return docs.withColumn(ids, token_ids(F.col(text), ranks_path))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs).select("doc_id", "token_ids")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(F.col("token_ids")), 256).alias("decoded_sha256"),
    )
