import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rostersnap.llm import token_alignment

TEXTS = ["tabs\t\t and\n  lines\n\n x \x1c y\u00a0 z  ", " ", "Hello there, über-cool world!", "  two  blanks\n\tand <|endoftext|> 漢字 é", None, "", "the the the", "ﬁne ①", "long " * 30_000, "the the the"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def overlaps(a, b):
    """Pairs of tokens ``(id, start, end)`` that share a byte, each compared with its neighbours only."""
    found, j = [], 0
    for x, start, end in a:
        while b[j][2] <= start:
            j += 1
        k = j
        while k < len(b) and b[k][1] < end:
            found.append((x, b[k][0]))
            k += 1
    return found


def spans(ids, raw):
    found, at = [], 0
    for i in ids:
        found.append((i, at, at + len(raw(i))))
        at = found[-1][2]
    return found


@pytest.mark.parametrize("common", [1 << 18, 2])
def test_links_match_separate_encodings(spark, paths, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int")
    rows = docs.withColumn("alignment", token_alignment.aligned(F.col("text"), *paths)).checkpoint()
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    letters = token_alignment._letter_bytes()
    links = {}
    for row in rows.collect():
        text = row["text"]
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            a = spans(a, lambda i: bytes(letters[c] for c in first.id_to_token(i)))
            b = spans(b, lambda i: b"?" if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
        if not text or b[-1][2] != a[-1][2]:
            assert row["alignment"] is None
            continue
        for side, tokens in (("a", a), ("b", b)):
            ids, sizes = token_alignment.unpacked(row["alignment"], side)
            assert ids.tolist() == [x[0] for x in tokens] and sizes.sum() == len(tokens)
            assert len(sizes) == row["alignment"]["n_groups"] == len({x[2] for x in a} & {x[2] for x in b})
        links[row["doc_id"]] = overlaps(a, b)
    counts = Counter(pair for found in links.values() for pair in found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    found = {r["doc_id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in token_alignment.with_link_scores(rows, *paths).collect()}
    expected = {k: (len(v), sum(counts[p] == most[p[1]] for p in v), sum(counts[p] for p in v)) for k, v in links.items()}
    assert found == {i: expected.get(i, (0, 0, 0)) for i in range(len(TEXTS))}
    assert links[3] and token_alignment.with_link_scores(rows.limit(0), *paths).count() == 0


def test_groups_as_text():
    cuts = token_alignment.common_cuts([2, 5, 9], [5, 7, 9])
    assert cuts == ([2, 3], [1, 3])
    sizes = [np.diff(c, prepend=0) for c in cuts]
    assert token_alignment.grouped_ids(np.array([1, 2, 3]), np.array([4, 5, 70_000]), *sizes) == b"1,2|4;3|5,70000"


def test_stretches_are_cut_together():
    lengths = np.arange(4)
    (a_ids, a_last, a_sizes), (b_ids, b_last, b_sizes) = token_alignment._cut_stretches([([[1, 2], [3]], lengths), ([[3], [1, 2]], lengths)])
    assert (a_ids.tolist(), a_last.tolist(), a_sizes.tolist()) == ([1, 2, 3], [False, True, True], [2, 1])
    assert (b_ids.tolist(), b_last.tolist(), b_sizes.tolist()) == ([3, 1, 2], [True, False, True], [1, 2])
