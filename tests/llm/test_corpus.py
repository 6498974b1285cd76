import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rostersnap.llm import benchmark_overlap, byte_bpe, licences, near_copies, page_text, repeated_lines, repeated_spans, token_files, toxicity, vector_search

SCHEMA = "doc_id long, text string, lang string, n_chars long, key string, start int"


def numbered(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


# Texts are made up for these tests.
ROWS = [
    (1, numbered(0, 120)),
    (2, numbered(0, 120)),
    (3, numbered(0, 119) + " changed"),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "one two"),
    (8, numbered(60, 55) + " " + numbered(900, 70)),
    (9, "first line\nsecond line\nthird line\nown end"),
    (10, "new start\nfirst line\nsecond line\nthird line"),
    (11, "x" * 200_000 + " ende é 漢字 " * 20_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, len(t or ""), "k", 1) for i, t in ROWS], SCHEMA)


def test_near_copies_share_a_component(docs):
    found = {r["doc_id"]: r for r in near_copies.near_copy_groups(docs).collect()}
    assert [found[i]["component_id"] for i in range(1, 12)] == [1, 1, 1, 4, 5, 6, 7, 8, 9, 10, 11]
    assert (found[4]["n_shingles"], found[7]["n_shingles"], found[1]["n_shingles"]) == (0, 1, 116)
    assert not found[3]["kept"] and found[4]["kept"]


def test_chains_of_near_copies_match_brute_force(spark):
    # Made-up texts, each a few words away from others, so that groups hang together by single links only.
    draw, texts = random.Random(5), [[f"w{i}" for i in range(120)]]
    while len(texts) < 250:
        words = list(draw.choice(texts))
        for _ in range(draw.choice([1, 2, 3, 5])):
            words[draw.randrange(len(words))] = f"v{draw.randrange(10**6)}"
        texts.append(words)
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in texts]
    parent = list(range(len(sets)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_groups(docs).collect()}
    assert found == {i: root(i) for i in range(len(texts))} and 1 < len(set(found.values())) < 250


def test_documents_without_an_id_pass_near_dedup(spark):
    rows = [(1, numbered(0, 80)), (2, numbered(0, 80)), (None, numbered(0, 80)), (None, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in spark.createDataFrame([rows[0], *rows[2:]], "doc_id long, text string").collect())


def test_repeated_spans_match_brute_force(docs):
    found = {r["doc_id"]: r for r in repeated_spans.drop_repeated_spans(docs).collect()}
    seen = set()
    for doc_id, text in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        assert found[doc_id]["n_removed"] == len(gone)
        assert found[doc_id]["kept"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_later_run_of_lines_goes(docs):
    found = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert found[9] == ROWS[8][1] and found[10] == "new start" and found[4] is None


def test_every_repeated_line_goes(spark):
    texts = ["a\nb\nc", "x\nb\ny", "b", " c \n\nz\nz\n\t", None, "new\na\nb\nnew"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "own\na\nown")]
    found = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in found} == {
        0: ("a\nb\nc", 3, 0),
        1: ("x\ny", 3, 1),
        2: ("", 1, 1),
        3: ("\nz\n\t", 3, 2),
        4: (None, 0, 0),
        5: ("new", 4, 3),
        None: ("own\na", 3, 1),
    }


def test_bpe_round_trip_and_piecewise_ids(docs):
    encoded = byte_bpe.encode_documents(docs)
    rows = encoded.select("doc_id", "text", "token_ids", byte_bpe.decoded_bytes(F.col("token_ids")).alias("raw")).collect()
    encoding = byte_bpe._encoding(byte_bpe._ranks_path(None))
    for row in rows:
        assert bytes(row["raw"]).decode() == (row["text"] or "")
        assert row["token_ids"] == encoding.encode_ordinary(row["text"] or "")


@pytest.mark.parametrize("n", [0, 1, 511, 513, 300_000])
def test_coded_ids_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(max=50_000).astype(np.int32)
    table = token_files.frequency_table(np.bincount(ids, minlength=2))
    coded = token_files.encode_ids(ids, table)
    assert np.array_equal(token_files.decode_ids(n, *coded, table), ids)
    if n:
        with pytest.raises(ValueError, match="damaged"):
            token_files.decode_ids(n, coded[0], coded[1], [c + 1 for c in coded[2]], coded[3], table)


def test_only_few_other_texts_are_moved_for_wanted_ids(spark):
    docs = spark.range(-5000, 95_000).withColumnRenamed("id", "doc_id")
    found = {r["doc_id"] for r in near_copies.possible_rows(docs, docs.filter("doc_id % 100 = 0")).collect()}
    assert set(range(-5000, 95_000, 100)) <= found and len(found) < 1100
    plan = near_copies.possible_rows(docs, docs.limit(3))._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stages_hand_few_texts_to_python_at_a_time(spark, docs, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "BATCH_TEXTS", 3)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        size = F.arrow_udf(lambda texts: pa.array([len(texts)] * len(texts), pa.int32()), "int")
        stage = corpus_pipeline.in_small_batches(lambda spark, docs, tables_dir: docs.coalesce(1).select(size("text").alias("n")))
        assert max(r["n"] for r in stage(spark, docs, "").collect()) == 3
    finally:
        spark.conf.set(key, before)


def test_texts_are_encoded_once_per_stretch_as_if_whole():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    texts = [t or "" for _, t in ROWS] + ["tabs\t\t and\n  lines\n\n x \x1c y\u00a0 z  ", "\n a", "  two<|endoftext|> it's", "one two one two"]
    assert token_files.id_type(path) == "<u2" and token_files.id_type(path, 1 << 16) == "<u4"
    found = list(token_files.encoded(texts, path, "<u2"))
    assert [ids.tolist() for ids in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_earlier_texts_are_not_encoded_again(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    first = [ids.tolist() for ids in token_files.encoded(["an early text, then a late one"], path)]
    tokenizer, read = token_files._tokenizer(path), []

    class Listening:
        def encode_batch_fast(self, texts, **options):
            read.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(token_files, "_tokenizer", lambda path: Listening())
    again = [ids.tolist() for ids in token_files.encoded(["an early text, then a late one", "an early zebra, then"], path)]
    assert again[0] == first[0] and read == [" zebra"]


@pytest.mark.parametrize("portion", [1 << 23, 500])
def test_odd_blanks_and_signs_are_encoded_as_in_the_whole_text(monkeypatch, portion):
    monkeypatch.setattr(token_files, "PORTION_BYTES", portion)
    monkeypatch.setattr(token_files, "KNOWN_BYTES", 4 * portion)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made up for the test: random strings of blanks, letters and signs.
    parts = [*"  \n\t\r\x00\x1c\x7f\x85\u00a0\u1680\u2003\u200b\u3000aZ\u00e9\u0416\u5b57'.1!\u201d\u3002", "'s", "'ll", "<|endoftext|>"]
    rng = np.random.default_rng(3)
    texts = ["".join(parts[i] for i in rng.integers(0, len(parts), n)) for n in rng.integers(0, 30, 3000)]
    whole = token_files._tokenizer(path).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in token_files.encoded(texts, path)] == [e.ids for e in whole]


def test_benchmark_phrases_and_short_items(spark, docs):
    items = spark.createDataFrame([(1, numbered(900, 12).upper()), (2, "One, two!"), (3, None), (4, "")], "item_id long, text string")
    found = {r["doc_id"]: {m["item_id"] for m in r["matches"]} for r in benchmark_overlap.find_phrases(docs, items).collect()}
    assert {k: v for k, v in found.items() if v} == {7: {2}, 8: {1}}
    items = spark.createDataFrame([(1, "second LINE third")], "item_id long, text string")
    found = benchmark_overlap.find_phrases(docs, items).filter("size(matches) > 0")
    assert sorted(r["doc_id"] for r in found.collect()) == [9, 10]


def test_vector_search_matches_brute_force(spark):
    values = np.random.default_rng(1).normal(size=(60, 7)).round(2).tolist()
    values[3] = values[4] = values[0]
    rows = [(i, v) for i, v in enumerate(values)] + [(60, None), (61, [None] * 7), (62, [float("nan")] * 7)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", vector_search.quantized(F.col("v")).alias("vector"))
    found = {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in vector_search.top_products(table.filter("vec_id % 20 = 0"), table).collect()}
    whole = np.floor(np.array(values) * 256).astype(int)
    for q in (0, 20, 40):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(60) if i != q)[:5]
        assert {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)} <= found
    assert len(found) == 15


def test_page_text_keeps_short_articles():
    page = "<nav><a href=x>Menu</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>Short  one.<br>more</article><footer>End</footer>"
    assert page_text.main_text(page) == "A & B\nShort one. more"
    assert page_text.main_text(None) == page_text.main_text("") == ""


def test_page_text_keeps_articles_in_named_wrappers():
    comments = "<div class='comments'><article class='comment'><p>Nice</p></article></div>"
    page = f"<div class='content-sidebar-wrap'><main><article><p>Short one.</p></article>{comments}</main><div class='sidebar'>Buy</div></div>"
    assert page_text.main_text(page) == "Short one."
    assert page_text.main_text(f"<div id='has-sidebar'><article><p>Short one.</p></article></div>{comments}") == "Short one."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<html><head><title>T</title><body><p>Short one.</p>", "Short one."),
        ("<head><meta charset=utf-8><p>Short one.", "Short one."),
        ("<article><ul><li class=share>Share<li>Real item<li>Next <ul><li>inner</ul></ul></article>", "Real item\nNext\ninner"),
        ("<article><table><tr><td class=ad>Buy<td>Cell<tr><td>Low</table></article>", "Cell\nLow"),
        ("<article><dl><dt class=promo>Buy<dd>Real</dl></article>", "Real"),
        ("<article><h1>Title</h1><p><a>Read the report</a></p><p>Short text.</p></article>", "Title\nRead the report\nShort text."),
        ("<article><p class='notice-period'>One month.</p><p id='related-work'>Others.</p><p class='notice'>Cookies</p></article>", "One month.\nOthers."),
        ("", ""),
    ],
)
def test_page_text_without_optional_end_tags(page, text):
    assert page_text.main_text(page) == text


def test_misspelt_insults_are_found():
    trie = toxicity.build_trie(["stupid", "scum"])
    distances = [toxicity.nearest_distance(w, trie) for w in ("stupid", "stupiid", "stpid", "stopid", "stooopid", "scam", "")]
    assert distances == [0, 1, 1, 1, None, None, None]
    assert toxicity.Finder(["stupid"]).counts('he said "stupid" once') == [0, 0, 1, 0]


def test_few_inflected_terms_are_learned(spark):
    # Made-up words: eight toxic texts share a long beginning, each with endings of its own.
    letters = "abcdefghijklmnopqrstuvwxyzäöüß"
    rows = [(f"{c}lum {c}ord {c}est", c, i < 8) for i, c in enumerate(letters)]
    texts = [(i, f"{start} {f'grumblewort{c} grumblewort{c}s' if bad else 'grumble grumbles'}", int(bad)) for i, (start, c, bad) in enumerate(rows)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"))
    new = spark.createDataFrame([(1, "some new text grumblewortling grumblewortzu"), (2, "some new text grumble grumbles")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.with_score(new, model).collect()}
    assert scores[1] > 0.5 > scores[2]


def test_licence_notice_needs_its_template(spark):
    texts = ["Some text.\nReleased under the MIT License.", "His driving license was renewed.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r["doc_id"], r["family"]) for r in licences.find_licences(docs).collect()] == [(0, "mit")]


def test_stages_accept_an_empty_table(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_tables).count() == 0, name
    assert repeated_spans.drop_repeated_spans(docs).count() == 0
