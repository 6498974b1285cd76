from rostersnap.llm.benchmark_overlap import find_phrases
from rostersnap.llm.near_phrases import find_near_phrases

# Made-up items and documents.
ITEMS = [("a", "one two three four five six"), ("b", "Rome"), ("c", "to be or not to be"), (None, None), ("d", "")]
TEXTS = [
    "so one two three four five six it is",
    "one two very three four five six",
    "one two very very three four five six",
    "six five four three two one",
    "to be or not to be or not to be in Rome, Rome",
    "to be, or rather not to be",
    "one two three four five",
    None,
    "",
]


def test_inserted_words_and_exact_phrases(spark):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "again"), (None, TEXTS[0], "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, phrase_id string")
    exact = {(r["doc_id"], m["item_id"], m["start"]) for r in find_phrases(docs, items, 4).collect() for m in r["matches"]}
    found = find_near_phrases(docs, items, 4, gap=0).collect()
    assert {(r["doc_id"], r["item_id"], r["start"]) for r in found} == exact and len(found) == len(exact)

    near = {(r["doc_id"], r["item_id"]) for r in find_near_phrases(docs, items, 6, gap=1).collect()}
    assert near == {(0, "a"), (None, "a"), (1, "a"), (4, "b"), (4, "c"), (5, "c")}
    assert find_near_phrases(docs.limit(0), items).count() == find_near_phrases(docs, items.limit(0)).count() == 0
