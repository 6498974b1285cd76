"""Toxicity scores from misspelling-tolerant insults, the words around them and learned word beginnings.

The lexicon is a short list of common insults. It is held as a trie, and each word's
Levenshtein automaton is run along it, so ``stupiid`` finds ``stupid``. The words around
a find tell whether it is quoted or reported, or aimed at somebody. Labelled documents
give every word beginning, up to the whole word, a smoothed weight for toxic text, so
inflected and rare forms count too, in any language and at any number of labels.
A logistic regression over the finds and the numbers of words by weight gives the score.
It learns from weights that leave out the document at hand, so a word known from one
document alone isn't taken for evidence by that document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.sources.workspace import new_work_dir

#: Common English insults.
INSULTS = (
    "bastard clown coward creep disgusting dumb fool freak garbage idiot imbecile jerk liar loser lowlife moron parasite"
    " pathetic scum stupid trash vermin worthless"
).split()
#: Words that report what somebody else said.
REPORTING = frozenset("call called calling quote quoted quotes said saying says term word wrote".split())
#: Words that address somebody.
ADDRESSING = frozenset("he her him she them they u you your yours".split())
CONTEXT_WORDS = 4
FUZZY_LENGTH = 5
#: At most so many labelled documents, those with the smallest hashed ids, are learned from.
MAX_LABELLED = 20_000
#: Documents at the usual share of toxic ones that each word beginning's counts start from.
SMOOTHING = 3.0
#: Words are counted by weight (a log odds ratio) in steps of this width; those below the first step aren't.
STEP, STEPS = 0.8, 4
#: Words whose result a task remembers. Tasks reuse Python processes, so what these keep is never freed.
CACHED_WORDS = 1 << 15
WORD = re.compile(r"[^\W\d_]+")
TOKEN = re.compile(r"[^\W\d_]+|[\"“”«»„]")
FEATURES = ("plain", "aimed", "quoted", "misspelt")


def build_trie(terms: Iterable[str]) -> dict:
    """Nested dictionaries by letter; the key ``""`` marks the end of a term."""
    trie: dict = {}
    for term in terms:
        node = trie
        for letter in term:
            node = node.setdefault(letter, {})
        node[""] = term
    return trie


def nearest_distance(word: str, trie: dict) -> int | None:
    """0 if ``word`` is a term, 1 if it is one edit from a term of ``FUZZY_LENGTH`` letters or more, else None.

    The automaton's state is two bit sets over the places in ``word`` that can be
    reached with no edit and with one edit.
    """
    places: dict[str, int] = {}
    for i, letter in enumerate(word):
        places[letter] = places.get(letter, 0) | 1 << i
    end, best = 1 << len(word), None
    stack = [(trie, 1, 2 if word else 0)]
    while stack:
        node, exact, edited = stack.pop()
        if term := node.get(""):
            if exact & end:
                return 0
            if edited & end and len(term) >= FUZZY_LENGTH:
                best = 1
        for letter, below in node.items():
            if letter:
                here = places.get(letter, 0)
                same = (exact & here) << 1
                changed = (edited & here) << 1 | exact << 1 | exact | same << 1
                if same or changed:
                    stack.append((below, same, changed))
    return best


class Finder:
    """Counts of a text's finds, by kind."""

    def __init__(self, terms: Iterable[str]) -> None:
        terms = sorted(set(terms))
        self.trie, self.terms = build_trie(terms), frozenset(terms)
        # One edit leaves the first two or the last three letters of a term as they are.
        self.heads = frozenset(t[:2] for t in terms if len(t) >= FUZZY_LENGTH)
        self.tails = frozenset(t[-3:] for t in terms if len(t) >= FUZZY_LENGTH)
        self.distance = lru_cache(maxsize=CACHED_WORDS)(lambda word: nearest_distance(word, self.trie))

    def counts(self, text: str) -> list[int]:
        words = TOKEN.findall(text.lower())
        possible = {w for w in set(words) if w in self.terms or w[:2] in self.heads or w[-3:] in self.tails}
        hits = {w: d for w in possible if (d := self.distance(w)) is not None}
        found, quotes = dict.fromkeys(FEATURES, 0), 0
        for i, word in enumerate(words if hits else ()):
            if len(word) == 1 and word in "\"“”«»„":
                quotes += 1
            elif word in hits:
                around = words[max(0, i - CONTEXT_WORDS) : i + CONTEXT_WORDS + 1]
                if hits[word]:
                    found["misspelt"] += 1
                elif quotes % 2 or not REPORTING.isdisjoint(around):
                    found["quoted"] += 1
                else:
                    found["plain" if ADDRESSING.isdisjoint(around) else "aimed"] += 1
        return list(found.values())


@lru_cache(maxsize=2)
def _finder(terms: tuple[str, ...]) -> Finder:
    return Finder(terms)


class Evidence:
    """Weights of word beginnings, from their numbers of toxic and other documents.

    A whole word is a beginning too and ends in a space.
    """

    def __init__(self, seen: dict[str, tuple[int, int]], share: float) -> None:
        self.seen, self.share = seen, share

    def __reduce__(self) -> tuple:
        return Evidence, (self.seen, self.share)

    def step(self, word: str, own: int | None) -> int:
        """The step of the greatest weight among the word's beginnings, without one document labelled ``own``."""
        best, word = 0.0, word + " "
        for end in range(1, len(word) + 1):
            if counts := self.seen.get(word[:end]):
                toxic, other = counts[0] - (own == 1), counts[1] - (own == 0)
                if toxic > 0:
                    best = max(best, (toxic + SMOOTHING * self.share) / (max(other, 0) + SMOOTHING * (1 - self.share)))
        return min(int(max(np.log(best * (1 - self.share) / self.share), 0) / STEP), STEPS) if best else 0

    @cached_property
    def known_step(self) -> Callable[[str, int | None], int]:
        return lru_cache(maxsize=CACHED_WORDS)(self.step)

    def counts(self, text: str, own: int | None = None) -> list[int]:
        """Distinct words of the text, and those of them in each step."""
        words = set(WORD.findall(text.lower()))
        found = [0] * (STEPS + 1)
        for word in words:
            found[self.known_step(word, own)] += 1
        return [len(words), *found[1:]]


def find_counts(text: Column, evidence: Evidence, own: Column | None = None) -> Column:
    """``array<int>``: the binary magnitudes (bit lengths) of the ``FEATURES`` and of the evidence's counts.

    ``own`` is the label of a document that the evidence was learned from.
    """

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array, labels: pa.Array) -> pa.Array:
        finder, rows = _finder(tuple(INSULTS)), []
        for text, label in zip(texts, labels, strict=True):
            text = text.as_py() or ""
            rows.append([n.bit_length() for n in (*finder.counts(text), *evidence.counts(text, label.as_py()))])
        return pa.array(rows, pa.list_(pa.int32()))

    return count(text, F.lit(None).cast("int") if own is None else own.cast("int"))


def learned_evidence(labelled: DataFrame) -> Evidence:
    """Numbers of toxic and other documents of every word beginning that toxic documents hold.

    Copies of a document share the smallest hash of its word pairs and count once.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0))
    docs = labelled.select("toxic", words.alias("words")).filter(F.size("words") > 1)
    pairs = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.xxhash64(F.slice("words", i, 2)))
    docs = docs.withColumn("family", F.array_min(pairs))
    n = docs.groupBy("toxic").agg(F.count_distinct("family").alias("n")).toPandas().set_index("toxic")["n"]
    bad, good = float(n.get(1, 0)), float(n.get(0, 0))
    if not bad or not good:
        return Evidence({}, 0.5)
    share = bad / (bad + good)
    one_each = docs.dropDuplicates(["toxic", "family"])
    whole = F.transform(F.array_distinct("words"), lambda w: F.concat(w, F.lit(" ")))
    starts = F.flatten(F.transform(whole, lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda n: F.substring(w, F.lit(1), n))))
    seen = one_each.select("toxic", F.explode(F.array_distinct(starts)).alias("start"))
    seen = seen.groupBy("start").agg(F.sum("toxic").alias("k1"), F.sum(1 - F.col("toxic")).alias("k0"))
    # Weights below the first step even without one of the other documents never count.
    odds = (F.col("k1") + SMOOTHING * share) / (F.greatest(F.col("k0") - 1, F.lit(0)) + SMOOTHING * (1 - share))
    rows = seen.filter("k1 > 0").filter(odds * (1 - share) / share >= float(np.exp(STEP))).toPandas()
    counts = dict(zip(rows["start"], zip(rows["k1"].tolist(), rows["k0"].tolist(), strict=True), strict=True))
    # A beginning in the same documents as the one a letter shorter adds nothing to it.
    return Evidence({start: k for start, k in counts.items() if counts.get(start[:-1]) != k}, share)


def fit(features: pd.DataFrame, ridge: float = 0.5) -> np.ndarray:
    """Weights of a logistic regression (intercept first) over rows ``(features, toxic, n)``, by Newton's method."""
    x = np.array([[1, *f] for f in features["features"]], float).reshape(-1, len(FEATURES) + STEPS + 2)
    y, n = features["toxic"].to_numpy(float), features["n"].to_numpy(float)
    prior = np.array([-3.0, 1.5, 2.0, 0.0, 0.5] + [0.0] * (STEPS + 1))
    penalty, weights = np.full(len(prior), ridge), prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - y)) + penalty * (weights - prior)
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame) -> tuple[Evidence, np.ndarray]:
    """Evidence and weights from the labelled documents.

    Null labels and labels without a document are left out; a document labelled twice is
    toxic if one label says so. Null texts count as empty.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "toxicity")
    marks = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).write.parquet(f"{work}/marks")
    # At most MAX_LABELLED ids travel to the texts, which stay where they are.
    chosen = F.broadcast(spark.read.parquet(f"{work}/marks"))
    docs.select("doc_id", "text").join(chosen, "doc_id").write.parquet(f"{work}/labelled")
    labelled = spark.read.parquet(f"{work}/labelled")
    evidence = learned_evidence(labelled)
    rows = labelled.select(find_counts(F.col("text"), evidence, F.col("toxic")).alias("features"), "toxic")
    return evidence, fit(rows.groupBy("features", "toxic").agg(F.count("*").alias("n")).toPandas())


def with_score(docs: DataFrame, model: tuple[Evidence, np.ndarray], score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``, from 0 to 1, which replaces one of that name; a null text scores like an empty one."""
    evidence, weights = model
    row = F.struct(*[c for c in docs.columns if c != score]).alias("row")
    sum_ = F.lit(float(weights[0]))
    for i, weight in enumerate(weights[1:]):
        sum_ = sum_ + F.col("finds")[i] * float(weight)
    return docs.select(row, find_counts(F.col("text"), evidence).alias("finds")).select("row.*", (1 / (1 + F.exp(-sum_))).alias(score))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring and never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out fifth of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scored = with_score(docs, train(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
