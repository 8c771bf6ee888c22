"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters, accents and digits that stand for
letters become plain ones, and all else becomes a space.  An Aho-Corasick
automaton then finds all terms of the lexicon in one pass.  A term is the
beginning of a word, so inflected forms match.  Terms inside an exception
phrase do not count.  The weights found are summed and set against the length
of the text.

Lexicon and exceptions are learned from labelled documents.  How much weight
makes a text toxic is learned from the same ones: each is weighed by a lexicon
that was learned without it.
"""

from __future__ import annotations

import functools
import math
import unicodedata
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.runtime import land

# Labelled documents of either kind that a lexicon is learned from, picked by the hash of their id.
LEARNED_FROM = 6_000
# Letters of a term.  Beginnings of fewer letters are shared by too many unlike words.
SHORTEST, LONGEST = 4, 9
# Terms, and exception phrases, of a lexicon at most; it is sent to every task.
MOST_TERMS = 5_000
THRESHOLD = 0.3
# Share of toxic documents among those with a term that the term must reach.
PURE = 0.5
# Parts of the labelled documents that are weighed by a lexicon learned from the others.
FOLDS = 4
# Lengths (characters) to choose from at which a text needs twice the weight of a very short one.
TYPICAL_LENGTHS = [250 * 2**k for k in range(8)]

# Greek and Cyrillic letters, digits and signs, and the Latin letters that they are used for.
# "l", "1", "!" and "|" pass for "i", so these become one letter.
LOOK_ALIKES = {
    "а": "a", "α": "a", "в": "b", "β": "b", "с": "c", "ԁ": "d", "е": "e", "ε": "e", "н": "h", "һ": "h", "і": "i", "ι": "i",
    "ј": "j", "к": "k", "κ": "k", "м": "m", "ո": "n", "η": "n", "о": "o", "ο": "o", "р": "p", "ρ": "p", "ѕ": "s", "т": "t",
    "τ": "t", "υ": "u", "ν": "v", "ѡ": "w", "ω": "w", "х": "x", "χ": "x", "у": "y", "γ": "y",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i",
}


class Fold(dict):
    """Translation table that works out each character when it is first met."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        letter = LOOK_ALIKES.get(plain, plain)
        self[code] = letter if letter.isalpha() else " "
        return self[code]


FOLD = Fold()


class Lexicon(NamedTuple):
    """Weight of each term, and the phrases in which terms are harmless; all folded.

    A text of length n reaches the threshold with a weight of ``enough * (1 + n / typical_length)``.
    """

    weights: dict[str, float]
    exceptions: list[str]
    typical_length: float = 1_000.0
    enough: float = 1.0


@functools.lru_cache(maxsize=FOLDS + 1)
def _automaton(terms: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in terms:
        found.add_word(f" {term}", (len(term), weight))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 1, None))
    found.make_automaton()
    return found


def weigh(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Summed weight of the terms in ``text`` that stand in no exception phrase."""
    hits: dict[int, float] = {}
    harmless: dict[int, int] = {}  # where phrases begin and end
    for end, (length, weight) in automaton.iter(f" {' '.join((text or '').translate(FOLD).split())} "):
        if weight is None:
            harmless[end - length] = end  # the longest phrase from there comes last
        else:
            hits[end - length] = max(weight, hits.get(end - length, 0.0))
    if not harmless:
        return sum(hits.values())
    total, safe_until, begins = 0.0, 0, iter([*sorted(harmless), math.inf])
    begin = next(begins)
    for at in sorted(hits):
        while begin <= at:
            safe_until = max(safe_until, harmless[begin])
            begin = next(begins)
        total += hits[at] if at >= safe_until else 0.0
    return total


def weights_found(text: Column, which: Column, lexicons: list[Lexicon]) -> Column:
    """``weigh`` of each text by the lexicon at place ``which``."""
    entries = [(tuple(x.weights.items()), tuple(x.exceptions)) for x in lexicons]

    @F.arrow_udf("double")
    def found(texts: pa.Array, places: pa.Array) -> pa.Array:
        automata = [_automaton(*e) if e[0] else None for e in entries]
        pairs = zip(texts, places.to_pylist())
        return pa.array([weigh(t.as_py(), automata[i]) if automata[i] else 0.0 for t, i in pairs], pa.float64())

    return found(text, which)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score of each text: 0 without terms, towards 1 the more weight it has for its length.

    Null, empty and very short texts are scored like others, and repeated rows
    alike.  Very long texts take time in proportion to their length.
    """
    length = F.length(F.coalesce(text, F.lit("")))
    share = weights_found(text, F.lit(0), [lexicon]) / (1 + length / lexicon.typical_length) / lexicon.enough
    return 1 - F.pow(F.lit(1 - THRESHOLD), share)


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Terms that set toxic documents apart, from ``labelled`` (text, toxic), which must be of bounded size.

    A term is taken if its documents are toxic so much oftener than others that
    chance would not bring forth one such term among all candidates.  Its
    weight is its log-odds.  Pairs of words that hold a term but occur in clean
    documents mostly become exceptions.

    Terms have ``SHORTEST`` letters or more, so shorter words are never terms.
    If there are more than ``MOST_TERMS`` terms or phrases, those of the largest
    weight, or of the most documents, are taken.  An empty table gives an empty
    lexicon, by which every text scores 0.

    Terms are counted once by fold, so a lexicon that leaves out a fold costs no further pass.
    """

    @F.arrow_udf("array<string>")
    def beginnings(texts: pa.Array) -> pa.Array:
        words = (set((t.as_py() or "").translate(FOLD).split()) for t in texts)
        return pa.array([list({w[:n] for w in ws for n in range(SHORTEST, min(len(w), LONGEST) + 1)}) for ws in words], pa.list_(pa.string()))

    # Copies of one text would make its words look telling.
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")
    labelled = land(labelled.where("toxic in (0, 1)").select("text", "toxic", fold).distinct(), "labelled_texts")
    sizes = labelled.groupBy("fold", "toxic").count().collect()
    terms = land(_count_by_fold(labelled, beginnings(F.col("text"))), "term_counts")

    weights, rates = [], []
    for left_out in [*range(FOLDS), None]:
        bad, good = (sum(r["count"] for r in sizes if r["toxic"] == kind and r["fold"] != left_out) for kind in (1, 0))
        weights.append(term_weights(_without(terms, left_out), bad, good) if bad and good else {})
        rates.append(bad / max(1, bad + good))

    every = set().union(*weights)

    @F.arrow_udf("array<string>")
    def pairs(texts: pa.Array) -> pa.Array:
        has_term = lambda w: any(w[:n] in every for n in range(SHORTEST, min(len(w), LONGEST) + 1))
        words = ((t.as_py() or "").translate(FOLD).split() for t in texts)
        return pa.array([list({f"{a} {b}" for a, b in zip(ws, ws[1:]) if has_term(a) or has_term(b)}) for ws in words], pa.list_(pa.string()))

    phrases = land(_count_by_fold(labelled, pairs(F.col("text"))), "phrase_counts")
    *partial, whole = (
        Lexicon(w, harmless_phrases(_without(phrases, left_out), rate))
        for w, rate, left_out in zip(weights, rates, [*range(FOLDS), None])
    )
    weighed = labelled.select(
        F.length(F.coalesce("text", F.lit(""))).alias("length"), "toxic", weights_found(F.col("text"), F.col("fold"), partial).alias("weight")
    ).toPandas()
    typical_length, enough = choose_scale(*(weighed[c].to_numpy(dtype=float) for c in ("weight", "length", "toxic")))
    return whole._replace(typical_length=typical_length, enough=enough)


def _count_by_fold(labelled: DataFrame, items: Column) -> DataFrame:
    """Documents (n) and toxic ones (t) in each fold that have each of ``items``."""
    return labelled.select("fold", "toxic", F.explode(items).alias("item")).groupBy("fold", "item").agg(
        F.sum("toxic").cast("double").alias("t"), F.count(F.lit(1)).cast("double").alias("n")
    )


def _without(counts: DataFrame, fold: int | None) -> DataFrame:
    """``counts`` summed over all folds but ``fold``."""
    return counts.where(~F.col("fold").eqNullSafe(F.lit(fold))).groupBy("item").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))


def term_weights(counts: DataFrame, bad: int, good: int) -> dict[str, float]:
    """Log-odds of the telling terms of ``counts`` (item, t, n), given the numbers of toxic and clean documents."""
    rate, share = bad / (bad + good), F.col("t") / F.col("n")
    surprise = F.col("n") * (share * F.log(share / rate) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0))
    odds = F.log((F.col("t") + 0.5) / (bad + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (good + 1))
    least = math.log(100 * max(1, counts.count()))
    terms = counts.where((share >= PURE) & (surprise > least)).select("item", odds.alias("weight"))
    return {r["item"]: r["weight"] for r in terms.orderBy(F.desc("weight"), "item").limit(MOST_TERMS).collect()}


def harmless_phrases(counts: DataFrame, rate: float) -> list[str]:
    """The phrases of ``counts`` (item, t, n) that toxic documents have no oftener than others."""
    harmless = counts.where((F.col("n") >= 3) & (F.col("t") / F.col("n") <= rate))
    return [r["item"] for r in harmless.orderBy(F.desc("n"), "item").limit(MOST_TERMS).collect()]


def choose_scale(weight: np.ndarray, length: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """``typical_length`` and ``enough`` that part toxic from clean documents best, by F1, then by the widest gap."""
    best = (0.0, 0.0, 1_000.0, 1.0)
    for typical in TYPICAL_LENGTHS:
        share = weight / (1 + length / typical)
        order = np.argsort(-share, kind="stable")
        share, right = share[order], np.cumsum(toxic[order])
        below = np.append(share[1:], 0.0)
        f1 = np.where(share > below, 2 * right / (np.arange(1, len(share) + 1) + max(1.0, toxic.sum())), 0.0)
        gap = (share - below) / np.maximum(share, 1e-12)
        for i in np.flatnonzero((f1 > 0) & (f1 == f1.max(initial=0.0))):
            best = max(best, (float(f1[i]), float(gap[i]), float(typical), float(share[i] + below[i]) / 2))
    return best[2:]


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing and never learned from: a fixed quarter by id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labels that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    some = lambda toxic: labels.where(F.col("toxic") == toxic).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(LEARNED_FROM)
    labelled = documents.select("doc_id", "text").join(F.broadcast(some(1).unionByName(some(0))), "doc_id")
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), learn_lexicon(labelled)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
