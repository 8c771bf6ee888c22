"""Spelling variants: words of a corpus that are one edit away from a far commoner one.

Pairs of near words are found by asymmetric chunks.  The shorter word is cut
into two disjoint chunks; the longer one offers the pieces of itself that a
chunk could match, which lie where the chunk does or one place on.  One edit
leaves a chunk whole.  It also leaves half of the other chunk whole, so that
half is matched with it: words that share a chunk are many in a large
vocabulary, words that share three quarters of their letters are few.  What
meets is verified by its edit distance.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.runtime import land

SHORTEST = 7
LEAST_OCCURRENCES = 2
# How many times as often as a variant its form must occur.
COMMONER = 10
# One run of letters in so many loses a letter when misspellings are put in.
MISSPELT = 31

# UTF-8 of a-z and U+00C0 to U+00FF.
LETTERS = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")


def without_a_letter(word: bytes, doc_id: int | None) -> bytes:
    """``word``, or, for one in ``MISSPELT`` by a hash of document and word, the word less one letter."""
    h = zlib.crc32(b"%s:%s" % (("" if doc_id is None else str(doc_id)).encode(), word))
    if h % MISSPELT:
        return word
    letters = word.decode()
    at = h % len(letters)
    return (letters[:at] + letters[at + 1 :]).encode()


def word_counts(documents: DataFrame, shortest: int = SHORTEST, misspell: bool = False) -> DataFrame:
    """word and n, its occurrences in all texts of ``documents`` (doc_id, text), for words of ``shortest`` letters or more.

    A word is a run of Latin letters, in lower case as far as A to Z go.  Null
    and empty texts have none; repeated rows count again.  ``misspell`` takes
    letters out of some words, to see whether their forms are found again.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = Counter(w for w in LETTERS.findall((text.as_py() or b"").lower()) if len(w) >= shortest)
                for word, n in own.items():
                    counts[without_a_letter(word, doc_id) if misspell else word] += n
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    found = documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(counted, "word binary, n long")
    words = found.groupBy("word").agg(F.sum("n").alias("n")).select(F.col("word").cast("string").alias("word"), "n")
    return words.where(F.length("word") >= shortest)


def _pieces(word: Column, length: Column, shift: int) -> Column:
    """Hashed keys of a word for partners of ``length`` letters: a whole chunk and the half of the other that an edit leaves.

    ``shift`` is how much longer ``word`` is than the partner: what follows the
    edit lies that many places on.
    """
    middle = F.floor(length / 2).cast("int")
    first, third = F.floor(middle / 2).cast("int"), middle + F.floor((length - middle) / 2).cast("int")
    cut = lambda start, end, moved: F.substring(word, start + 1 + moved, end - start)
    zero = F.lit(0)
    parts = [  # the edit lies in the fourth, third, second or first quarter
        (cut(zero, middle, 0), cut(middle, third, 0)),
        (cut(zero, middle, 0), cut(third, length, shift)),
        (cut(middle, length, shift), cut(zero, first, 0)),
        (cut(middle, length, shift), cut(first, middle, shift)),
    ]
    return F.array(*[F.xxhash64(length, F.lit(i), *own) for i, own in enumerate(parts)])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b), each once, of the distinct ``words`` (word) that differ by one inserted, deleted or replaced letter."""
    length = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.explode(_pieces(F.col("word"), length, 0)).alias("key"))
    same, longer = _pieces(F.col("word"), length, 0), _pieces(F.col("word"), length - 1, 1)
    grams = words.select(F.col("word").alias("b"), F.explode(F.concat(same, longer)).alias("key"))
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    met = chunks.join(grams, "key").where(ordered & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "b").distinct()


def spelling_forms(words: DataFrame, commoner: int = COMMONER) -> DataFrame:
    """``words`` (word, n; each word once) with the form that each is a variant of.

    Adds n_near, the number of near words; form, the commonest of them (of
    equally common ones the first by code points) if it occurs ``commoner``
    times as often, else null; form_n, how often that is; and root, where
    following the forms ends.  A word without a form is its own root.  Null
    words are left out; an empty table stays empty.
    """
    words = land(words.where("word is not null").select("word", "n"), "words")
    pairs = land(near_words(words), "near_words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    known = both.join(words.withColumnsRenamed({"word": "b", "n": "b_n"}), "b")
    # Spark compares text by its UTF-8 bytes, which is the order of code points.
    best = known.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("rarity"), F.col("b").alias("form"))).alias("best")
    )
    is_form = -F.col("best.rarity") >= commoner * F.col("n")
    formed = land(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.rarity")).alias("form_n"),
        ),
        "word_forms",
    )
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``commoner`` times as common as the one before, so chains are short; every step doubles what is followed.
    most, followed = formed.agg(F.max("n")).first()[0] or 1, 1
    while commoner**followed < most:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = land(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")
        followed *= 2
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Form and root of every longer word that the documents use at least twice, with some misspellings put in."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    words = word_counts(documents, misspell=True).where(F.col("n") >= LEAST_OCCURRENCES)
    return spelling_forms(words).select("word", "form", "root", "n", "n_near", "form_n")
