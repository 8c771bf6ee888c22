"""Substring dedup by seed and extend: passages of 50 words or more that an earlier document has.

Seeds are winnowed anchors: of the 41 ten-word sequences in a window of 50
words, the one with the smallest hash.  Equal windows have equal anchors, so a
passage that two documents share is found through the anchors they share.

An anchor is extended both ways over the stretch of windows that it stands
for.  Stretches that agree as a whole need no closer look: all but those of
the first document are repeats.  Where the same anchor stands in unlike
stretches, at the ends of a shared passage, the windows themselves are
compared.  Repeated windows that touch or overlap then merge into maximal
repeats, which are removed.

Sequences count as equal if their anchor and 64-bit hash are.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.arrays import spare_names, words_of
from farelens.runtime import land

WINDOW = 50
SEED_WORDS = 10

# An odd multiplier has an inverse modulo 2^64, so hashes can be moved to position 0.
MULTIPLIER = 0x9E3779B97F4A7C15


class Powers:
    """Powers of the multiplier and of its inverse, as far as texts have needed them."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, 2 * len(self.up))
            steps = np.full(n, MULTIPLIER, dtype=np.uint64), np.full(n, pow(MULTIPLIER, -1, 1 << 64), dtype=np.uint64)
            steps[0][0] = steps[1][0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)


POWERS = Powers()


def sums_of(words: list[bytes]) -> np.ndarray:
    """Running sums from which ``hashes`` takes the hash of any sequence of ``words``."""
    POWERS.reach(len(words) + 1)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    return np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(each * POWERS.up[: len(words)])])


def hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to each end, wherever they stand in the text."""
    found = (sums[ends] - sums[starts]) * POWERS.down[starts]
    found ^= found >> np.uint64(32)
    return found * np.uint64(MULTIPLIER)


def stretches(words: list[bytes], window: int = WINDOW) -> dict[str, np.ndarray]:
    """Each run of windows with one anchor: its anchor, hash, first word and number of windows."""
    n = len(words) - window + 1
    if n < 1:
        return {name: np.zeros(0, dtype=np.int64) for name in ("anchor", "hash", "start", "n")}
    sums = sums_of(words)
    at = np.arange(len(words) - SEED_WORDS + 1)
    least, covered, wanted = hashes(sums, at, at + SEED_WORDS), 1, window - SEED_WORDS + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    many = np.diff(np.append(starts, n))
    whole = hashes(sums, starts, starts + many + window - 1)
    return {"anchor": least[starts].view(np.int64), "hash": whole.view(np.int64), "start": starts, "n": many}


def _lists(rows: list[dict[str, np.ndarray]], kinds: dict[str, pa.DataType]) -> pa.Array:
    """An Arrow list of structs for each item of ``rows``, which hold columns."""
    first = next(iter(kinds))
    ends = np.concatenate([[0], np.cumsum([len(r[first]) for r in rows])]).astype(np.int32)
    columns = [pa.array(np.concatenate([r[name] for r in rows]), kind) for name, kind in kinds.items()]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, list(kinds)))


def anchor_stretches(text: Column, window: int = WINDOW) -> Column:
    """``stretches`` of each text as an array of structs."""

    @F.arrow_udf("array<struct<anchor: long, hash: long, start: int, n: int>>")
    def of(texts: pa.Array) -> pa.Array:
        kinds = {"anchor": pa.int64(), "hash": pa.int64(), "start": pa.int32(), "n": pa.int32()}
        return _lists([stretches((t.as_py() or b"").split(), window) for t in texts], kinds)

    return of(text.cast("binary"))


def windows_within(text: Column, places: Column, window: int = WINDOW) -> Column:
    """Hash and first word of the windows in ``places`` (structs of start and n) of each text."""

    @F.arrow_udf("array<struct<hash: long, start: int>>")
    def of(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = []
        for text_, some in zip(texts, wanted):
            at = np.concatenate([np.arange(p["start"], p["start"] + p["n"]) for p in some.as_py()])
            rows.append({"hash": hashes(sums_of((text_.as_py() or b"").split()), at, at + window).view(np.int64), "start": at})
        return _lists(rows, {"hash": pa.int64(), "start": pa.int32()})

    return of(text.cast("binary"), places)


def repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id and spans (structs of start and end in words, which may overlap) of all that is repeated."""
    found = land(
        documents.where("doc_id is not null").select("doc_id", F.inline(anchor_stretches(F.col("text"), window))), "stretches"
    )
    shared = (
        found.groupBy("anchor").agg(
            F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("hash") != F.max("hash")).alias("unlike")
        ).where("low < high").select("anchor", "unlike")
    )
    seeds = land(found.join(shared, "anchor"), "seeds")
    first = seeds.groupBy("anchor", "hash", "n").agg(F.min("doc_id").alias("first"))
    extended = seeds.join(first, ["anchor", "hash", "n"])
    whole = extended.where("doc_id > first").select("doc_id", "start", (F.col("start") + F.col("n") + window - 1).alias("end"))

    ends = extended.where("doc_id = first and unlike").groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("places"))
    windows = land(
        documents.select("doc_id", "text").join(ends, "doc_id")
        .select("doc_id", F.inline(windows_within(F.col("text"), F.col("places"), window))),
        "windows",
    )
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = windows.join(earliest, "hash").where("doc_id > first").select("doc_id", "start", (F.col("start") + window).alias("end"))
    return whole.unionByName(single).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_words(text: bytes | None, spans: list[dict] | None) -> tuple[bytes | None, int, int]:
    """``text`` without the words in ``spans``, its number of words, and how many went."""
    if not spans:
        return text, len((text or b"").split()), 0
    words = [m.start() for m in re.finditer(rb"[^ \t-\r]+", text)]
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, [s["start"] for s in spans], 1)
    np.add.at(steps, [s["end"] for s in spans], -1)
    gone = np.cumsum(steps) > 0  # one more than there are words, and never true there
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone])))
    at = [*words, len(text)]
    kept = [text[at[a] : at[b]] for a, b in zip(edges[::2], [*edges[1::2], len(words)])]
    return b"".join(kept), len(words), int(gone.sum())


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` (doc_id, text and any others) without the words that repeat an earlier document.

    A word goes if it lies in a ``window`` of consecutive words that a document
    with a smaller doc_id has too.  Adds n_words and n_removed (long).  White
    space between kept words stays as it is.  Every row stays; shorter texts
    and rows without a doc_id are left alone, and null texts stay null.  Rows
    that share a doc_id must be copies, and are treated alike.
    """

    @F.arrow_udf("text binary, n_words long, n_removed long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [without_words(t.as_py(), s.as_py()) for t, s in zip(texts, spans)]
        kinds = {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))

    spans, parts = spare_names(documents, "spans", "cut")
    found = repeats(documents, window).withColumnRenamed("spans", spans)
    others = [c for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    return (
        documents.join(found, "doc_id", "left")
        .select(*others, cut(F.col("text").cast("binary"), F.col(spans)).alias(parts))
        .select(*others, F.col(parts)["text"].cast("string").alias("text"), F.col(parts)["n_words"].alias("n_words"), F.col(parts)["n_removed"].alias("n_removed"))
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier one, and the digest of the words that stay."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words_of(F.col("text")), " "), 256).alias("kept_sha256")
    )
