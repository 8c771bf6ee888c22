"""Best-fit packing of documents into training sequences of a fixed capacity.

Only the number of documents of each length matters for a packing, and there
are no more lengths than the capacity.  So Spark counts the lengths, the plan
is made from those few counts, and Spark deals the documents out to the places
of the plan.  The plan's size does not depend on the number of documents.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.bpe import codec_of, spec_from_json, tokenizer_file
from farelens.runtime import land

CAPACITY = 2048
END_OF_DOCUMENT = 0

# Documents ranked by one task; more of one length are ranked by several.
RANKED_TOGETHER = 200_000


class Places(NamedTuple):
    """Room for ``n`` pieces of one length: ``times`` side by side from ``place`` on in each sequence."""

    length: int
    first: int
    n: int
    sequence: int
    place: int
    times: int


def plan_places(counts: dict[int, int], capacity: int) -> list[Places]:
    """Places for ``counts[length]`` pieces of each length, in few sequences.

    Pieces above a third of the capacity are matched first, two to a sequence
    at most: the longest one left takes the longest one that still fits.
    Smaller pieces follow from long to short, each into the fullest sequence
    that can hold it.  Sequences filled alike are handled together.
    """
    left = {length: n for length, n in counts.items() if n}
    open_by_gap: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, how many)
    placed: dict[int, int] = defaultdict(int)
    places: list[Places] = []
    sequences = 0

    def put(length: int, n: int, sequence: int, place: int, times: int = 1) -> None:
        places.append(Places(length, placed[length], n, sequence, place, times))
        placed[length] += n

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        fits = bisect.bisect_right(large, capacity - longest)
        partner = large[fits - 1] if fits else None
        n = left[longest] if partner is None else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        if n == 0:  # the last one of a length that pairs with itself
            partner = large[fits - 2] if fits > 1 else None
            n = 1
        put(longest, n, sequences, 0)
        left[longest] -= n
        gap = capacity - longest
        if partner is not None:
            put(partner, n, sequences, longest)
            left[partner] -= n
            gap -= partner
        open_by_gap[gap].append((sequences, n))
        sequences += n
        large = [length for length in large if left[length]]

    for length in sorted((length for length in left if left[length]), reverse=True):
        n = left[length]
        for gap in range(length, capacity):
            while n and open_by_gap[gap]:
                first, many = open_by_gap[gap].pop()
                times = gap // length
                full, rest = min(many, n // times), n % times if n // times < many else 0
                if full:
                    put(length, full * times, first, capacity - gap, times)
                    open_by_gap[gap - times * length].append((first, full))
                if rest:
                    put(length, rest, first + full, capacity - gap, rest)
                    open_by_gap[gap - rest * length].append((first + full, 1))
                used = full + bool(rest)
                if many > used:
                    open_by_gap[gap].append((first + used, many - used))
                n -= full * times + rest
            if not n:
                break
        if n:
            times = capacity // length
            full, rest = divmod(n, times)
            if full:
                put(length, full * times, sequences, 0, times)
                open_by_gap[capacity - times * length].append((sequences, full))
            if rest:
                put(length, rest, sequences + full, 0, rest)
                open_by_gap[capacity - rest * length].append((sequences + full, 1))
            sequences += full + bool(rest)
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) with ``sequence_id`` and ``offset``.

    Each piece gets a place of its own, a sequence has no gaps from offset 0
    on, and no piece is cut or dropped.  Lengths must lie between 1 and
    ``capacity``.  Pieces of one length are dealt out by doc_id and piece, so
    the result repeats.  An empty table stays empty.

    ``pieces`` is read three times; hand over a written table.
    """
    spark = pieces.sparkSession
    total = pieces.count()
    deals = 1 + total // RANKED_TOGETHER
    dealt = pieces.withColumn("_deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(deals)))
    sizes = dealt.groupBy("length", "_deal").count()
    earlier = Window.partitionBy("length").orderBy("_deal").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_deal", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_base"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")

    places = defaultdict(list)
    for p in plan_places(counts, capacity):
        places[p.length].append(p[1:])
    schema = "length long, _places array<struct<first: long, n: long, sequence: long, place: long, times: long>>"
    plan = spark.createDataFrame(list(places.items()), schema)

    one = Window.partitionBy("length", "_deal").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("_rank", F.row_number().over(one) - 1).join(bases, ["length", "_deal"])
    rank = F.col("_rank") + F.col("_base")
    mine = F.filter("_places", lambda p: (rank >= p["first"]) & (rank < p["first"] + p["n"]))[0]
    within = F.col("_rank") + F.col("_base") - F.col("_place.first")
    return (
        ranked.join(F.broadcast(plan), "length")  # at most one row for each length up to the capacity
        .withColumn("_place", mine)
        .select(
            *pieces.columns,
            (F.col("_place.sequence") + F.floor(within / F.col("_place.times"))).alias("sequence_id"),
            (F.col("_place.place") + within % F.col("_place.times") * F.col("length")).alias("offset"),
        )
    )


def token_pieces(text: Column, spark: SparkSession, spec: str, capacity: int = CAPACITY) -> Column:
    """The pieces of each text: structs of piece, start, length and ids_crc32.

    A text's ids are followed by the end-of-document id.  Only a longer
    document is cut, into pieces of the full capacity after a first piece that
    takes what is left over.  Null and empty texts are one piece of one id.
    """
    shipped = spark.sparkContext.broadcast(spec)
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(packed: bytes) -> list[dict]:
        n = len(packed) // 4
        starts = [0, *range(n % capacity or capacity, n, capacity)]
        return [
            {"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(packed[4 * a : 4 * b])}
            for k, (a, b) in enumerate(zip(starts, [*starts[1:], n]))
        ]

    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces(texts: pa.Array) -> pa.Array:
        codec = codec_of(shipped)
        return pa.array([cut(codec.encode(t.as_py()) + end) for t in texts], kind)

    return pieces(text)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048, one row per piece."""
    spec = spec_from_json(tokenizer_file("byte_bpe_50k.json"))
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(document_pieces(documents, spec))


def document_pieces(documents: DataFrame, spec: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document, written once so that packing does not encode again."""
    cut = token_pieces(F.col("text"), documents.sparkSession, spec, capacity)
    return land(documents.select("doc_id", F.inline(cut)), "token_pieces")
