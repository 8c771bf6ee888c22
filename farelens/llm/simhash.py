"""SimHash near-dedup by anchor-point covering.

A text's fingerprint has 64 bits, and texts are linked if theirs differ in at
most three.  Of two such fingerprints, one 32-bit half differs in at most one
bit.  The words of the [31, 26] Hamming code serve as anchors for each half:
every 31-bit string lies within distance 1 of one of them.  A fingerprint goes
to all anchors within distance 1 + 1 of its half, 16 at most, so each pair of
near fingerprints meets at the anchor nearest to either, and fingerprints are
compared only with those at the same anchor.

Copies share one fingerprint and are compared once.  An anchor with very many
unlike fingerprints is dealt out to blocks, and every two blocks meet in a task
of their own, so no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.arrays import spare_names
from farelens.llm.components import components
from farelens.runtime import land

SHINGLE = 3
MAX_BITS = 3
SEED = 42

# Fingerprints of one anchor that are compared in one task; more are dealt out to blocks of about half as many.
TOGETHER = 20_000
# One in so many fingerprints is looked at to find such anchors.
LOOKED_AT = 64


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The 64 majority bits over the hashes of all shingles of ``text`` (UTF-8), repeats included."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint of each text as a signed 64-bit integer; null and blank texts have 0."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text.cast("binary"))


def anchor_flips() -> np.ndarray:
    """Bits to flip to reach each anchor within distance 2, by syndrome; unused places hold bit 31.

    Bit i of a half stands for i + 1.  The syndrome of a string is the
    exclusive or of what its set bits stand for, and an anchor's is 0, so the
    flipped bits must come to the string's own syndrome.
    """
    flips = np.full((32, 16), 1 << 31, dtype=np.uint64)
    flips[0, 0] = 0
    for s in range(1, 32):
        pairs = [(1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, 32) if i < i ^ s]
        flips[s] = [1 << s - 1, *pairs]
    return flips


def anchors_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors of each fingerprint (the second half's are marked by bit 32), and which places are used."""
    flips = anchor_flips()
    masks = [sum(1 << i - 1 for i in range(1, 32) if i >> k & 1) for k in range(5)]
    found = []
    for half in (0, 1):
        bits = prints >> np.uint64(32 * half) & np.uint64(0x7FFFFFFF)
        syndrome = sum((np.bitwise_count(bits & np.uint64(m)).astype(np.int64) & 1) << k for k, m in enumerate(masks))
        found.append((bits[:, None] ^ flips[syndrome]) | np.uint64(half << 32))
    every = np.concatenate(found, axis=1)
    return every, every & np.uint64(1 << 31) == 0


def tree_links(prints: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within ``max_bits`` connect: one per member and no cycles."""
    if len(prints) == 2:
        a, b = prints
        return [(a, b)] if ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count() <= max_bits else []
    left = np.array(prints, dtype=np.int64)
    links = []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= max_bits
            links += [(int(one), int(x)) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def in_blocks(met: DataFrame, together: int, looked_at: int) -> DataFrame:
    """``met`` (fingerprint, anchor) with ``part``; rows of crowded anchors are repeated once for each block.

    Two fingerprints at one anchor share at least one part.  Crowded anchors
    are found from a sample by hash; missing one costs memory, not links.
    """
    seen = met.where(F.pmod(F.xxhash64("fingerprint"), F.lit(looked_at)) == 0).groupBy("anchor").count()
    crowded = land(
        seen.where(F.col("count") * looked_at > together)
        .select("anchor", F.ceil(2 * F.col("count") * looked_at / together).cast("int").alias("blocks")),
        "crowded_anchors",
    )
    alone = F.lit(0).alias("part")
    if crowded.isEmpty():
        return met.select("fingerprint", "anchor", alone)
    block = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("blocks")).cast("int")
    # A part stands for two blocks, the lower one first.
    parts = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other))
    dealt = met.join(crowded, "anchor").select("fingerprint", "anchor", F.explode(parts).alias("part"))
    others = met.join(crowded, "anchor", "left_anti").select("fingerprint", "anchor", alone)
    # The joins may have brought each anchor's rows together; its parts go to different tasks.
    return others.unionByName(dealt).repartition("anchor", "part")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, together: int = TOGETHER, looked_at: int = LOOKED_AT) -> DataFrame:
    """Links (a, b) between the distinct values of ``prints`` (fingerprint) that connect all near ones."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover distances up to 3 bits")

    @F.arrow_udf("array<long>")
    def anchors(column: pa.Array) -> pa.Array:
        every, used = anchors_of(column.to_numpy(zero_copy_only=False).view(np.uint64))
        ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(every[used].view(np.int64)))

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def links(groups: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([[{"a": a, "b": b} for a, b in tree_links(g, max_bits)] for g in groups.to_pylist()], kind)

    met = prints.select("fingerprint", F.explode(anchors(F.col("fingerprint"))).alias("anchor"))
    groups = (
        in_blocks(met, together, looked_at)
        .groupBy("anchor", "part").agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1)
    )
    return groups.select(F.inline(links(F.col("prints")))).distinct()


def near_groups(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``documents`` (doc_id, text).

    component_id is the smallest doc_id among the documents that links reach.
    Null and blank texts all have fingerprint zero and are linked like others.
    Repeated rows stay; a null doc_id is never the smallest unless all are null.
    """
    own = land(documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    first = land(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    rooted = first.join(
        components(near_links(first, max_bits)).withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return own.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_of_each(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The first document, by doc_id, of each group of near-duplicates; copies of that row stay with it."""
    [own] = spare_names(documents, "first")
    first = near_groups(documents, shingle, max_bits).where("doc_id <=> component_id").select(F.col("doc_id").alias(own))
    return documents.join(first, F.col("doc_id").eqNullSafe(F.col(own)), "left_semi")
