"""Shards of fixed capacity by best-fit-decreasing bin packing.

Documents with equal texts form a group that is never split.  Groups go from
large to small into the shard with the least room that still holds them, so
few shards are needed.

Groups of one size are interchangeable.  So Spark counts the groups of each
size, the plan is made from those counts, and Spark deals the groups out to
the places of the plan.  Different sizes cannot add up to more than the
corpus: a terabyte has 1.4 million of them at most, and far fewer in practice.
"""

from __future__ import annotations

import random
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.runtime import land

SHARDS = 16
# Rows numbered by one task; larger groups are numbered by several.
NUMBERED_TOGETHER = 200_000
# Copies of one text from which on its shard is sent to all tasks instead of moving the copies to one.
MANY_COPIES = 50_000
# How far above the smallest capacity the one that is found may lie.
CLOSE_ENOUGH = 1e-5


class Rooms:
    """Shards by the room left in them, in a search tree that random priorities keep balanced."""

    def __init__(self):
        self.top = None  # room, priority, shards, left, right
        self.pick = random.Random(0)

    def split(self, node: list | None, room: int) -> tuple[list | None, list | None]:
        """The part of a tree with less than ``room``, and the rest."""
        if node is None:
            return None, None
        if node[0] < room:
            node[4], rest = self.split(node[4], room)
            return node, rest
        less, node[3] = self.split(node[3], room)
        return less, node

    def join(self, a: list | None, b: list | None) -> list | None:
        """One tree of two, where all of ``a`` has less room than all of ``b``."""
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[4] = self.join(a[4], b)
            return a
        b[3] = self.join(a, b[3])
        return b

    def add(self, room: int, shard: int) -> None:
        less, rest = self.split(self.top, room)
        own, more = self.split(rest, room + 1)
        if own is None:
            own = [room, self.pick.random(), [], None, None]
        own[2].append(shard)
        self.top = self.join(self.join(less, own), more)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the shard with the least room of ``size`` or more."""
        node, best = self.top, None
        while node:
            node, best = (node[4], best) if node[0] < size else (node[3], node)
        if best is None:
            return None
        shard = best[2].pop()
        if not best[2]:
            less, rest = self.split(self.top, best[0])
            self.top = self.join(less, self.split(rest, best[0] + 1)[1])
        return best[0], shard


def plan_shards(counts: dict[int, int], capacity: int, most: int | None = None) -> dict[int, list[tuple[int, int]]] | None:
    """For each size the shards that its groups go to, as (shard, how many); None if more than ``most`` shards are needed.

    ``counts`` holds the number of groups of each size.  A group larger than
    ``capacity`` has a shard to itself.
    """
    rooms, shards = Rooms(), 0
    plan: dict[int, list[tuple[int, int]]] = {}
    for size in sorted(counts, reverse=True):
        left, plan[size] = counts[size], []
        while left:
            room, shard = rooms.take_tightest(size) or (max(capacity, size), shards)
            if shard == shards:
                shards += 1
                if most is not None and shards > most:
                    return None
            # The shard stays the tightest one for as long as another group fits.
            n = min(left, room // size)
            plan[size].append((shard, n))
            rooms.add(room - n * size, shard)
            left -= n
    return plan


def plan_even_shards(counts: dict[int, int], shards: int) -> dict[int, list[tuple[int, int]]]:
    """A plan for at most ``shards`` shards of the smallest capacity that suffices.

    Groups that are larger than an even share have a shard to themselves, and
    the others are spread over the rest.
    """
    left, alone = dict(counts), []
    total = sum(size * n for size, n in left.items())
    for size in sorted(counts, reverse=True):
        while left[size] and len(alone) < shards - 1 and size * (shards - len(alone)) > total:
            alone.append(size)
            left[size] -= 1
            total -= size
    left = {size: n for size, n in left.items() if n}
    rest = shards - len(alone)
    low = high = max(-(-total // rest), max(left, default=0))
    step = 1 + low // 1000
    while (plan := plan_shards(left, high, rest)) is None:  # sizes that leave gaps need more than an even share
        low, high, step = high + 1, high + step, 2 * step
    while high - low > CLOSE_ENOUGH * high:
        middle = (low + high) // 2
        better = plan_shards(left, middle, rest)
        low, high, plan = (middle + 1, high, plan) if better is None else (low, middle, better)
    for shard, size in enumerate(alone, rest):
        plan.setdefault(size, []).append((shard, 1))
    return plan


def numbered(rows: DataFrame, by: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: their number from 0 among those with the same ``by``, in any fixed order.

    Large groups are dealt out by a hash of ``order`` and numbered by several
    tasks.  ``rows`` is read three times; hand over a written table.
    """
    deals = 1 + rows.count() // NUMBERED_TOGETHER
    dealt = rows.withColumn("_deal", F.pmod(F.xxhash64(*order), F.lit(deals)))
    sizes = dealt.groupBy(by, "_deal").count()
    earlier = Window.partitionBy(by).orderBy("_deal").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(by, "_deal", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy(by, "_deal").orderBy(*order)) - 1
    return dealt.withColumn(name, within).join(bases, [by, "_deal"]).select(*rows.columns, (F.col(name) + F.col("_base")).alias(name))


def assign_shards(documents: DataFrame, capacity: int | None = None, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for every row of ``documents`` (doc_id, text).

    With a ``capacity`` in bytes, as few shards as best fit finds; without one,
    ``shards`` shards of nearly equal size.  A document's size is that of its
    text in UTF-8 and one more, so null and empty texts, which are one group,
    take room too.  ``slot`` numbers the documents of a shard from 0.  Equal
    texts share a shard; one that outgrows it has it to itself.  Repeated rows
    stay, and an empty table stays empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    own = land(
        documents.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("_text")
        ),
        "document_sizes",
    )
    groups = land(own.groupBy("_text").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_copies")), "text_groups")
    counts = {r["_bytes"]: r["count"] for r in groups.groupBy("_bytes").count().toLocalIterator()}
    plan = plan_even_shards(counts, shards) if capacity is None else plan_shards(counts, capacity)

    places = []
    for size, dealt in plan.items():
        first = 0
        for shard, n in dealt:
            places.append((size, first, shard))
            first += n
    spans = documents.sparkSession.createDataFrame(places, "_bytes long, _first long, shard int").groupBy("_bytes").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_first")).alias("first"), "shard"))).alias("_spans")
    )
    ranked = numbered(groups, "_bytes", ["_text"], "_rank").join(spans, "_bytes")
    mine = F.filter("_spans", lambda s: -s["first"] <= F.col("_rank"))[0]["shard"]
    placed = land(ranked.select("_text", "_copies", mine.alias("shard")), "group_shards")

    # At most one text in so many rows has that many copies, so those few are sent to all tasks.
    many = placed.where(F.col("_copies") >= MANY_COPIES).select("_text", F.col("shard").alias("_shard"))
    marked = own.join(F.broadcast(many), "_text", "left")
    columns = ["doc_id", "size", "text_crc32", "shard"]
    crowd = marked.where("_shard is not null").withColumnRenamed("_shard", "shard").select(*columns)
    others = marked.where("_shard is null").drop("_shard").join(placed, "_text").select(*columns)
    return numbered(land(crowd.unionByName(others), "document_shards"), "shard", ["doc_id", "text_crc32"], "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
