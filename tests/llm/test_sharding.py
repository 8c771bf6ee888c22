"""Shards against a plain best fit in decreasing order, and the rules every dealing keeps."""

from __future__ import annotations

import random
import zlib
from collections import Counter

from farelens.llm import sharding

KIND = "doc_id long, text string, shard string, _text string, _bytes string"


def test_plan_is_best_fit_decreasing():
    pick = random.Random(5)
    for _ in range(200):
        counts = {pick.randrange(1, 60): pick.randrange(1, 9) for _ in range(pick.randrange(9))}
        capacity = pick.randrange(20, 90)
        rooms: list[int] = []
        for size in sorted(counts, reverse=True):
            for _ in range(counts[size]):
                fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
                if fits:
                    rooms[min(fits)[1]] -= size
                else:
                    rooms.append(max(capacity, size) - size)
        plan, used = sharding.plan_shards(counts, capacity), Counter()
        for size, dealt in plan.items():
            assert sum(n for _, n in dealt) == counts[size]
            for shard, n in dealt:
                used[shard] += size * n
        filled = sorted(max(capacity, max(counts)) - u for u in used.values())
        assert len(used) == len(rooms)
        if max(counts, default=0) <= capacity:
            assert filled == sorted(rooms)


def test_documents_in_even_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED_TOGETHER", 50)  # so that shards are numbered by several tasks
    monkeypatch.setattr(sharding, "MANY_COPIES", 100)  # and the copies take the way of a crowd
    pick = random.Random(7)
    texts = ["é" * pick.randrange(400) + str(i % 290) for i in range(300)] + ["copy of one text"] * 150 + [None, "", None, "x" * 40_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "no id")]
    spark.createDataFrame([(*r, "a", "b", "c") for r in rows], KIND).write.parquet(f"{tmp_path}/documents.parquet")
    got = sharding.shard_documents(spark, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    slots, size, shard_of = {}, Counter(), {}
    text_of = dict(rows)
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
        size[r["shard"]] += r["size"]
        assert shard_of.setdefault(text_of[r["doc_id"]] or "", r["shard"]) == r["shard"]
        assert (r["law"], r["grown_shard"]) == ("bytes", None)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest, *others = sorted(size.values(), reverse=True)
    assert largest == 40_001 and max(others) - min(others) < 0.01 * max(others)


def test_fixed_capacity_and_no_documents(spark):
    docs = spark.createDataFrame([(i, "a" * n, "", "", "") for i, n in enumerate([59, 39, 29, 29, 19, 19, 150])], KIND)
    filled = Counter()
    for r in sharding.assign_shards(docs, capacity=100).collect():
        filled[r["shard"]] += r["size"]
    assert sorted(filled.values()) == [100, 100, 151]
    assert sharding.assign_shards(docs.limit(0)).collect() == []
