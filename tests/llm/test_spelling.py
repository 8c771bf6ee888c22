"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from farelens.llm import spelling

KIND = "doc_id long, text string, word string, n string, key string"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def expected(rows) -> set[tuple]:
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{"" if doc_id is None else doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * n else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return out


def test_forms_of_all_words(spark, tmp_path):
    # Words made up for the test: few letters, so that many are near, and some far commoner than others.
    pick = random.Random(3)
    words = ["".join(pick.choice("abÉé÷") for _ in range(pick.randrange(6, 12))) for _ in range(150)]
    words += [w[:i] + "b" + w[i:] for w in words[:60] for i in (0, len(w) // 2, len(w))]
    texts = [" ".join(pick.choices(words, k=40)) for _ in range(60)]
    chain = [("aaaaaaaa", 2), ("aaaaaaab", 20), ("aaaaaacb", 200), ("aaaaaccb", 2000)]
    texts += ["-".join([w] * n) for w, n in chain]
    rows = [*enumerate(texts), (900, None), (901, ""), (None, "no doc id, no doc id"), (3, texts[3])]
    spark.createDataFrame([(*r, "x", "y", "z") for r in rows], KIND).write.parquet(f"{tmp_path}/documents.parquet")
    got = spelling.group_spellings(spark, str(tmp_path)).collect()
    want = expected(rows)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert sum(r["root"] not in (r["word"], r["form"]) for r in got) >= 2


def test_no_words(spark):
    none = spark.createDataFrame([(1, None, "x", "y", "z"), (2, "short", "x", "y", "z")], KIND)
    assert spelling.spelling_forms(spelling.word_counts(none)).collect() == []
