"""Each operator against a brute-force version, an exact round trip or known answers, on small odd tables."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash

from farelens.llm import bpe, chat, lines, packing, pages, passages, simhash, toxicity, vectors

DOCUMENTS = "doc_id long, text string, n_words string, hash string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(n: int, seed: int) -> str:
    """Text of ``n`` words made up for the test."""
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefgh") + str(pick.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Copies, shared passages, repeated and blank lines, null and empty texts, a repeated row and clashing columns."""
    shared, long = made_up_words(70, 1), made_up_words(3000, 2)
    block = "first line here\n\nsecond line here\nthird line here"
    texts = [
        long, long, f"{made_up_words(30, 3)} {shared} {made_up_words(30, 4)}", f"{shared}\n{made_up_words(9, 5)}", shared,
        f"{block}\nown end", f"own start\n{block}\n{block}", "", " \n\t ", None, "one", "the same " * 80, long.replace("a1 ", "a2 ", 1),
        " ".join(shared.split()[:49]), "é" * 40 + " %%% && ##",
    ]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], DOCUMENTS).cache()


def test_chat_round_trip(spark):
    # Made-up turns: control strings, backslashes, nulls, equal turn numbers and a repeated row.
    turns = [
        (1, 0, "system", "be \\ brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "a<|im_end|>\\<|im_end|>"),
        (1, 3, "assistant", "second"), (1, 4, "user", None), (2, 0, "user", "no reply"), (3, None, None, "x"), (3, 5, "assistant", ""),
        (3, 5, "assistant", ""), (4, 1, "assistant", "later"), (4, 1, "assis<|im_sep|>tant", "earlier"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.prefix_examples(table)
    got = {r["conv_id"]: r for r in chat.read_back(chat.full_examples(table)).collect()}
    told = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        told[conv].append((role or "", text or ""))
    for conv, said in told.items():
        loss = "".join(text for role, text in said if role == "assistant")
        assert got[conv]["n_turns"] == len(said)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    full = {(r["conv_id"], r["example"]): r for r in chat.with_context(examples).collect()}
    assert full[1, 1]["context"] == full[1, 0]["context"] + full[1, 0]["reply"] + "<|im_end|><|im_start|>assistant<|im_sep|>"
    assert all(len(r["context"]) == r["context_chars"] for r in full.values())
    assert (full[1, 1]["context_turns"], full[1, 1]["reply"]) == (3, "second")
    for conv in told:
        lengths = [len(r["context"]) + (0 if r["reply"] is None else len(r["reply"] + "<|im_end|>")) for (c, _), r in full.items() if c == conv]
        assert got[conv]["formatted_chars"] == sum(lengths)


def test_bpe_agrees_with_tiktoken_and_decodes():
    path = bpe.tokenizer_file("byte_bpe_50k.tiktoken")
    codec = bpe.Codec(bpe.spec_from_ranks(path))
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    exact = tiktoken.Encoding("exact", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(0)
    parts = ["a", " ", "  ", "\n", "\0", "-", "é", "日本", "🙂", "\x1c", "\x85", "'s", "the", "<|endoftext|>", "00", "\xa0"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) * pick.choice([1, 1, 2, 3, 16]) for _ in range(pick.randrange(7)))
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == exact.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    text = "a 🙂 b"
    starts, ends = codec.offsets(text, codec.encode(text))
    assert starts[0] == 0 and ends[-1] == len(text) and {"🙂"} <= {text[a:b].strip() for a, b in zip(starts, ends)}
    assert codec.encode(None) == b"" and codec.decode(None) == b""


def test_packing_places_every_piece_once(spark, odd_documents):
    spec = bpe.spec_from_json(bpe.tokenizer_file("byte_bpe_50k.json"))
    placed = packing.pack(packing.document_pieces(odd_documents, spec)).collect()
    by_doc, by_sequence = defaultdict(set), defaultdict(list)
    for r in placed:
        by_doc[r["doc_id"]].add((r["piece"], r["start"], r["length"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert by_doc[7] == by_doc[9] == {(0, 0, 1)}
    for pieces in by_doc.values():
        assert [p[1] for p in sorted(pieces)] == [0, *np.cumsum([p[2] for p in sorted(pieces)])[:-1]]
    for places in by_sequence.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    assert packing.pack(spark.createDataFrame([], "doc_id long, piece int, length long")).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_uses_few_sequences(seed):
    pick = random.Random(seed)
    counts = {pick.randint(1, 100): pick.randint(1, 50) for _ in range(pick.randint(1, 60))}
    fill, placed = Counter(), Counter()
    for p in packing.plan_places(counts, 100):
        placed[p.length] += p.n
        for i in range(p.n):
            fill[p.sequence + i // p.times] += p.length
    assert placed == counts and max(fill.values()) <= 100
    # Piece by piece, from long to short, each into the fullest sequence that can hold it.
    gaps: list[int] = []
    for length in sorted((a for a, n in counts.items() for _ in range(n)), reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 100) - length)
    assert len(fill) <= len(gaps)


def test_line_dedup_against_brute_force(odd_documents):
    got = {r["doc_id"]: r for r in lines.dedup_lines(odd_documents).collect()}
    seen: set = set()
    for r in sorted(set(odd_documents.select("doc_id", "text").collect())):
        own = (r["text"] or "").split("\n")
        filled, gone = [i for i, line in enumerate(own) if WORD.search(line)], set()
        for a in range(len(filled) - 2):
            window = tuple(own[i] for i in filled[a : a + 3])
            gone |= set(range(filled[a], filled[a + 2] + 1)) if window in seen else set()
            seen.add(window)
        assert (got[r["doc_id"]]["text"] or "") == "\n".join(x for i, x in enumerate(own) if i not in gone)
        assert got[r["doc_id"]]["n_removed"] == len(gone)
    assert got[9]["text"] is None and got[5]["hash"] == "y"
    assert lines.dedup_lines(odd_documents.limit(0)).count() == 0


def test_simhash_groups_against_all_pairs(odd_documents):
    got = simhash.near_groups(odd_documents).collect()
    assert len(got) == odd_documents.count()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in got}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {r["doc_id"]: r["component_id"] for r in got} == root
    assert prints[7] == prints[8] == prints[9] == 0
    assert prints[10] == xxhash.xxh64_intdigest(b"one", 42)
    assert simhash.near_groups(odd_documents.limit(0)).count() == 0


def test_anchors_meet_for_all_near_fingerprints():
    pick = random.Random(3)
    for _ in range(500):
        one = pick.getrandbits(64)
        other = one
        for bit in pick.sample(range(64), pick.randint(0, 3)):
            other ^= 1 << bit
        every, used = simhash.anchors_of(np.array([one, other], dtype=np.uint64))
        assert set(every[0][used[0]]) & set(every[1][used[1]])


def test_crowded_anchors_keep_all_links(spark):
    pick = random.Random(5)
    # Neighbours of one fingerprint, so that some anchors see most of them, and a few far ones.
    near = {sum(1 << bit for bit in pick.sample(range(0, 62, 3), pick.randint(0, 6))) for _ in range(400)}
    prints = sorted(near | {pick.getrandbits(62) for _ in range(20)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")

    def groups(pairs):
        root = {p: p for p in prints}

        def top(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in pairs:
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
        return {p: top(p) for p in prints}

    exact = groups((a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3)
    for together in (20, 1_000):
        links = [tuple(r) for r in simhash.near_links(table, together=together, looked_at=1).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        assert groups(links) == exact


def test_repeated_passages_against_brute_force(odd_documents):
    got = {r["doc_id"]: r for r in passages.remove_repeats(odd_documents).collect()}
    first: dict = {}
    for r in sorted(set(odd_documents.select("doc_id", "text").collect())):
        words, gone = WORD.findall(r["text"] or ""), set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), r["doc_id"]) < r["doc_id"]:
                gone |= set(range(i, i + 50))
        assert (got[r["doc_id"]]["n_words"], got[r["doc_id"]]["n_removed"]) == (len(words), len(gone))
        assert WORD.findall(got[r["doc_id"]]["text"] or "") == [w for i, w in enumerate(words) if i not in gone]
    assert got[9]["text"] is None and got[1]["n_removed"] == 3000 and got[13]["n_removed"] == 0
    assert passages.remove_repeats(odd_documents.limit(0)).count() == 0


def test_toxicity_finds_disguised_words_and_spares_exceptions(spark, sf001):
    lexicon = toxicity.Lexicon({"idiot": 6.0}, ["idiot proof"])
    texts = ["you idiots", "you 1d10t", "уou іdіоt", "an idiot proof lock", "fine words", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    scores = {r["i"]: r["s"] for r in rows.select("i", toxicity.toxicity(rows["text"], lexicon).alias("s")).collect()}
    assert all(scores[i] >= toxicity.THRESHOLD for i in (0, 1, 2)) and not any(scores[i] for i in (3, 4, 5, 6))
    held = toxicity.score_documents(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    right = sum(r["predicted"] == r["toxic"] for r in held)
    assert right / len(held) > 0.9


def test_toxicity_scale_parts_the_kinds():
    weight, length = np.array([9.0, 30.0, 4.0, 6.0, 0.0]), np.array([500.0, 9_000.0, 400.0, 9_000.0, 10.0])
    toxic = np.array([1.0, 1.0, 0.0, 0.0, 0.0])
    typical, enough = toxicity.choose_scale(weight, length, toxic)
    assert ((weight / (1 + length / typical) >= enough) == (toxic == 1)).all()
    nothing = np.zeros(0)
    assert toxicity.choose_scale(nothing, nothing, nothing) == toxicity.choose_scale(np.zeros(2), np.ones(2), np.ones(2)) == (1_000.0, 1.0)
    assert toxicity.Lexicon({}, []).enough == 1.0


def test_toxicity_without_labels(spark):
    empty = spark.createDataFrame([], "text string, toxic int")
    assert toxicity.learn_lexicon(empty).weights == {}


def test_page_extraction(spark):
    body = "<p>Main text &amp; more<br>of it.</p><div class='comments'><p>reader</p></div><p>Second <b>bold</b>\n\tpart"
    html = f"<html><head><title>t</title><script>'</p>'</script></head><body><nav>menu</nav><div class='post-%d'><h1>Title</h1>{body}</div><footer>end</footer>"
    rows = [(i, "http://a.example/x", html % i, "kept") for i in range(3)] + [(3, None, None, "kept"), (4, "http://a.example/y", "", "kept"), (5, "u", "plain words", None)]
    got = {r["page_id"]: r for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert all(got[i]["text"] == "Title\nMain text & more of it.\nSecond bold part" for i in range(3))
    assert (got[3]["text"], got[4]["text"], got[5]["text"]) == ("", "", "plain words")


def test_page_text_keeps_title_and_lead_beside_the_body():
    body = "".join(f"<p>{made_up_words(40, i)}</p>" for i in range(5))
    for title in ("<h1>Title</h1>", "<div class='top'><h1>Title</h1></div>"):
        page = pages.Page(f"<body><div class='site-menu'>menu</div><div class='post'>{title}<p class='lead'>Lead</p><div class='body'>{body}</div></div><div class='links'>more</div></body>")
        assert page.text(page.container()).split("\n") == ["Title", "Lead", *(made_up_words(40, i) for i in range(5))]


@pytest.mark.parametrize("wrapper", ["class='layout has-sidebar'", "id='page-with-menu'", "class='comments-open'"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_page_text_inside_a_wrapper_named_after_its_menu(wrapper, tag):
    text = made_up_words(60, 1)
    aside = f"<div class='sidebar'><p>{made_up_words(20, 2)}</p></div><div class='comments'><p>{made_up_words(300, 3)}</p></div>"
    page = pages.Page(f"<body><div {wrapper}><{tag}><h1>Title</h1><p>{text}</p></{tag}>{aside}</div></body>")
    assert page.text(page.container()) == f"Title\n{text}"
    # Comments longer than the text stay out where they do not wrap it.
    page = pages.Page(f"<body><{tag}><h1>Title</h1><p>{text}</p></{tag}>{aside}</body>")
    assert page.text(page.container()) == f"Title\n{text}"


def test_vector_search_recall_and_odd_vectors(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    odd = [(-1, None), (-2, [0.0] * 64), (-3, [float("nan")] * 64), (-4, [None] * 64)]
    table = table.unionByName(spark.createDataFrame(odd, table.schema)).cache()
    clean = {r["vec_id"]: np.array(r["embedding"], dtype=float) for r in table.collect() if r["vec_id"] >= 0}
    asked = table.where("vec_id % 20 = 0")
    found, exact = defaultdict(set), {q: sorted((i for i in clean if i != q), key=lambda i: (-round(float(clean[q] @ clean[i]), 12), i))[:20] for q in clean if q % 20 == 0}
    for r in vectors.nearest(table, asked).collect():
        found[r["query_id"]].add(r["vec_id"])
        assert r["score"] == pytest.approx(float(clean[r["query_id"]] @ clean[r["vec_id"]]), abs=1e-12)
    assert sum(len(found[q] & set(exact[q])) for q in exact) >= 0.9 * 20 * len(exact)
    whole = {(r["query_id"], r["rank"]): r["vec_id"] for r in vectors.nearest(table, asked, factor=1.0).collect()}
    assert whole == {(q, k + 1): i for q in exact for k, i in enumerate(exact[q])}
    assert vectors.nearest(table.limit(0), asked).count() == 0
