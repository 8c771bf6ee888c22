"""Malformed and very long input, helper columns that could clash, and empty tables (all texts are made up for the test)."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import pytest

import corpus_pipeline
from farelens.llm import bpe, pages, toxicity

TITLE = "<h1>Title</h1><p>First words of the article.</p><p>More of it.</p>"
WHOLE = "Title\nFirst words of the article.\nMore of it."


@pytest.mark.parametrize(
    "html",
    [
        f"<form id=page><nav>Menu</nav><article>{TITLE}</article></form>",
        f"<form><div class=menu>Menu</div><div class=content>{TITLE}</div></form>",
        f"<![ ]><main>{TITLE}</main><form>Your mail <input></form>",
        f"<!DOCTYPE html><![unknown[ x ]]><article>{TITLE}</article>",
        "<article><div class='article-header'><h1>Title</h1></div><section class='related-work'><p>First words of the article.</p>"
        "<p>More of it.</p></section></article><div class=related-posts>Other posts</div>",
    ],
)
def test_articles_in_odd_markup(html):
    assert pages.Page(html).text(None) == WHOLE


@pytest.mark.parametrize("part", ["<div class='a'>", "<div class=ad>x", "<div class=advert><p>buy</p></div>", "<div class=comment><p>hi</p></div>", "<b>x<i>"])
def test_pages_take_time_by_length(part):
    started = time.process_time()
    pages.Page(f"<h1>Title</h1>{part * 20_000}").text(None)
    assert time.process_time() - started < 10


def test_memory_of_the_tokenizer(monkeypatch):
    codec = bpe.Codec(bpe.spec_from_ranks(bpe.tokenizer_file("byte_bpe_50k.tiktoken")))
    monkeypatch.setattr(bpe, "REMEMBERED", 300_000)
    pick = random.Random(1)
    tracemalloc.start()
    for _ in range(200):
        text = "".join(chr(pick.randrange(0x4E00, 0x9FFF)) for _ in range(3_000))
        words = " ".join(str(pick.randrange(10**9)) + "x" for _ in range(100))
        for t in (text, words):
            assert codec.decode(codec.encode(t)) == t.encode()
    assert tracemalloc.get_traced_memory()[0] < 2_000_000
    tracemalloc.stop()


def test_harmless_phrases_in_long_texts():
    automaton = toxicity._automaton((("bad", 1.0), ("awful", 2.0)), ("not bad", "bad weather", "not bad weather at aii"))
    pick = random.Random(2)
    for _ in range(300):
        words = pick.choices(["bad", "not", "weather", "at", "aii", "awfui", "badiy"], k=12)
        text = f" {' '.join(words)} "
        safe = [m.span(1) for p in ("not bad", "bad weather", "not bad weather at aii") for m in re.finditer(f"(?= ({p}) )", text)]
        starts = [(m.start() + 1, 1.0) for m in re.finditer(" bad", text)]
        assert toxicity.weigh(" ".join(words), automaton) == sum(w for at, w in starts if not any(a <= at < b for a, b in safe))
    started = time.process_time()
    assert toxicity.weigh("not bad " * 100_000 + "bad", automaton) == 1.0
    assert time.process_time() - started < 5
