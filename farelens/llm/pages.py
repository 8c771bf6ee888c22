"""Main text of web pages, by the container that the pages of a host agree on.

Each page names the container that holds its text: the innermost element with
most of the text outside menus, notices and the like, as a path of tags and
classes with numbers generalised, or the element around it that also holds
the title and paragraphs beside it.  Spark counts these votes by host.  Every
page is then read again, and the text inside the host's winning path is taken.
"""

from __future__ import annotations

import functools
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.arrays import spare_names
from farelens.runtime import land

# Share of a page's text that a container must hold.
MOST = 0.8

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold no article text, by tag, by role, and by a word of their class or id.
LEFT_OUT = set("head script style noscript template nav header footer aside button select textarea iframe svg object menu dialog".split())
LEFT_OUT_ROLES = set("navigation banner contentinfo complementary search dialog alert menu".split())
LEFT_OUT_WORDS = set(
    "ad ads advert advertisement adverts sponsor sponsored promo promotion banner sidebar aside menu nav navbar navigation breadcrumb "
    "breadcrumbs cookie cookies consent gdpr notice popup modal overlay comment comments disqus respond share sharing social related "
    "recommended newsletter subscribe signup login footer header masthead widget toolbar pagination pager".split()
)
# Names that hold such a word but stand for parts of an article.
PARTS_OF_ARTICLES = set("article-header entry-header post-header related-work".split())
# Of these, words for what readers write, which can be longer than the article.
TALK_WORDS = set("comment comments disqus respond".split())
# Elements that hold text themselves, so that the container is the one around them; and those that show that text stands beside it.
TEXT_ITSELF = re.compile(r"(p|h\d|li|ul|ol|blockquote|pre)\b")
TEXT_BESIDE = re.compile(r"(p|h\d|ul|ol|blockquote|pre|figure)\b")
# Open elements that an end tag is looked for among; more are only open on broken pages, and looking at all takes too long.
FARTHEST_OPEN = 500
# A paragraph ends where one of these begins.
ENDS_PARAGRAPH = set("p div ul ol dl table h1 h2 h3 h4 h5 h6 blockquote pre section article hr figure address main form nav header footer aside".split())


@functools.lru_cache(maxsize=10_000)
def element(tag: str, kinds: str, own_id: str, role: str | None, hidden: bool) -> tuple[str, bool, frozenset[str]]:
    """An element's step in a path, whether it holds no article text, and the words that speak against it."""
    name = ".".join([tag, *sorted(re.sub(r"\d+", "#", kinds).replace("/", "|").split())])
    if tag in LEFT_OUT or role in LEFT_OUT_ROLES or hidden:
        return name, True, frozenset()
    if tag in ("html", "body", "main"):
        return name, False, frozenset()
    names = " ".join(n for n in f"{kinds} {own_id}".lower().split() if n not in PARTS_OF_ARTICLES)
    if tag == "form":
        return name, False, frozenset(["form"])  # some wrap the whole page
    words = frozenset(re.split(r"[^a-z]+", names)) & ({"comment", "comments"} if tag == "article" else LEFT_OUT_WORDS)
    return name, bool(words) and tag in INLINE, words


class Page(HTMLParser):
    """The text blocks of one page, and how much text each container path holds.

    Paths are numbered, each with the number of the path around it, which is
    lower.  Sums over what lies inside are made in one pass from the last path
    to the first, so a page takes memory and time in proportion to its length,
    however deeply it is nested.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.around, self.steps = [0], [""]  # of every path; number 0 is the page
        self.numbers: dict[tuple[int, str], int] = {}
        self.whole = [-1]  # outermost article or main element on every path
        self.doubtful: list[tuple[int, bool]] = [(0, False)]  # elements with a word against them: the one around it, and if it is for comments
        self.open: list[tuple[str, int, bool, int]] = []  # tag, path, left out, innermost doubtful element
        self.found: list[tuple[int, str, int]] = []  # path, text, innermost doubtful element
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        self.blocks = self.kept_blocks()  # path, text

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers, which the base class counts here, are not needed

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # the base class raises an error for unknown sections

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.found.append((self.path, text, self.doubt))
            self.parts = []

    def kept_blocks(self) -> list[tuple[int, str]]:
        """The blocks outside doubtful elements, but inside those that turn out to wrap the article.

        As long as no article or main element is left, the outermost doubtful
        element with over half of the text, comments aside, is such a wrapper.
        One named after comments must hold the page's title too.
        """
        n = len(self.doubtful)
        chars, titled, has_whole = [0] * n, [False] * n, [False] * n
        for path, text, doubt in self.found:
            chars[doubt] += len(text)
            has_whole[doubt] |= self.whole[path] >= 0
            titled[doubt] |= n > 1 and self.is_title(path)
        for i in range(n - 1, 0, -1):  # what lies inside an element, comments further in aside
            outer, talk = self.doubtful[i]
            if not talk:
                chars[outer] += chars[i]
                titled[outer] |= titled[i]
        kept, heard = [True] + [False] * (n - 1), [True] * n  # heard: in no comments, or only in such as wrap the article
        said, settled = chars[0], has_whole[0]
        for i in range(1, n):
            outer, talk = self.doubtful[i]
            heard[i] = heard[outer] and (kept[outer] or not self.doubtful[outer][1])
            if settled or not heard[i] or 2 * chars[i] <= said + talk * chars[i] or talk and not titled[i]:
                continue
            said += talk * chars[i]
            kept[i] = kept[outer]
            settled = kept[i] and has_whole[i]
        return [(path, text) for path, text, doubt in self.found if kept[doubt]]

    def is_title(self, path: int) -> bool:
        while path and not re.match(r"h1\b", self.steps[path]):
            path = self.around[path] if TEXT_ITSELF.match(self.steps[path]) else 0
        return path > 0

    @property
    def path(self) -> int:
        return self.open[-1][1] if self.open else 0

    @property
    def doubt(self) -> int:
        return self.open[-1][3] if self.open else 0

    def step(self, name: str) -> int:
        """Number of the path one step further in."""
        here = self.path
        number = self.numbers.setdefault((here, name), len(self.steps))
        if number == len(self.steps):
            self.around.append(here)
            self.steps.append(name)
            is_whole = re.match(r"(article|main)\b", name)
            self.whole.append(self.whole[here] if self.whole[here] >= 0 else number if is_whole else -1)
        return number

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE and not attrs:
            if tag == "br":
                self.parts.append(" ")
            elif tag not in VOID:
                self.open.append((tag, self.path, bool(self.open) and self.open[-1][2], self.doubt))
            return
        if tag not in INLINE:
            self.end_block()
        if tag in ENDS_PARAGRAPH:
            self.pop("p")
        elif tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
            self.pop(tag)
        if tag in VOID:
            return
        named = dict(attrs)
        name, out, words = element(tag, named.get("class") or "", named.get("id") or "", named.get("role"), "hidden" in named)
        if tag == "header" and self.whole[self.path] >= 0:
            out, words = False, frozenset()  # it holds the article's title
        out, doubt = out or bool(self.open) and self.open[-1][2], self.doubt
        if words and not out:
            self.doubtful.append((doubt, bool(words & TALK_WORDS)))
            doubt = len(self.doubtful) - 1
        self.open.append((tag, self.path if tag in INLINE else self.step(name), out, doubt))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.pop(tag)

    def pop(self, tag: str) -> None:
        """Close the innermost ``tag``, with all that was left open inside; a list, table or section is not left."""
        for i in range(len(self.open) - 1, max(-1, len(self.open) - 1 - FARTHEST_OPEN), -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and self.open[i][0] in ("ul", "ol", "dl", "table", "div", "section", "article"):
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)

    def inside(self, own: list[int]) -> list[int]:
        """``own``, a number for every path, summed over all paths inside each."""
        total = own.copy()
        for path in range(len(total) - 1, 0, -1):
            total[self.around[path]] += total[path]
        return total

    def container(self) -> str:
        """Path of the innermost element with most of the text and what belongs to it, or of the article or main element around it."""
        chars = [0] * len(self.steps)
        for path, text in self.blocks:
            chars[path] += len(text)
        held, best = self.inside(chars), 0
        enough = MOST * held[0]
        while deeper := next((p for p in self.children(best) if held[p] and held[p] >= enough), 0):
            best = deeper
        if self.whole[best] >= 0:
            return self.name(self.whole[best])
        while TEXT_ITSELF.match(self.steps[best]):
            best = self.around[best]
        return self.name(self.with_neighbours(best, held))

    def children(self, path: int) -> list[int]:
        """The paths one step further in."""
        if not hasattr(self, "_children"):
            self._children: list[list[int]] = [[] for _ in self.steps]
            for p in range(1, len(self.steps)):
                self._children[self.around[p]].append(p)
        return self._children[path]

    def with_neighbours(self, best: int, held: list[int]) -> int:
        """The outermost element around ``best`` that holds a title, or headings and paragraphs of its own, beside it."""
        titles = self.inside([held[p] if re.match(r"h1\b", step) else 0 for p, step in enumerate(self.steps)])
        up, way = self.around[best], best
        while up:
            beside = [(p, held[p] - (held[best] if p == way else 0), titles[p] - (titles[best] if p == way else 0)) for p in self.children(up)]
            if any(title > 0 or text > 0 and TEXT_BESIDE.match(self.steps[p]) for p, text, title in beside):
                best = up
            up, way = self.around[up], up
        return best

    def name(self, path: int) -> str:
        """The steps of a path as text."""
        steps = []
        while path:
            steps.append(self.steps[path])
            path = self.around[path]
        return "".join(f"/{s}" for s in reversed(steps))

    def within(self, path: str) -> list[str]:
        """The text of the blocks inside the path of that name."""
        top = 0
        for step in path.split("/")[1:]:
            top = self.numbers.get((top, step), -1)
        if top < 0:
            return []
        own = [p == top for p in range(len(self.steps))]
        for p in range(top + 1, len(own)):
            own[p] |= own[self.around[p]]
        return [text for p, text in self.blocks if own[p]]

    def text(self, path: str | None) -> str:
        """Blocks inside ``path``, one a line; inside the page's own container if ``path`` has none."""
        return "\n".join((self.within(path) if path else []) or self.within(self.container()))


def containers(html: Column) -> Column:
    """Container path that each page votes for; null for pages without text."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([Page(p.as_py() or "").container() or None for p in pages], pa.string())

    return of(html)


def main_texts(html: Column, path: Column) -> Column:
    """Text of each page inside ``path``."""

    @F.arrow_udf("string")
    def of(pages: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([Page(p.as_py() or "").text(w.as_py()) for p, w in zip(pages, paths)], pa.string())

    return of(html, path)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any others but html) with ``text``, the main text of each page.

    White space inside a block becomes one space and blocks are joined by
    newlines.  A page without the host's winning path gives the text of its own
    container; a null, empty or textless page gives an empty string.  Pages
    without a host vote together.  Of equally common paths the first by name
    wins.  Repeated rows stay, an empty table stays empty, malformed markup is
    read as browsers do where possible, and very long or deeply nested pages
    take time and memory in proportion to their length.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    own_host, winner = spare_names(pages, "host", "path")
    hosted = pages.withColumn(own_host, host)
    votes = hosted.select(own_host, containers(F.col("html")).alias("path")).where("path is not null").groupBy(own_host, "path").count()
    # Written first, so that Spark knows its size and joins a small table without moving the pages.
    winners = land(votes.groupBy(own_host).agg(F.min_by("path", F.struct(-F.col("count"), F.col("path"))).alias(winner)), "host_paths")
    others = [c for c in pages.columns if c not in ("html", "text")]
    return hosted.join(winners, own_host, "left").select(*others, main_texts(F.col("html"), F.col(winner)).alias("text"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every landed page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
