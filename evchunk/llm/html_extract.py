"""Main text of web pages by consensus of each host's pages.

Pages of one host share a layout.  Each page is parsed and its containers are scored
by the running text they hold; the page then votes for the path of its best container,
where a path is the chain of tags and classes with numbers left out.  Spark counts the
votes per host, and every page is extracted again with its host's winning path.  A page
without that path uses its own best container.

An article element is taken as it is.  On pages without one, the text may stand in several
parts, so the container is the smallest that holds nearly all running text and the title.

Inside the container, elements that are never article text are left out by tag, role or
class name: menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
styles and reader comments.

Class names also tell how a page is laid out (``content-sidebar-wrap``) or what an article is
about (``category-social``).  A name therefore never drops an article, nor an element that holds
most of the running text or an article of some length; teasers beside a longer article do not save
their box.  Reader comments can outweigh the article; they are known by following it.

Defined results for odd input: null or empty html, and pages without running text, give
an empty text; a null url belongs to the nameless host; unclosed and stray tags are
read as browsers read them; repeated rows are extracted alike; an empty table gives an
empty result; other columns are kept unless they are named like an output.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evchunk.context import ship_package
from evchunk.llm.storage import stored
from evchunk.sources.tables import read_table

#: Elements without content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
#: Elements that an opening tag of the same group ends, when their own end tag was left out.
SELF_ENDING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that hold text blocks and may be the article.
CONTAINER_TAGS = frozenset("article main section div td body".split())
ARTICLE_TAGS = frozenset(["article", "main"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Share of a page's running text that its container holds at least, if no element is marked as the article.
NEARLY_ALL = 0.95

#: Elements that are never article text.
DROPPED_TAGS = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in a class name or id that mark an element as no article text.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer discussion "
    "disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices notification outbrain pager pagination "
    "popup privacy promo promoted promotion related replies respond share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription taboola toolbar widget".split()
)
#: The same, for headers, which are part of the text inside an article.
HEADER_WORDS = frozenset(["header", "masthead", "topbar"])
#: Those of them that name what readers wrote.
COMMENT_WORDS = frozenset("comment comments discussion disqus replies respond".split())
#: A class name starting like this tells what surrounds an element or what it has, not what it is.
NOT_ITSELF = frozenset(["has", "no", "with", "without"])

NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    #: Number of the innermost container around the block.
    container: int
    is_prose: bool
    is_heading: bool


@dataclass(eq=False, slots=True)
class _Part:
    """An article, or an element whose name has one of the words for no article text."""

    tag: str
    #: The article it lies in.
    article: _Part | None = None
    #: Whether it is named for reader comments, and running text or an article stands before it.
    follows_text: bool = False
    follows_article: bool = False
    has_title: bool = False
    has_main: bool = False
    has_article: bool = False
    #: Characters of running text inside, and in the longest article inside.
    length: int = 0
    longest_article: int = 0

    def is_comments(self) -> bool:
        return self.follows_text and not self.has_title and (self.follows_article or not self.has_article)


class Paths:
    """The paths of a page's elements, numbered from the page itself (0) inwards, each with a link to the one around it."""

    def __init__(self) -> None:
        self.labels = [""]
        self.outer = [0]
        #: The innermost container at or around each path.
        self.container = [0]
        self._numbers: dict[tuple[int, str], int] = {}

    def inside(self, around: int, label: str) -> int:
        number = self._numbers.setdefault((around, label), len(self.labels))
        if number == len(self.labels):
            self.labels.append(label)
            self.outer.append(around)
            self.container.append(number if label.partition(".")[0] in CONTAINER_TAGS else self.container[around])
        return number

    def tag(self, number: int) -> str:
        return self.labels[number].partition(".")[0]

    def containers(self, number: int) -> Iterator[int]:
        """Containers from a path outwards, the page itself last."""
        number = self.container[number]
        while number:
            yield number
            number = self.container[self.outer[number]]
        yield 0

    def written(self, number: int) -> str:
        labels = []
        while number:
            labels.append(self.labels[number])
            number = self.outer[number]
        return " ".join(reversed(labels))

    def find(self, written: str) -> int | None:
        number: int | None = 0
        for label in written.split():
            number = self._numbers.get((number, label))
            if number is None:
                return None
        return number


class _Element(NamedTuple):
    tag: str
    path: int
    dropped: bool
    #: The parts it lies in, outermost first.
    parts: tuple[_Part, ...]
    in_article: bool
    in_link: bool


class PageBlocks(HTMLParser):
    """Splits a page into its blocks of text, without the elements that are never article text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self._found: list[tuple[Block, tuple[_Part, ...]]] = []
        self._articles: list[tuple[_Part, ...]] = []
        self._has_text = False
        self.paths = Paths()
        self._open = [_Element("", 0, False, (), False, False)]
        self._text: list[str] = []
        self._linked = 0
        self.feed(html)
        self.close()
        self._end_block()
        self.blocks = self._without_named_parts()

    def _without_named_parts(self) -> list[Block]:
        """The blocks outside the elements that are no article text by their name."""
        found = [(block, parts) for block, parts in self._found if not any(p.is_comments() for p in parts)]
        total = 0
        for block, parts in found:
            if block.is_prose:
                total += len(block.text)
                for part in parts:
                    part.length += len(block.text)
        for *around, article in self._articles:
            for part in around:
                part.longest_article = max(part.longest_article, article.length)
        longest = max((around[-1].length for around in self._articles), default=0)

        def is_kept(part: _Part) -> bool:
            if part.tag == "article" or part.has_main or (part.has_article and 2 * part.longest_article >= longest):
                return True
            if part.article:
                return 2 * part.length > part.article.length
            # Beside an article, however short, a longer notice is still a notice.
            return 2 * part.length > total and 10 * longest < total

        left = [block for block, parts in found if all(is_kept(p) for p in parts)]
        # Names that leave hardly any running text belong to the layout.
        if 10 * sum(len(b.text) for b in left if b.is_prose) < total:
            return [block for block, parts in found if not self._articles or any(p.tag == "article" for p in parts)]
        return left

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            around = self._open[-1]
            block = Block(text, self.paths.container[around.path], 2 * self._linked < len(text), around.tag in HEADING_TAGS)
            self._found.append((block, self._open[-1].parts))
            self._has_text |= block.is_prose
        self._text, self._linked = [], 0

    def _close_down_to(self, depth: int) -> None:
        if any(e.tag in BLOCK_TAGS for e in self._open[depth:]):
            self._end_block()
        del self._open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append("\n")
        if tag in BLOCK_TAGS:
            self._end_block()
            self._end_unclosed(tag)
        if tag in VOID_TAGS:
            return
        around = self._open[-1]
        given = dict(attrs)
        names = (given.get("class") or "").split()
        label = ".".join([tag, *sorted({re.sub(r"\d+", "", n) for n in names} - {""})])
        path = self.paths.inside(around.path, label)
        dropped = around.dropped or _is_dropped(tag, given, around.in_article)
        parts = around.parts if dropped else self._parts(tag, given, names, around)
        self._open.append(
            _Element(tag, path, dropped, parts, around.in_article or tag in ARTICLE_TAGS, around.in_link or tag == "a")
        )

    def _parts(self, tag: str, given: dict[str, str | None], names: list[str], around: _Element) -> tuple[_Part, ...]:
        """The parts that a new element lies in, itself included."""
        for part in around.parts:
            part.has_title |= tag == "h1"
            part.has_main |= tag == "main"
            part.has_article |= tag == "article"
        article = next((p for p in reversed(around.parts) if p.tag == "article"), None)
        if tag == "article":
            parts = (*around.parts, _Part(tag, article))
            self._articles.append(parts)
            return parts
        words = _dropped_words(tag, given, names, around.in_article)
        if not words:
            return around.parts
        follows_text = self._has_text and not COMMENT_WORDS.isdisjoint(words)
        return (*around.parts, _Part(tag, article, follows_text, bool(self._articles)))

    def _end_unclosed(self, tag: str) -> None:
        """End an open paragraph, list item or table cell that ``tag`` cannot stand in."""
        ended = SELF_ENDING.get(tag, set()) | {"p"}
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self._open[depth].tag
            if open_tag in ended:
                self._close_down_to(depth)
                return
            if open_tag in BLOCK_TAGS:
                return

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                self._close_down_to(depth)
                return
            # The end of such an element ends all inside it, paragraphs whose own end was left out too.
            if tag not in BLOCK_TAGS and tag not in DROPPED_TAGS and self._open[depth].tag in BLOCK_TAGS:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.dropped:
            self._text.append(data)
            if element.in_link:
                self._linked += len(data)


def _is_dropped(tag: str, given: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element is no article text by its tag, role or state."""
    if tag in DROPPED_TAGS or (tag == "header" and not in_article):
        return True
    return given.get("role") in DROPPED_ROLES or "hidden" in given or given.get("aria-hidden") == "true"


def _dropped_words(tag: str, given: dict[str, str | None], names: list[str], in_article: bool) -> set[str]:
    """The words in an element's class names and id that speak against article text."""
    if tag in ("html", "body", "main"):
        return set()
    marks = DROPPED_WORDS if in_article else DROPPED_WORDS | HEADER_WORDS
    found: set[str] = set()
    for name in [*names, given.get("id") or ""]:
        words = [w.lower() for w in NAME_WORDS.findall(name)]
        if words and words[0] not in NOT_ITSELF:
            found |= marks.intersection(words)
    return found


def best_container(page: PageBlocks) -> str | None:
    """Path of the container that holds the article.

    Text counts in full for the container right around it and half as much with each
    step outwards; an article element counts all its text, and more.  If the best one is in no
    article element, the way leads outwards from it until nearly all text is inside.
    """
    paths = page.paths
    held = [0] * len(paths.labels)
    for block in page.blocks:
        held[block.container] += len(block.text) if block.is_prose else 0
    total = sum(held)
    if not total:
        return None
    near: list[float] = list(held)
    # What lies inside has the higher numbers.
    for number in range(len(held) - 1, 0, -1):
        around = paths.container[paths.outer[number]]
        if paths.container[number] == number:
            held[around] += held[number]
            near[around] += 0.5 * near[number]

    def score(number: int) -> float:
        tag = paths.tag(number)
        return 1.5 * held[number] if tag in ARTICLE_TAGS else near[number] * (0.2 if tag in ("body", "") else 1)

    best = max(range(len(held)), key=lambda number: (score(number), number))
    outwards = list(paths.containers(best))
    if ARTICLE_TAGS.isdisjoint(map(paths.tag, outwards)):
        title = next((set(paths.containers(b.container)) for b in page.blocks if b.is_heading), outwards)
        best = next(number for number in outwards if held[number] >= NEARLY_ALL * total and number in title)
    return paths.written(best)


def _text_inside(page: PageBlocks, path: str | None) -> str:
    number = None if path is None else page.paths.find(path)
    if number is None:
        return ""
    inside = [False] * len(page.paths.labels)
    inside[number] = True
    for i in range(number + 1, len(inside)):
        inside[i] = inside[page.paths.outer[i]]
    return "\n".join(b.text for b in page.blocks if inside[b.container])


def main_text(page: PageBlocks, path: str | None) -> str:
    """The blocks inside the container at ``path``, or else inside the page's own best one."""
    return _text_inside(page, path) or _text_inside(page, best_container(page))


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.lower(host)


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: the container path that most pages of the host vote for; ``pages`` has ``host, html``."""
    ship_package(pages.sparkSession)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_container(PageBlocks(h.as_py() or "")) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], names=["host", "path"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").where("path is not null")
    counted = votes.groupBy("host", "path").count()
    return counted.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text``, the main text of each page."""
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html, "text")]
    winners = stored(host_paths(pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html"))), "host-paths")
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(html).alias("html"), host_of(F.col(url)).alias("host")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(PageBlocks(h.as_py() or ""), p.as_py())
                for h, p in zip(batch.column("html"), batch.column("path"))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    schema = rows.select("row", F.lit("").alias("text")).schema
    return rows.join(winners, "host", "left").select("row", "html", "path").mapInArrow(extract, schema).select("row.*", "text")


def page_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
