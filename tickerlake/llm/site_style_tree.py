"""Main text of web pages by site style trees.

The pages of a host are merged into one tree: a node for each way down through
tags and classes. A node matters if what it shows and how it is laid out differ
from page to page; both are measured by entropy. Nodes that show the same thing
everywhere, such as notices and templates, are cut from every page of the host,
with all that is below them. So are nodes that say by their tag or class that
they aren't part of an article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.host_reputation import url_host

#: Nodes below this importance are cut, if at least so many pages of the host have them.
LEAST_IMPORTANCE, LEAST_PAGES = 0.2, 5
#: Tasks among which the pages of one host are dealt; each gets the host's cut nodes.
HOST_TASKS = 32

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
#: What a tag that needs no end tag closes when it begins, and where the search for it stops.
_CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "option": ({"option"}, {"select"})}
_NO_TEXT = frozenset("script style template noscript head title svg math iframe object canvas audio video map".split())
_NO_ARTICLE = frozenset("nav footer aside form button select textarea input menu dialog".split())
_ARTICLE = frozenset(("article", "main"))
#: Words in classes, ids and roles of what surrounds an article.
_SURROUNDINGS = frozenset("""ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice notices pagination
popup promo promoted promotion related reply replies share sharing sidebar signup social sponsor sponsored subscribe
subscription toolbar widget widgets""".split())


@dataclass
class Page:
    """Text blocks with the node each is in, and the children of every node."""

    blocks: list[tuple[str, str]] = field(default_factory=list)
    children: dict[str, list[str]] = field(default_factory=dict)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page, self.stack, self.text = Page(), [], []

    @property
    def path(self) -> str:
        return self.stack[-1][1] if self.stack else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            self.text.append(" ") if tag == "br" else tag == "hr" and self._end_block()
            return
        if tag in _BLOCKS:
            self._end_block()
            self._close({"p"}, {"td", "th", "button"})
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        named = dict(attrs)
        marks = " ".join(filter(None, (named.get("class"), named.get("id"), named.get("role"))))
        name = tag + "".join(f".{w}" for w in sorted({re.sub(r"\d+", "0", w) for w in marks.lower().split()}))
        self.page.children.setdefault(self.path, []).append(name)
        self.stack.append((tag, f"{self.path}/{name}"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if any(tag == t for t, _ in self.stack):
            if tag in _BLOCKS:
                self._end_block()
            while self.stack.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not surrounds(self.path):
            self.text.append(data)

    def _close(self, tags: set[str], stop: set[str]) -> None:
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] in tags:
                self._end_block()
                del self.stack[k:]
                return
            if self.stack[k][0] in stop:
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            inner = next((p for t, p in reversed(self.stack) if t in _BLOCKS), "")
            self.page.blocks.append((inner, text))


def read_page(html: str | None) -> Page:
    """The nodes of a page and its blocks but for what surrounds an article; faulty markup is read roughly as browsers do."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader._end_block()
    return reader.page


@lru_cache(maxsize=1 << 16)
def surrounds(path: str) -> bool:
    """Whether a node says by itself, or by one above it, that it isn't article text."""
    inside = False
    for step in path.split("/")[1:]:
        tag, *marks = step.split(".")
        words = {w for mark in marks for w in re.split(r"[^a-z]+", mark)}
        if tag in _NO_TEXT or tag in _NO_ARTICLE or words & _SURROUNDINGS or tag == "header" and not inside:
            return True
        inside = inside or tag in _ARTICLE
    return False


def main_text(html: str | None, cut: set[str]) -> str:
    """The blocks of a page that are left when surroundings and the cut nodes are gone.

    If a page marks its article, text outside of it doesn't count.
    """
    blocks = [(path, text) for path, text in read_page(html).blocks if not any(f"{path}/".startswith(f"{c}/") for c in cut)]
    marked = [text for path, text in blocks if any(s.split(".")[0] in _ARTICLE for s in path.split("/"))]
    return "\n\n".join(marked or [text for _, text in blocks])


def node_importance(pages: DataFrame) -> DataFrame:
    """The merged tree of every host: host, path, pages and importance from 0 to 1.

    Copies of a page count once, so that a page served often doesn't look like a template.
    Importance is the larger of two entropies over the pages that have the node, as
    shares of the most possible: of its text and of its children.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, *node) for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for node in _shown(read_page(html))]
            host, page, path, shown, layout = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(host, pa.string()), pa.array(page, pa.int64()), pa.array(path, pa.string()), pa.array(shown, pa.int64()),
                 pa.array(layout, pa.int64())], ["host", "page", "path", "shown", "layout"])

    seen = pages.select(url_host(F.col("url")).alias("host"), "html").mapInArrow(
        nodes, "host string, page long, path string, shown long, layout long").distinct()
    found = None
    for what in ("shown", "layout"):
        counts = seen.groupBy("host", "path", what).agg(F.count("*").alias("n"))
        entropy = (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")) / F.greatest(F.log(F.sum("n")), F.lit(1e-9))
        own = counts.groupBy("host", "path").agg(F.sum("n").alias("pages"), entropy.alias("entropy"))
        found = own if found is None else found.union(own)
    return found.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max("entropy").alias("importance"))


def _shown(page: Page) -> Iterator[tuple[int, str, int, int]]:
    """For each node with text: its page, its path, what it and those below show, its children."""
    texts: dict[str, list[str]] = {}
    for path, text in page.blocks:
        steps = path.split("/")
        for k in range(2, len(steps) + 1):
            texts.setdefault("/".join(steps[:k]), []).append(text)
    whole = _digest([text for _, text in page.blocks])
    for path, own in texts.items():
        yield whole, path, _digest(own), _digest(page.children.get(path, []))


def _digest(parts: list[str]) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode(), digest_size=8).digest(), "little", signed=True)


def extract_main_text(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The main text of every page (page_id, url, html): page_id, url, text and n_chars.

    White space in a block becomes one space; blocks are joined by an empty line. A
    null or empty page has an empty text. Pages whose url names no host form one site.
    Other columns are ignored.
    """
    low = node_importance(pages).where((F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
    cuts = low.groupBy("host").agg(F.collect_set("path").alias("cut")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(HOST_TASKS - 1))))
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_TASKS)).cast("int")
    joined = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"), part.alias("part")).join(
        cuts, ["host", "part"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, set(cut or ())) for html, cut in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    source = joined.select("page_id", "url", "html", "cut")
    return source.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string").select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
