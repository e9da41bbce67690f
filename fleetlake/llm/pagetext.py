"""Main text of web pages with a style tree per site.

The pages of a host are merged into one tree of element styles (names and classes along the
path from the root). Every branch is weighed by entropy: a branch whose text says the same on page
after page is site furniture, one whose text differs is content. Names and classes that state a
part count too. Menus, forms' fields and reader comments never stay. Other furniture, such as an
element of class 'has-sidebar', may be a wrapper around the content: it stays if the page has hardly
any text outside it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import materialize

LEAST_PAGES = 5  # pages of a site that must show a branch before its entropy is trusted
LEAST_IMPORTANCE = 0.35
MAIN_CHARS = 300  # characters that each block in an article or main counts as, besides its own
WRAPPED = 4  # furniture is a wrapper if it holds so many times the text outside it

HIDDEN = frozenset("script style head title template noscript iframe object svg canvas audio video math datalist".split())
FURNITURE = frozenset("nav header footer aside menu dialog button select textarea label fieldset".split())
WRAPPERS = frozenset(["form"])  # furniture that some sites put around whole pages
MAIN = frozenset(["article", "main"])
#: Words in a class, id or role that say what a branch is for.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs "
    "header footer sidebar aside cookie cookies consent notice notices alert popup modal newsletter subscribe signup login search "
    "share sharing social related recommended widget comment comments disqus replies pagination copyright contentinfo complementary".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
RAW = frozenset("script style textarea title noscript iframe xmp".split())  # tags inside these are text
TAG_NAME = re.compile(r"[a-zA-Z][^\s/>]*+")
ATTRIBUTE = re.compile(r"[\s/]*+([^\s/>=]?[^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"'][^\s>]*+)?))?+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd link mark meta nobr q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = {"p": "p", "li": "li", "td": "td", "th": "th", "tr": "tr", "dt": "dt", "dd": "dd", "option": "option"}
WORD = re.compile(r"[a-z]+")


class PageBlocks:
    """Splits a page into its blocks of text: (style path, region, text).

    A region is an element whose name or class states its part; ``regions`` has the region around
    each and its part: main, furniture (never kept) or wrapper (furniture that may hold the content).
    Region 0 is the page, None is text that is never shown.

    A style path is kept as a hash of its parent's and its own element, so that pages of
    thousands of nested elements take no more memory than flat ones."""

    def __init__(self) -> None:
        self.open: list[tuple[str, str, int | None]] = []  # element, style path, region
        self.regions: list[tuple[int, str]] = [(0, "page")]
        self.depth: Counter[str] = Counter()  # open elements of each name
        self.text: list[str] = []
        self.blocks: list[tuple[str, int | None, str]] = []

    def leave(self) -> str:
        tag = self.open.pop()[0]
        self.depth[tag] -= 1
        return tag

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((*(self.open[-1][1:] if self.open else ("", 0)), text))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        named = bool(marks) and not FURNITURE_WORDS.isdisjoint(WORD.findall(marks))
        if tag in INLINE and not (named and tag not in VOID):
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        if tag in CLOSES_ITSELF and self.open and self.open[-1][0] == tag:
            self.leave()
        path, region = self.open[-1][1:] if self.open else ("", 0)
        if tag in HIDDEN:
            region = None
        elif region is not None and (named or tag in FURNITURE or tag in WRAPPERS or tag in MAIN):
            comments = named and not COMMENT_WORDS.isdisjoint(WORD.findall(marks))
            part = "furniture" if comments or tag in FURNITURE else "wrapper" if named or tag in WRAPPERS else "main"
            self.regions.append((region, part))
            region = len(self.regions) - 1
        style = f"{path}/{tag}" + "".join(sorted(f".{m}" for m in marks.split()))
        self.open.append((tag, xxhash.xxh64_hexdigest(style.encode("utf-8", "surrogatepass")), region))
        self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.depth[tag]:
            self.end_block()
            while self.leave() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def read_attributes(html: str, at: int) -> tuple[list[tuple[str, str | None]], int]:
    """The attributes of a tag from ``at`` on, and where the tag ends; -1 if it never does."""
    found = []
    while at < len(html) and html[at] != ">":
        match = ATTRIBUTE.match(html, at)
        if match.end() == at:  # a quote that is never closed, or a stray sign
            at += 1
            continue
        value = next((v for v in match.groups()[1:] if v is not None), None)
        if match[1]:
            found.append((match[1].lower(), unescape(value) if value and "&" in value else value))
        at = match.end()
        if at < len(html) and html[at] in "\"'" and html.find(html[at], at + 1) < 0:
            return found, html.find(">", at)
    return found, at if at < len(html) else -1


def parse(html: str | None) -> PageBlocks:
    """The blocks of a page, read once from front to back. What is never closed, be it a tag, a quote
    or a comment, ends the page, so that broken pages take no longer than others."""
    html, page, at = html or "", PageBlocks(), 0
    low = html.lower() if len(html.lower()) == len(html) else html
    while at < len(html):
        tag = html.find("<", at)
        if tag < 0:
            tag = len(html)
        if tag > at:
            page.handle_data(unescape(html[at:tag]))
        name = TAG_NAME.match(html, tag + 1)
        closing = None if name else html.startswith("</", tag) and TAG_NAME.match(html, tag + 2)
        if name:
            attributes, end = read_attributes(html, name.end())
            if end < 0:
                break
            element = name[0].lower()
            page.handle_starttag(element, attributes)
            if element in RAW:
                close = low.find(f"</{element}", end)
                if close < 0:
                    break
                page.handle_data(html[end + 1 : close])
                end = close - 1
        elif closing:
            end = html.find(">", closing.end())
            if end < 0:
                break
            page.handle_endtag(closing[0].lower())
        elif html.startswith("<!--", tag):
            end = html.find("-->", tag + 2)
            if end < 0:
                break
            end += 2
        elif html[tag + 1 : tag + 2] in ("!", "?", "/"):
            end = html.find(">", tag)
            if end < 0:
                break
        else:
            page.handle_data(html[tag : tag + 1])
            end = tag
        at = end + 1
    page.end_block()
    page.blocks = [b for b in page.blocks if b[1] is not None]
    return page


def page_blocks(html: str | None, cut: frozenset[str] = frozenset()) -> list[tuple[str, int, str]]:
    """(style path, region, text) of the blocks of a page's main text; ``cut`` has the paths that
    repeat on the site's other pages."""
    page = parse(html)
    inside = [False] * len(page.regions)  # an article or main
    for k, (around, part) in enumerate(page.regions):
        inside[k] = part == "main"
    # An article that repeats for the most part is a copy of another page, not furniture.
    own = sum(len(text) for _, region, text in page.blocks if inside[region])
    repeated = sum(len(text) for path, region, text in page.blocks if inside[region] and path in cut)
    copied = 2 * repeated > own
    blocks = [b for b in page.blocks if b[0] not in cut or copied and inside[b[1]]]
    # The innermost wrapper around each region; None inside furniture.
    wrapper: list[int | None] = [0] * len(page.regions)
    for k, (around, part) in enumerate(page.regions[1:], 1):
        wrapper[k] = None if part == "furniture" or wrapper[around] is None else k if part == "wrapper" else wrapper[around]
    held: Counter[int] = Counter()
    for _, region, text in blocks:
        if wrapper[region] is not None:
            # The name of an article speaks for it, however short it is.
            held[wrapper[region]] += len(text) + (MAIN_CHARS if inside[region] else 0)
    kept, outside = {0}, held[0]
    if held and (largest := max(held, key=lambda k: (held[k], -k))) and held[largest] > WRAPPED * outside:
        around = largest
        while around:  # what stands beside the content in the wrappers around it belongs to it
            kept.add(around)
            around = wrapper[page.regions[around][0]]
    return [b for b in blocks if wrapper[b[1]] in kept]


def site_branches(pages: DataFrame) -> DataFrame:
    """Importance of every branch of every site: host, path, pages, importance.

    Importance is the entropy of the branch's texts over the pages that show it, from 0 (the same
    everywhere) to 1 (different everywhere)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts: dict[str, int] = {}
                for path, _, text in parse(html).blocks:
                    texts[path] = zlib.crc32(text.encode("utf-8", "surrogatepass"), texts.get(path, 0))
                rows += [{"host": host, "path": path, "content": content} for path, content in texts.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("host", pa.string()), ("path", pa.string()), ("content", pa.int64())]))

    contents = pages.select("host", "html").mapInArrow(run, "host string, path string, content long").groupBy("host", "path", "content").count()
    n, spread = F.sum("count"), F.sum(F.col("count") * F.log2("count"))
    return contents.groupBy("host", "path").agg(n.alias("pages"), F.when(n > 1, 1 - spread / n / F.log2(n)).otherwise(1.0).alias("importance"))


def extract(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """page_id, url and text of every row: the kept blocks in page order, one per line.

    Null and empty pages give an empty text. A null url belongs to the site without a name.
    """
    at_host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", at_host.alias("host"))
    low = site_branches(pages).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < least_importance))
    # Written first, so that the join is planned on the real size: where few branches repeat, no
    # page is shuffled.
    low = materialize(low.groupBy("host").agg(F.collect_list("path").alias("cut")), "site-branches")
    kind = pages.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, cut in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                cut = frozenset(cut or ())
                texts.append("\n".join(text for _, _, text in page_blocks(html, cut)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.join(low, "host", "left").select("page_id", "url", "html", "cut").mapInArrow(run, f"page_id {kind}, url string, text string")
