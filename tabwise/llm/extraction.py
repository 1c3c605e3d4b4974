"""Main text of web pages, with the repeated parts of each site found by a style tree.

The trees of all pages of a host are merged by style: an element's tag, its
class names and those above it. A node whose text and layout hardly vary from
page to page, measured by entropy against that of whole articles, is
decoration of the site; its branch is removed from every page. Markup and
class names are further evidence, for menus or comments whose words do vary.
A class name alone does not remove a branch with most of a page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwise.llm.common import pieces, saved

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
# Elements that are never article text.
DECLARED = frozenset("head script style noscript template nav footer aside form iframe object button select textarea "
                     "svg canvas dialog audio video map".split())
# Words of class, id and role names that speak against a branch.
NAMED = frozenset("ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner "
                  "cookie cookies consent gdpr notice alert popup modal overlay sidebar menu nav navbar navigation "
                  "breadcrumb breadcrumbs footer comment comments respond disqus share sharing social related "
                  "recommended newsletter subscribe subscription login signup search pagination pager toolbar "
                  "complementary contentinfo".split())
# Names with one of these words tell the state of an element, as in "no-sidebar" and "comments-open".
STATE = frozenset("no not non has have with without is are open opened closed close enabled disabled on off single".split())
# An element that ends others left open before it.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}} | dict.fromkeys(
    "article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header main nav ol pre section table ul".split(), {"p"})
CLOSED = frozenset("p li dt dd tr td th".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
CONTENT = frozenset(("article", "main"))
MODULUS, BASE = (1 << 61) - 1, 1_000_003


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"))


def speaks_against(names: str) -> int:
    """How clearly class, id and role names, parted by blanks, say that an element is not the article's.

    2 if a whole name does, 1 if a part of one does, else 0.
    """
    found = 0
    for name in names.split():
        words = {w.lower() for w in WORDS.findall(name)}
        if not words.isdisjoint(NAMED) and words.isdisjoint(STATE):
            found = max(found, 1 + (name.lower() in NAMED))
    return found


class Page(HTMLParser):
    """The elements of a page other than inline ones, in order, and its blocks of text with the element of each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.style, self.declared, self.against = [-1], [""], [0], [False], [0]
        self.blocks: list[tuple[int, str]] = []
        # Open elements: tag and number of the node, which inline ones share with the element around them.
        self.stack: list[tuple[str, int]] = [("", 0)]
        self.opened: Counter[str] = Counter()
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.stack[-1][1], text))
        self.parts.clear()

    def _end(self, start: int) -> None:
        self._flush()
        for tag, _ in self.stack[start:]:
            self.opened[tag] -= 1
        del self.stack[start:]

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.parts.append(" ")
            return
        for i in range(len(self.stack) - 1, 0, -1) if any(self.opened[t] for t in CLOSES.get(tag, ())) else ():
            if self.stack[i][0] in CLOSES[tag]:
                self._end(i)
            elif self.stack[i][0] not in CLOSED and self.stack[i][0] not in INLINE:
                break
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        above, against = self.stack[-1][1], speaks_against(names)
        if tag in INLINE and not against:
            self.stack.append((tag, above))
        else:
            self._flush()
            self.parent.append(above)
            self.tag.append(tag)
            self.style.append(_hash(f"{self.style[above]}/{tag}.{names}"))
            self.declared.append(tag in DECLARED or tag == "header" and not any(self.opened[t] for t in CONTENT))
            self.against.append(0 if tag in ("html", "body") else against)
            self.stack.append((tag, len(self.parent) - 1))
        self.opened[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.parts.append(" ")

    def handle_endtag(self, tag):
        if not self.opened[tag]:
            return
        at = next(i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i][0] == tag)
        if self.stack[at - 1][1] == self.stack[-1][1]:
            # Only inline elements end here, and the text goes on.
            for name, _ in self.stack[at:]:
                self.opened[name] -= 1
            del self.stack[at:]
        else:
            self._end(at)

    def handle_data(self, data):
        if self.parts or not data.isspace():
            self.parts.append(data)

    def article(self, decoration: frozenset[int] | set[int] = frozenset()) -> list[str]:
        """The blocks of the article; ``decoration`` holds styles that the site repeats."""
        n = len(self.parent)
        gone, inside = self.declared[:], [t in CONTENT for t in self.tag]
        for i in range(1, n):
            gone[i] = gone[i] or gone[self.parent[i]]
            inside[i] = inside[i] or inside[self.parent[i]]
        size, marked_size = [0] * n, [0] * n
        for node, text in self.blocks:
            if not gone[node]:
                size[node] += len(text)
                marked_size[node] += len(text) if inside[node] else 0
        for i in range(n - 1, 0, -1):
            size[self.parent[i]] += size[i]
            marked_size[self.parent[i]] += marked_size[i]
        for i in range(1, n):
            # A large branch goes only by its whole name, and if an article is marked elsewhere.
            against = self.against[i] and (2 * size[i] < size[0] or self.against[i] == 2 and marked_size[i] < marked_size[0])
            gone[i] = bool(gone[i] or gone[self.parent[i]] or against or self.style[i] in decoration)
        kept = [(inside[node], text) for node, text in self.blocks if not gone[node]]
        marked = [text for within, text in kept if within]
        # A marked article counts alone only if it is most of the text, not a teaser beside it.
        return marked if 2 * sum(map(len, marked)) >= sum(len(t) for _, t in kept) else [t for _, t in kept]

    def branches(self) -> dict[int, tuple[int, int]]:
        """For the style of every element with text: hashes of the text and of the layout below it, in one pass over the page."""
        n = len(self.parent)
        text, layout, length, filled = [0] * n, [_hash(t) % MODULUS for t in self.tag], [1] * n, [False] * n
        for node, block in self.blocks:
            text[node] = (text[node] * BASE + _hash(block)) % MODULUS
            filled[node] = True
        found: dict[int, tuple[int, int]] = {}
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            if filled[i]:
                text[up] = (text[up] * BASE + text[i]) % MODULUS
                layout[up] = (layout[up] * BASE + layout[i]) % MODULUS
                filled[up] = True
                # Elements of one style, such as paragraphs, are one node of the site's tree.
                a, b = found.get(self.style[i], (0, 0))
                found[self.style[i]] = (a * BASE + text[i]) % MODULUS, (b * BASE + layout[i]) % MODULUS
        return found


def site_noise(pages: DataFrame, least_pages: int = 5, importance: float = 0.2) -> DataFrame:
    """(host, styles): the nodes of each host whose importance is below ``importance``.

    A node's importance is the larger of the entropies of its text and of its
    layout over the pages that have it, relative to the entropy of the
    host's articles. Pages with the same article count as one, so that
    copies do not make its text look like decoration. Nodes on fewer than
    ``least_pages`` such pages are kept.
    """
    signed = lambda x: x - (1 << 63)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1 << 20):
            rows = []
            for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page = Page(html)
                article = signed(_hash("\n".join(page.article())))
                rows += [(host, None, article, article, article)]
                rows += [(host, signed(style), article, text, layout) for style, (text, layout) in page.branches().items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), *[pa.int64()] * 4), strict=True)],
                                                 names=["host", "style", "article", "text", "layout"])

    # The style of a whole article is null.
    found = pages.where(F.col("host").isNotNull() & F.col("html").isNotNull()).select("host", "html").mapInArrow(
        nodes, "host string, style long, article long, text long, layout long").groupBy("host", "style", "article").agg(
        F.min("text").alias("text"), F.min("layout").alias("layout"))
    views = F.explode(F.array(F.struct(F.lit(0).alias("view"), F.col("text").alias("value")),
                              F.struct(F.lit(1).alias("view"), F.col("layout").alias("value"))))
    counts = found.select("host", "style", views.alias("v")).groupBy("host", "style", "v").count()
    c, n = F.col("count"), F.sum("count")
    entropy = counts.groupBy("host", "style", F.col("v.view").alias("view")).agg(
        n.alias("n"), (F.log(n) - F.sum(c * F.log(c)) / n).alias("bits"))
    node = saved(entropy.groupBy("host", "style").agg(
        F.max("n").alias("n"), F.max(F.col("bits") / F.log(F.col("n") + 1)).alias("varies")), "site-nodes")
    whole = node.where("style IS NULL").select("host", F.col("varies").alias("most"))
    low = node.where("style IS NOT NULL").join(whole, "host").where(
        (F.col("n") >= least_pages) & (F.col("most") > 0.5) & (F.col("varies") < importance * F.col("most")))
    return low.groupBy("host").agg(F.sort_array(F.collect_list("style")).alias("styles"))


# Repeated nodes of all sites up to which their table is sent to every executor (8 bytes each).
BROADCAST_NODES = 2_000_000


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the article of every page, one line per block.

    Character references are decoded and white space within a block is one
    blank. A null or empty page, or one without text, gives an empty text. A
    page without a host is judged by itself. Repeated rows stay. The work on a
    page grows with its length, however deep its elements are nested.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    noise = saved(site_noise(pages), "site-noise")
    if (noise.agg(F.sum(F.size("styles") + 8)).first()[0] or 0) <= BROADCAST_NODES:
        noise = F.broadcast(noise)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = ["\n".join(Page(html or "").article({s + (1 << 63) for s in styles or ()}))
                     for html, styles in zip(batch.column("html").to_pylist(), batch.column("styles").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    schema = pages.select("page_id", "url").schema.add("text", "string")
    return pages.join(noise, "host", "left").select("page_id", "url", "html", "styles").mapInArrow(extract, schema)
