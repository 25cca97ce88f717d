"""The main text of web pages, without what their sites repeat on every page.

The subtrees of a page's elements are hashed and counted for each host. Subtrees that recur
on many of a host's pages are its template and are deleted. Menus, adverts and the like
often change from page to page; these go by their element, class or role.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecoder.operators.joins import broadcast_if_small

# A subtree is part of the template from so many different pages of a host on, if these are
# also this share of the host's pages. The share bounds how many subtrees a host can have.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.1
# Hosts whose templates every task gets; with more of them, pages meet their host's by a shuffle.
BROADCAST_HOSTS = 50_000

# Elements that never hold main text, and those whose content is not markup.
ASIDE = {"nav", "aside", "footer", "header", "menu", "dialog", "form", "button", "select", "datalist", "template",
         "noscript", "svg", "math", "object", "canvas", "audio", "video"}
RAW = {"script", "style", "title", "textarea", "iframe", "xmp", "noembed", "noframes"}
# Words in the class, id or role of an element that is not main text.
ASIDE_WORDS = {"ad", "ads", "adsbygoogle", "advert", "adverts", "advertisement", "advertising", "sponsored", "promo",
               "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "sidebar", "footer",
               "contentinfo", "complementary", "banner", "search", "cookie", "cookies", "consent", "gdpr", "notice",
               "popup", "modal", "newsletter", "subscribe", "comment", "comments", "disqus", "share", "sharing",
               "social", "related"}
# Elements that begin and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir",
          "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table",
          "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
BREAKS = {"br", "hr"}
VOID = BREAKS | {"area", "base", "col", "embed", "img", "input", "link", "meta", "source", "track", "wbr"}
# What a new element ends, if it is still open.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
         "tr": {"td", "th", "tr"}}
# The author's own blocks: they stay within an article, however often they recur.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "li", "dt", "dd", "td", "th", "tr", "figcaption"}
WHOLE = {"html", "body", "article", "main"}

_NAME = re.compile(r"/?[a-zA-Z][^\s/>]*+")
_REST = re.compile(r"""[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>""")
_LABEL = re.compile(r"""\b(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"']++)""", re.IGNORECASE)
_WORD = re.compile(r"[a-z0-9]+")
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW}


@dataclass
class Element:
    tag: str
    start: int
    aside: bool = False
    parts: list[bytes] = field(default_factory=list)


class PageReader:
    """Reads a page once, from start to end, whatever its markup is like.

    ``pieces`` has the text outside of asides, with a space wherever a block begins or ends.
    ``subtrees`` has a hash for each element with the pieces it spans, and ``regions`` has
    the pieces of each article or, without any, of the page's main part.
    """

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self.articles: list[tuple[int, int]] = []
        self.mains: list[tuple[int, int]] = []
        self.open: list[Element] = [Element("", 0)]
        self.count: Counter[str] = Counter()
        self.asides = 0
        self._read(html)
        while len(self.open) > 1:
            self._close()
        self.regions = self.articles or self.mains or [(0, len(self.pieces))]

    def _read(self, html: str) -> None:
        at, size, quotes = 0, len(html), True
        while at < size:
            tag = html.find("<", at)
            if tag < 0:
                self._text(html[at:])
                return
            name = _NAME.match(html, tag + 1)
            if not name:
                if html.startswith("<!--", tag):
                    end = html.find("-->", tag + 4) + 3
                elif html[tag + 1:tag + 2] in ("!", "?", "/"):
                    end = html.find(">", tag) + 1
                else:  # a mere sign
                    self._text(html[at:tag + 1])
                    at = tag + 1
                    continue
                self._text(html[at:tag])
                at = end if end > 2 or html[end - 1:end] == ">" else size
                continue
            self._text(html[at:tag])
            found = _REST.match(html, name.end()) if quotes else None
            if found:
                at = found.end()
            else:  # a quote that never ends; from here on quotes don't count
                quotes = False
                at = html.find(">", name.end()) + 1 or size
            kind = name[0].lower()
            if kind[0] == "/":
                self._end(kind[1:])
            elif kind in RAW:
                end = _RAW_END[kind].search(html, at)
                at = end.start() if end else size
            else:
                self._start(kind, html[name.end():at])

    def _text(self, text: str) -> None:
        if text:
            held = text.strip()
            if held:
                self.open[-1].parts.append(held.encode("utf-8", "replace"))
            if not self.asides:
                self.pieces.append(unescape(text) if "&" in text else text)

    def _start(self, tag: str, rest: str) -> None:
        block = tag in BLOCKS
        if block or tag in BREAKS:
            if block and self.count["p"]:
                self._end("p")
            while self.open[-1].tag in ENDED.get(tag, ()):
                self._close()
            self.pieces.append(" ")
        if tag in VOID:
            return
        aside = tag in ASIDE and not (tag == "header" and self.count["article"])
        if not aside and "=" in rest and tag not in WHOLE:
            words = {w for label in _LABEL.findall(rest) for w in _WORD.findall(label.lower())}
            aside = not words.isdisjoint(ASIDE_WORDS)
        # An inline element matters only where it is an aside, or inside one of the same name.
        if block or aside or self.count[tag]:
            self.open.append(Element(tag, len(self.pieces), aside))
            self.count[tag] += 1
            self.asides += aside

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.pieces.append(" ")
            if self.count[tag]:
                while self.open[-1].tag != tag:
                    self._close()
                self._close()
        elif self.open[-1].tag == tag:
            self._close()

    def _close(self) -> None:
        import xxhash

        element = self.open.pop()
        self.count[element.tag] -= 1
        self.asides -= element.aside
        digest = xxhash.xxh3_64_digest(b"\0".join([element.tag.encode("utf-8", "replace"), *element.parts]))
        self.open[-1].parts.append(b"\1" + digest)
        span = element.start, len(self.pieces)
        if element.tag == "article" and not self.asides and not element.aside and not self.count["article"]:
            self.articles.append(span)
        elif element.tag == "main" and not self.asides:
            self.mains.append(span)
        elif element.parts and element.tag not in WHOLE and not (self.count["article"] and element.tag in PROSE):
            self.subtrees.append((int.from_bytes(digest, "little", signed=True), *span))

    def signature(self) -> int:
        """A hash of the longest piece of main text: pages that share it are copies."""
        import xxhash

        longest = max((p for a, b in self.regions for p in self.pieces[a:b]), key=len, default="")
        return xxhash.xxh3_64_intdigest(longest.strip().encode("utf-8", "replace")) >> 1

    def text(self, template: set[int] = frozenset()) -> str:
        """The main text without the subtrees of ``template``, white space as single spaces."""
        pieces = self.pieces
        if template:
            pieces = list(pieces)
            end = 0
            # Outer subtrees come first, so nested ones aren't blanked twice.
            for start, stop in sorted(((a, b) for digest, a, b in self.subtrees if digest in template),
                                      key=lambda s: (s[0], -s[1])):
                if stop > end:
                    pieces[max(start, end):stop] = [" "] * (stop - max(start, end))
                    end = stop
        return " ".join("".join(p for a, b in self.regions for p in (*pieces[a:b], " ")).split())


def host(url: str = "url"):
    """The host that a URL names, in lower case; empty for none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/?#]*//([^/?#]*)", 1))


def site_templates(pages: DataFrame, min_pages: int = TEMPLATE_PAGES, share: float = TEMPLATE_SHARE) -> DataFrame:
    """``site, template``: hashes of the subtrees that recur on many pages of a host.

    Pages with the same longest piece of text are copies and count once, so a text that a
    host publishes many times isn't taken for its template.
    """

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for site, html in zip(batch["site"], batch["html"]):
                page = PageReader(html)
                signature = page.signature()
                # Subtree 0 stands for the page itself.
                rows += [(site, digest, signature) for digest in {0, *(s[0] for s in page.subtrees)}]
            yield pd.DataFrame(rows, columns=["site", "digest", "signature"])

    seen = pages.where(host() != "").select(F.xxhash64(host()).alias("site"), F.coalesce("html", F.lit("")).alias("html")).mapInPandas(
        subtrees, "site long, digest long, signature long").distinct()
    counts = seen.groupBy("site", "digest").count().where(F.col("count") >= min_pages)
    sizes = counts.where("digest = 0").select("site", F.col("count").alias("n_pages"))
    return counts.where("digest <> 0").join(sizes, "site").where(F.col("count") >= share * F.col("n_pages")).groupBy("site").agg(
        F.collect_list("digest").alias("template"))


def main_texts(pages: DataFrame, min_pages: int = TEMPLATE_PAGES, share: float = TEMPLATE_SHARE) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    It is the text of the page's articles or, without any, of its main part or its body.
    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments stay out, and so does the host's template. Character references are
    decoded; blocks follow one another after one space.

    Null pages count as empty and give an empty text. Pages without a host have no template.
    Unclosed and misplaced tags are read as browsers do, about; repeated rows are each
    returned, and other columns are ignored.
    """
    templates = broadcast_if_small(site_templates(pages, min_pages, share), BROADCAST_HOSTS)

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([PageReader(h).text(frozenset(t) if t is not None else frozenset())
                          for h, t in zip(html, template)], dtype=object)

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.xxhash64(host()).alias("site"))
    return rows.join(templates, "site", "left").select("page_id", "url", text("html", "template").alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def main_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all pages of ``source_dir``."""
    return main_texts(spark.read.parquet(f"{source_dir}/pages.parquet"))
