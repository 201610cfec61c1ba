"""Main text of web pages by scoring the page's tree.

Menus, forms, adverts and the like are cut by tag and class name. Layouts also give such
names to wrappers of the whole article, or put the page into one form; what holds the
article is therefore kept, and only the unwanted parts inside it are cut. Each paragraph left
gives points for its length and commas to the elements around it, fewer the further out;
an element's points shrink with the share of its text that is links. The element with
most points holds the article; its siblings are kept if they look like text as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp
small span strike strong sub sup time tt u var wbr""".split())
CUT_TAGS = set("""head title script style noscript template iframe object svg nav header footer aside button select
textarea dialog menu""".split())
# Words of class, id and role names that mark what is not the article.
CUT_NAMES = set("""ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo related replies
reviews share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget complementary contentinfo""".split())
# Names of parts that may well be longer than the article.
LONG_NAMES = {"comment", "comments", "disqus", "related", "replies", "reviews"}
# Names that also speak against a few words inside a paragraph.
CUT_INLINE = set("""ad ads advert advertisement advertising adverts alert comments consent cookie cookies newsletter notice
notices popup promo related reviews share sharing social sponsor sponsored subscribe subscription""".split())
CLOSES_P = set("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p
pre section table ul""".split())
CLOSES_SAME = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"tr", "table"}, "th": {"tr", "table"},
               "tr": {"table", "tbody", "thead", "tfoot"}, "option": {"select"}}
IN_HEAD = set("base basefont bgsound head html link meta noscript script style template title".split())
RAW = {t: re.compile(rf"</{t}(?=[\s/>])", re.IGNORECASE) for t in ("script", "style", "textarea", "title", "iframe", "xmp")}
_NAME = re.compile(r"[a-z]+")
_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*)(?:\s*=\s*([^\s>\"'][^\s>]*|(?=[\"'])))?")
_GAP = re.compile(r"[\s/]*")


class _Tree:
    """Elements in page order, and the page's text cut into blocks."""

    def __init__(self) -> None:
        self.tags, self.parents, self.ends, self.cut = ["body"], [-1], [0], [False]
        self.names: list[frozenset[str]] = [frozenset()]  # what speaks against each element
        self.open = [0]
        self.links = 0  # open <a> elements
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters within links
        self.hidden, self._inner = "", 0  # tag of an open unwanted inline element, and how many of the tag are open in it
        self._parts: list[str] = []
        self._linked = 0
        self._held: Counter = Counter()  # open elements by tag

    def read(self, html: str) -> None:
        """Walk the page once. A tag, comment or script that is never closed takes the rest of the page, as in browsers."""
        at = 0
        while at < len(html):
            start = html.find("<", at)
            while start >= 0 and not (_TAG.match(html, start) or html[start + 1:start + 2] in ("!", "?")):
                start = html.find("<", start + 1)
            if start != at:
                self.handle_data(unescape(html[at:start if start >= 0 else len(html)]))
            if start < 0:
                return
            tag = _TAG.match(html, start)
            if not tag:
                comment = html.startswith("<!--", start)
                end = html.find("-->" if comment else ">", start + 2)
                at = end + (3 if comment else 1) if end >= 0 else len(html)
                continue
            name, attrs, at = tag[1].lower(), [], tag.end()
            while (at := _GAP.match(html, at).end()) < len(html) and html[at] != ">":
                attribute = _ATTRIBUTE.match(html, at)
                value, at = attribute[2], attribute.end()
                if value == "":  # a quoted value follows
                    end = html.find(html[at], at + 1)
                    value, at = html[at + 1:end], end + 1 if end >= 0 else len(html)
                attrs.append((attribute[1].lower(), value))
            if at >= len(html):
                return
            at += 1
            if html[start + 1] == "/":
                self.handle_endtag(name)
                continue
            self.handle_starttag(name, attrs)
            if html[at - 2] == "/" and name not in VOID:
                self.handle_endtag(name)
            elif name in RAW:
                end = RAW[name].search(html, at)
                at = end.start() if end else len(html)

    def flush(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append((self.open[-1], text, self._linked))
        self._parts, self._linked = [], 0

    def _close(self, depth: int) -> None:
        """Close all elements from this place in the stack on."""
        self.flush()
        for element in self.open[depth:]:
            self.ends[element] = len(self.tags)
            self._held[self.tags[element]] -= 1
        del self.open[depth:]

    def _find(self, wanted: str, until: set[str]) -> int:
        if not self._held[wanted]:
            return 0
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag == wanted:
                return depth
            if tag in until:
                break
        return 0

    def _enter(self, tag: str, names: set[str]) -> None:
        self.cut.append(self.cut[self.open[-1]] or tag in CUT_TAGS)
        self.names.append(frozenset(names & CUT_NAMES | ({"form"} if tag == "form" else set())))
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.ends.append(0)
        self.open.append(len(self.tags) - 1)
        self._held[tag] += 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD and (depth := self._find("head", set())):
            self._close(depth)
        names = {w for k, v in attrs if k in ("class", "id", "role") for w in _NAME.findall((v or "").lower())}
        if tag in INLINE:
            self.links += tag == "a"
            if self.hidden:
                self._inner += tag == self.hidden
            elif tag not in VOID and names & CUT_INLINE and not self._held["pre"]:
                self.hidden, self._inner = tag, 1
            return
        if tag in CLOSES_P and (depth := self._find("p", {"div", "article", "section", "td", "li", "body"})):
            self._close(depth)
        elif tag in CLOSES_SAME and (depth := self._find(tag, CLOSES_SAME[tag])):
            self._close(depth)
        self.flush()
        if tag in VOID or tag in ("html", "body"):
            return
        if self.hidden:  # an inline element around whole blocks is judged as they are
            self._enter(self.hidden, {"ad"})
            self.hidden = ""
        self._enter(tag, names)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            if tag == self.hidden:
                self._inner -= 1
                self.hidden = tag if self._inner else ""
            elif depth := self._find(tag, set()):
                self._close(depth)
        elif depth := self._find(tag, set()):
            self.links, self.hidden = 0, ""
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self.cut[self.open[-1]] and not self.hidden:
            self._parts.append(data)
            self._linked += len(data) if self.links else 0


def _unwanted(tree: _Tree) -> list[bool]:
    """Whether each element is, or lies in, a form or an element with an unwanted name that doesn't hold the article.

    The article is the article or main element inside the fewest such elements, the longest
    of these. Elements that hold most of the paragraphs' text hold it as well; neighbours of
    the same names count together, as layouts may wrap each part of an article.
    """
    count = len(tree.tags)
    length, prose = [0] * count, [0] * count
    for element, text, links in tree.blocks:
        length[element] += len(text)
        if tree.tags[element] in ("p", "pre", "blockquote") or len(text) >= 100:
            prose[element] += max(0, len(text) - links)
    for element in range(count - 1, 0, -1):
        length[tree.parents[element]] += length[element]
        prose[tree.parents[element]] += prose[element]
    around = [0] * count
    for element in range(1, count):
        around[element] = around[tree.parents[element]] + bool(tree.names[element])
    articles = [i for i in range(count) if tree.tags[i] in ("article", "main") and length[i]]
    at = article = min(articles, key=lambda i: (around[i], -length[i], i), default=0)
    holds = {0}
    while at > 0:
        holds.add(at)
        at = tree.parents[at]
    together: Counter = Counter()
    for element in range(1, count):
        together[tree.parents[element], tree.names[element]] += prose[element]
    unwanted = [False] * count
    for element in range(1, count):
        names = tree.names[element]
        most = 0.9 if names & LONG_NAMES or article and not around[article] else 0.5
        spared = element in holds or together[tree.parents[element], names] > most * prose[0]
        unwanted[element] = unwanted[tree.parents[element]] or bool(names) and not spared
    return unwanted


def main_text(html: str | None) -> str:
    """The page's article: white space in a block becomes one space, blocks are joined by one."""
    tree = _Tree()
    tree.read(html or "")
    tree._close(0)
    unwanted = _unwanted(tree)
    tree.blocks = [block for block in tree.blocks if not unwanted[block[0]]]
    count = len(tree.tags)
    points, length, linked = [0.0] * count, [0] * count, [0] * count
    for element, text, links in tree.blocks:
        length[element] += len(text)
        linked[element] += links
        worth = 1 + text.count(",") + min(len(text) / 100, 3)
        share, at = 1.0, element if tree.tags[element] not in ("p", "pre", "blockquote") else tree.parents[element]
        for level in range(1, 5):
            if at < 0:
                break
            points[at] += worth * share
            share, at = 1 / (2 * level), tree.parents[at]
    for element in range(count - 1, 0, -1):
        length[tree.parents[element]] += length[element]
        linked[tree.parents[element]] += linked[element]
    density = [links / size if size else 0.0 for links, size in zip(linked, length)]
    score = [p * (1 - d) for p, d in zip(points, density)]
    best = max(range(count), key=lambda i: (score[i], -i))
    above = best  # an article or main element around the best one is the whole of it
    while above > 0:
        above = tree.parents[above]
        if tree.tags[above] in ("article", "main"):
            best = above
    kept = [(best, tree.ends[best])]
    for other in range(1, count) if best else ():
        if tree.parents[other] == tree.parents[best] and other != best and length[other] and density[other] < 0.3:
            text_like = tree.tags[other] in ("p", "pre", "blockquote", "article", "h1", "h2", "h3")
            if text_like or score[other] >= 0.2 * score[best]:
                kept.append((other, tree.ends[other]))
    inside = [False] * count
    for first, end in kept:
        inside[first:end] = [True] * (end - first)
    return " ".join(text for element, text, _ in tree.blocks if inside[element])


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """Key, url, ``text`` and ``n_chars`` (code points) of every row.

    Null, empty and text-free pages give an empty text; a page without mark-up is one
    block. Broken mark-up is read as browsers do: a new paragraph ends the last one, and
    what is never closed ends with its parent. Repeated rows are each read.
    """
    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    rows = pages.select(F.col(key), F.col("url"), text_of(F.coalesce(F.col(html).cast("string"), F.lit(""))).alias("text"))
    return rows.withColumn("n_chars", F.char_length("text").cast("long"))
