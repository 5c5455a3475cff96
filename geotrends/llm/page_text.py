"""Main text of web pages, by the element path that most pages of a host agree on.

Every page is read once to score its containers: the deepest one that holds nearly all of the
page's readable text gets the page's vote. Votes are counted per host for generalised paths of
tags and classes, so one template gives one path whatever ids and numbers its pages carry.
Then every page is read again, and its text is taken from the elements on its host's winning
path. A page that its host's template misleads, as it is short or has an unusual layout, is
thus read like the others. Menus, adverts, forms, comments and the like are told by their tags,
roles and class names, and left out wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.session import shared_dir

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html body main article section div td center".split())
UNREAD = frozenset("head title script style noscript template svg math iframe object canvas audio video nav footer aside form "
                   "button select textarea fieldset menu dialog".split())
# An open element of the first kind ends when one of the second begins.
ENDED_BY = {"li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option"]),
            "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}
ENDING = frozenset().union(*ENDED_BY.values())
SCOPES = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table",), "th": ("table",)}

ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
# Words in class names and ids that mark what is not the article.
ASIDES = frozenset("""ad ads advert adverts advertisement advertisements adsense adslot sponsor sponsored sponsors promo promotion
 banner nav navbar navigation navi menu menus breadcrumb breadcrumbs pagination pager sidebar sidebars aside widget widgets
 footer masthead topbar toolbar cookie cookies consent gdpr notice notices alert notification popup modal overlay
 newsletter subscribe subscription signup login form search share sharing social related recommended recommendations
 comment comments commentlist respond replies disqus discussion""".split())
NOT_ABOUT_ITSELF = frozenset(["has", "with", "no", "without", "is"])  # "has-sidebar" is not a sidebar

# A start or end tag; quoted attribute values may hold ">".
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
TAG_BEGINS = re.compile("</?[a-zA-Z]")
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(?=[\s/]|$))""", re.IGNORECASE)
RAW = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}

HEADING = re.compile("h[1-6]")

NEARLY_ALL = 0.9  # share of the readable text that the main container must hold
BROADCAST_BYTES = 64 << 20  # the paths of more hosts are joined by shuffling
DEEPEST = 512  # elements nested deeper stand beside each other, as in browsers


@dataclass
class Element:
    tag: str
    parent: Element | None
    path: str
    unread: bool
    chars: int = 0  # readable characters in it, links left out
    children: list[Element] = field(default_factory=list)


def name_words(names: str) -> list[str]:
    """Lower-case words of class names and an id; ``site-Footer`` and ``siteFooter`` have two each."""
    found = []
    for name in names.split():
        words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
        if words and words[0].lower() not in NOT_ABOUT_ITSELF:
            found += [w.lower() for w in words]
    return found


def general_name(tag: str, classes: str) -> str:
    """A tag with its class names in order, without the parts of names that hold a digit."""
    if tag in ("html", "body"):
        return tag
    parts = {part for part in re.split(r"[\s_-]+", classes.lower()) if part and not re.search(r"\d", part)}
    return ".".join([tag, *sorted(parts)])


class PageReader:
    """Reads a page's elements and its blocks of readable text.

    ``main`` is a path: text is then taken only from elements on it (and what they hold).
    """

    def __init__(self, main: str | None = None):
        self.main = main
        self.root = self.open = Element("", None, "", False)
        self.depth = 0
        self.main_element: Element | None = None
        self.found_main = main is None
        self.in_link = False
        self.words: list[str] = []
        self.blocks: list[str] = []

    def read(self, html: str) -> PageReader:
        at = 0
        while (opening := html.find("<", at)) >= 0:
            self._text(html[at:opening])
            tag = TAG.match(html, opening)
            if tag is None:
                if TAG_BEGINS.match(html, opening):  # cut off: what follows belongs to the tag
                    at = len(html)
                elif html[opening + 1:opening + 2] in ("!", "?", "/"):  # comments and the like
                    end = "-->" if html.startswith("<!--", opening) else ">"
                    closing = html.find(end, opening + 2)
                    at = closing + len(end) if closing >= 0 else len(html)
                else:
                    self._text("<")
                    at = opening + 1
                continue
            at, name = tag.end(), tag[2].lower()
            if tag[1]:
                self._end_tag(name)
            else:
                self._start_tag(name, tag[3])
                if name in RAW:
                    raw_end = RAW[name].search(html, at)
                    at = raw_end.start() if raw_end else len(html)
        self._text(html[at:])
        self._end_block()
        return self

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in INLINE or tag in VOID:
            if tag == "br":
                self.words.append(" ")
            elif tag == "a":
                self.in_link = True
            elif tag == "hr":
                self._end_block()
            return
        self._end_block()
        if tag == "p" or HEADING.fullmatch(tag):
            return  # blocks of text; nothing needs to know where they stand
        if tag in ENDING:
            self._end_implied(tag)
        if self.depth >= DEEPEST:
            self._close_element()
        named = {m[1].lower(): (m[2] or "").strip("\"'") for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
        parent = self.open
        unread = (parent.unread or tag in UNREAD or (bool(named) and self._set_aside(tag, named))
                  or (tag == "header" and not self._in_article()))
        element = Element(tag, parent, f"{parent.path}/{general_name(tag, named.get('class', ''))}", unread)
        parent.children.append(element)
        self.open = element
        self.depth += 1
        if self.main_element is None and element.path == self.main and not unread:
            self.main_element, self.found_main = element, True

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in INLINE or tag in VOID:
            return
        self._end_block()
        if tag == "p" or HEADING.fullmatch(tag):
            return
        if any(e.tag == tag for e in self._ancestors()):
            while self.open.tag != tag:
                self._close_element()
            self._close_element()

    def _text(self, data: str) -> None:
        if not data or self.open.unread or (self.main is not None and self.main_element is None):
            return
        data = unescape(data)
        self.words.append(data)
        if not self.in_link:
            self.open.chars += len(data) - data.count(" ")

    # ---------------------------------------------------------------------------------

    def _ancestors(self) -> Iterator[Element]:
        element = self.open
        while element.parent is not None:
            yield element
            element = element.parent

    def _in_article(self) -> bool:
        """Whether a header here is that of the article, not of the site."""
        if self.main_element is not None and self.main_element.tag not in ("html", "body"):
            return True
        return any(e.tag in ("article", "main") for e in self._ancestors())

    def _set_aside(self, tag: str, named: dict[str, str]) -> bool:
        if "hidden" in named or "display:none" in named.get("style", "").replace(" ", "") or named.get("role") in ROLES:
            return True
        return tag not in ("html", "body", "main", "article") and not ASIDES.isdisjoint(
            name_words(f"{named.get('class', '')} {named.get('id', '')}")) or (
            tag == "article" and "comment" in name_words(named.get("class", "")))

    def _end_implied(self, tag: str) -> None:
        """Ends an open list item, row or cell that the new element cannot be part of."""
        for element in self._ancestors():
            if tag in ENDED_BY.get(element.tag, ()):
                while self.open is not element:
                    self._close_element()
                self._close_element()
                return
            if element.tag in SCOPES.get(tag, ()):
                return

    def _close_element(self) -> None:
        closed, self.open = self.open, self.open.parent
        self.depth -= 1
        self.open.chars += closed.chars
        if closed is self.main_element:
            self.main_element = None

    def _end_block(self) -> None:
        if self.words:
            if block := " ".join("".join(self.words).split()):
                self.blocks.append(block)
            self.words = []


def main_container(root: Element) -> tuple[str, int]:
    """Path of the deepest container that holds nearly all readable text, and its characters."""
    best = at = root
    while at.tag != "article":
        at = max(at.children, key=lambda e: e.chars, default=None)
        if at is None or at.chars < NEARLY_ALL * root.chars:
            break
        if at.tag in CONTAINERS:
            best = at
    return best.path, best.chars


def score_page(html: str) -> tuple[str, int]:
    reader = PageReader().read(html)
    while reader.open.parent is not None:
        reader._close_element()
    return main_container(reader.root)


def extract(html: str, main: str | None) -> str:
    """Text of a page on the path ``main``, or on its own best path if it has no such element."""
    reader = PageReader(main).read(html)
    if not reader.found_main:
        reader = PageReader(score_page(html)[0] or None).read(html)
    return "\n".join(reader.blocks)


def host_of(url: Column) -> Column:
    """Lower-case host name of an absolute address; null for anything else."""
    host = F.lower(F.regexp_extract(url, r"^\s*[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host, main_path``: the path that most pages of each host vote for; of equals that with more text.

    Pages without text or host do not vote.
    """
    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [score_page(html.as_py()) for html in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v[0] for v in votes], pa.string()), pa.array([v[1] for v in votes], pa.int64())],
                names=["host", "path", "chars"])

    rows = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).na.drop()
    votes = rows.mapInArrow(voted, "host string, path string, chars long").where("chars > 0")
    counted = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"), F.sum("chars").alias("chars"))
    return counted.groupBy("host").agg(F.max_by("path", F.struct("pages", "chars", "path")).alias("main_path"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, url and the ``text`` of its article.

    White space inside a block of text becomes one space, and blocks are joined in page order
    by line breaks. Character references are decoded. Null, empty and textless pages give the
    empty text. Pages without a host name are read by their own best path. Unclosed, misnested
    and cut-off elements are closed where a browser would or at the end. Repeated rows are all
    returned. Other columns are not read.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(html.as_py() or "", path.as_py()) for html, path in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["id", "url", "text"])

    shared_dir(pages.sparkSession)
    paths = host_paths(pages, url_col, html_col).checkpoint()
    size = paths.agg(F.sum(F.octet_length("host") + F.octet_length("main_path") + 32)).first()[0] or 0
    if size <= BROADCAST_BYTES:  # then pages need not move
        paths = F.broadcast(paths)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        host_of(F.col(url_col)).alias("host"))
    # Without a broadcast, Spark can split a host's pages over many tasks of this join.
    found = rows.join(paths, "host", "left").select("id", "url", "html", "main_path")
    kind = rows.schema["id"].dataType.simpleString()
    return (found.mapInArrow(extracted, f"id {kind}, url string, text string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
