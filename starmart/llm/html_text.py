"""Main text of web pages: parse, drop what isn't content, delete the site's own template.

Elements that are never part of an article (menus, headers, footers, forms, adverts, reader
comments and so on) are told by their tag, role or class.  What a site repeats on its pages
without naming it is found by counting: every element subtree is hashed, and subtrees that recur
on many pages of a host are deleted wherever they stand.  Inside an article they must recur on more
pages, as articles quote each other.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
DROPPED = frozenset(
    "head script style noscript template svg math canvas iframe object audio video nav header footer aside form button select textarea input dialog menu".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
# Class and id values that name parts of a page other than its article: such a word at the end ("cookie-notice"), or at
# the beginning of what is a box of it ("comment-list"), but not "share-price".
_PARTS = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|side-bar|header|footer|masthead|cookies?|consent|gdpr|notice"
          r"|popup|modal|newsletter|subscribe|social|share|sharing|related|recommended|comments?|disqus|replies|login|signup|search|pagination|widget)")
_BOXES = r"(?:bar|block|body|box|buttons?|container|form|group|inner|items?|links?|lists?|message|panel|posts?|section|slot|text|thread|title|top|unit|wrap|wrapper|\d+)"
BOILERPLATE = re.compile(rf"(?:^|\s)(?:[^\s]*[_-])?{_PARTS}(?:[_-]{_BOXES})*(?:$|\s)", re.I)
# What a head may hold; anything else begins the body.
_HEAD = frozenset("base link meta noscript script style template title".split())
# A form with one of these is no form for readers but holds a page.
_PAGE_PARTS = frozenset("article footer header main nav section".split())
# An element of these kinds closes an open paragraph.
_PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article section div main body".split())


@dataclass
class Element:
    tag: str
    dropped: bool = False
    article: bool = False
    children: list[Element | str] = field(default_factory=list)


class _Tree(HTMLParser):
    """Builds the element tree, closing what authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.forms: list[Element] = []  # open ones that may yet turn out to hold a page

    def handle_starttag(self, tag, attrs):
        if tag not in _HEAD and tag not in ("html", "head") and len(self.open) > 1 and self.open[1].tag == "head":
            del self.open[1:]
        if tag in ("html", "body"):
            return
        if tag in _PAGE_PARTS:
            for form in self.forms:
                form.dropped = False
            self.forms.clear()
        if tag in _PARAGRAPH_ENDS:
            self._close("p", _SCOPES)
        for other in _SIBLINGS.get(tag, ()):
            self._close(other, _SCOPES)
        known = {k: v or "" for k, v in attrs}
        article = tag in ("article", "main") or known.get("role") in ("article", "main")
        named = f"{known.get('class', '')} {known.get('id', '')}"
        hidden = "hidden" in known or known.get("aria-hidden") == "true"
        named_so = hidden or known.get("role") in DROPPED_ROLES or (tag not in ("article", "main") and bool(BOILERPLATE.search(named)))
        element = Element(tag, tag in DROPPED or named_so, article)
        if tag == "form" and not named_so:
            self.forms.append(element)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close(tag, frozenset() if tag not in INLINE else _SCOPES | {"p", "td", "li"})

    def _close(self, tag, scopes):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                if self.forms and any(e.tag == "form" for e in self.open[i:]):
                    self.forms.clear()
                del self.open[i:]
                return
            if self.open[i].tag in scopes:
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Element:
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return tree.root


def _articles(element: Element) -> list[Element]:
    """The outermost article elements that aren't part of something dropped."""
    found, todo = [], [element]
    while todo:
        at = todo.pop()
        if at.dropped:
            continue
        if at.article:
            found.append(at)
        else:
            todo.extend(c for c in reversed(at.children) if isinstance(c, Element))
    return found


def _text_length(element: Element) -> int:
    total, todo = 0, [element]
    while todo:
        at = todo.pop()
        if isinstance(at, str):
            total += len(at.strip())
        elif not at.dropped:
            todo.extend(at.children)
    return total


def _content(root: Element) -> tuple[list[Element], bool]:
    """Elements that hold the page's text, and whether the page marks them as its article."""
    articles = [a for a in _articles(root) if _text_length(a)]
    return (articles, True) if articles else ([root], False)


def subtree_hashes(element: Element, found: dict[int, int] | None = None) -> dict[int, int]:
    """Hash of each element's tag, text and children, by the element's identity; 0 if it has no text."""
    found = {} if found is None else found
    todo: list[tuple[Element, bool]] = [(element, False)]
    while todo:
        at, ready = todo.pop()
        inner = [c for c in at.children if isinstance(c, Element) and not c.dropped]
        if not ready:
            todo.append((at, True))
            todo.extend((c, False) for c in inner)
            continue
        parts = [c.strip() if isinstance(c, str) else str(found[id(c)] or "") for c in at.children if isinstance(c, str) or not c.dropped]
        found[id(at)] = xxhash.xxh64_intdigest(f"{at.tag}\0" + "\0".join(parts)) - 2**63 if any(parts) else 0
    return found


def page_subtrees(html: str) -> tuple[int, bool, list[int]]:
    """Hash of the page's content, whether that is a marked article, and the distinct hashes of all its subtrees with text."""
    root = parse(html)
    roots, marked = _content(root)
    hashes, out, todo = subtree_hashes(root), set(), [c for c in root.children if isinstance(c, Element)]
    while todo:
        at = todo.pop()
        if not at.dropped and at.tag not in INLINE and hashes[id(at)]:
            out.add(hashes[id(at)])
            todo.extend(c for c in at.children if isinstance(c, Element))
    return xxhash.xxh64_intdigest(" ".join(str(hashes[id(r)]) for r in roots)) - 2**63, marked, sorted(out)


def main_text(html: str, template: frozenset[int] = frozenset(), inside: frozenset[int] = frozenset()) -> str:
    """Text of the page's article: its blocks in page order, joined by a space.

    ``template`` holds hashes of subtrees to leave out of a page without an article, ``inside`` those to
    leave out of articles.  White space of any length is one space;
    inline elements don't separate words, blocks and line breaks do.
    """
    roots, marked = _content(parse(html))
    template = inside if marked else template
    hashes: dict[int, int] = {}
    for root in roots if template else ():
        subtree_hashes(root, hashes)
    out: list[str] = []
    todo: list[Element | str] = list(reversed(roots))
    while todo:
        at = todo.pop()
        if isinstance(at, str):
            out.append(at)
        elif not at.dropped and hashes.get(id(at)) not in template:
            edge = [] if at.tag in INLINE else [" "]
            todo.extend([*edge, *reversed(at.children), *edge])
    return " ".join("".join(out).split())


def _templates(subtrees: DataFrame, least_pages: int, least_share: float, least_share_inside: float) -> DataFrame:
    """(host, template, inside): hashes of each host's recurring subtrees, by where they are left out."""
    def counts(rows: DataFrame, *by: str) -> DataFrame:
        return rows.distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("_all"), F.count_if("marked").alias("_marked"))

    of_host = counts(subtrees.select("host", "page", "marked"), "host").toDF("host", "pages", "marked_pages")
    seen = counts(subtrees.select("host", "page", "marked", F.explode("hashes").alias("hash")), "host", "hash").where(F.col("_all") >= least_pages)

    def often(n, pages, share):
        return (n >= least_pages) & (n >= share * pages)

    n, marked, pages, marked_pages = (F.col(c) for c in ("_all", "_marked", "pages", "marked_pages"))
    outside = often(n, pages, least_share) | often(n - marked, pages - marked_pages, least_share)
    inside = often(n, pages, least_share_inside) | often(marked, marked_pages, least_share_inside)
    return seen.join(of_host, "host").where(outside | inside).groupBy("host").agg(
        F.collect_set(F.when(outside, F.col("hash"))).alias("template"), F.collect_set(F.when(inside, F.col("hash"))).alias("inside"))


def extract_text(pages: DataFrame, least_pages: int = 10, least_share: float = 0.3, least_share_inside: float = 0.5) -> DataFrame:
    """``pages`` (page_id, url, html) with ``text``, the main text of the whole page, and ``n_chars``.

    Subtrees that recur on at least ``least_pages`` pages and on ``least_share`` of a host's pages, or of those
    without an article, are template and left out; inside articles ``least_share_inside`` of its pages, or of
    those with an article, is asked.  Pages with the same content count once.
    A null or empty page has an empty text; a null url is a host of its own; repeated rows stay.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))

    def subtrees(batches):
        for batch in batches:
            found = [page_subtrees(h) for h in batch["html"].to_pylist()]
            page, marked, hashes = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["host"], pa.array(page, pa.int64()), pa.array(marked, pa.bool_()), pa.array(hashes, pa.list_(pa.int64()))],
                names=["host", "page", "marked", "hashes"])

    keyed = pages.where("html <> ''").select(host.alias("host"), "html")
    counted = stored(keyed.mapInArrow(subtrees, "host string, page long, marked boolean, hashes array<long>"), "subtrees")
    templates = stored(_templates(counted, least_pages, least_share, least_share_inside), "templates")

    def texts(batches):
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("html", "_template", "_inside")), strict=True)
            out = [main_text(h, frozenset(t or ()), frozenset(i or ())) if h else "" for h, t, i in rows]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(out, pa.string())], names=[*columns, "text"])

    columns = [c for c in pages.columns if c not in ("text", "n_chars")]
    schema = pages.select(columns).withColumn("text", F.lit("")).schema
    joined = pages.withColumn("_host", host).join(templates.toDF("_host", "_template", "_inside"), "_host", "left")
    return joined.select(*columns, "_template", "_inside").mapInArrow(texts, schema).withColumn("n_chars", F.length("text").cast("long"))
