"""Main text of web pages, without what a site repeats on its pages.

Each page has a main part, the innermost container that holds most of its text.  Spark counts for each
host with how many different main parts a block stands.  A block that recurs with many of them is
template and is deleted.  Copies of a page have the same main part and count once, whatever menus and
adverts they stand among.  Pages may quote the same passage, so within the main part only a block that
most pages of the host repeat is template, and single paragraphs, headings and lists never are.  A block
with most of a page's text always stays.  Menus, forms, adverts, comments and the like that differ from
page to page are told by their tags and, unless they hold most of a page's text, by their names.

Repeated pages count once and each gets its text.  Pages are parsed one at a time, in time and memory in step with their length.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.sources.tables import read_table

#: A block is template if it stands with so many main parts, and with at least this share of the host's main parts.
MIN_PAGES, MIN_SHARE = 3, 0.05
#: So many main parts are enough on hosts of any size: sections of a large site have a template of their own.
ENOUGH_PAGES = 50
#: The same for blocks within the main part, which may be quoted passages.
MIN_PAGES_WITHIN, MIN_SHARE_WITHIN = 6, 0.5
#: Parts that the pages of each host are dealt into when they meet its templates.
HOST_PARTS = 64

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(.*?)\]\]>|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
#: Elements that never have an end tag, and those whose content is no markup.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template xmp".split())
#: Elements that start a block of their own.
_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section "
                    "summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold no article text, and words of class names, ids and roles that say the same.
_DROPPED = frozenset("aside audio button canvas datalist dialog footer form head iframe input menu nav noscript object "
                     "script select style svg template textarea title video".split())
_ADVERT_NAMES = frozenset("ad ads adsbygoogle advert advertisement adverts promo promoted sponsor sponsored".split())
_DROPPED_NAMES = frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu nav navbar navigation newsletter notice notices "
    "pagination popup related replies respond share sharing sidebar social subscribe toolbar widget".split())
#: Elements of running text, which no count can turn into template inside the main part.
_PROSE = frozenset("a b blockquote br cite code dd dl dt em figcaption figure h1 h2 h3 h4 h5 h6 i li ol p pre q s small "
                   "span strong sub sup table tbody td th thead tr u ul".split())
_INLINE = _PROSE - _BLOCKS
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NEVER_BY_NAME = _HEADINGS | {"html", "body", "article", "main", "p"}
_TABLES = frozenset("table tbody tr td".split())
#: An element that is left open ends where one of these begins.
_ENDS_BEFORE = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
                "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class Element:
    """A tag with its children, which are elements and strings in page order."""

    __slots__ = ("attributes", "children", "content", "digest", "marked", "size", "tag")

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag, self.attributes, self.children = tag, attributes, []
        self.digest = self.content = self.size = 0
        self.marked = tag in ("article", "main")  # whether the element is or holds a marked article


def parse(page: str) -> Element:
    """The element tree of a page.  Open and stray tags are mended in the way browsers do."""
    root = Element("#page")
    path, at, end, still_open = [root], 0, len(page), Counter()
    while at < end:
        found = _TOKEN.search(page, at)
        if found is None:
            path[-1].children.append(page[at:])
            break
        if found.start() > at:
            path[-1].children.append(page[at:found.start()])
        at = found.end()
        if found[3] is None:
            if found[1]:
                path[-1].children.append(found[1])
            continue
        tag = found[3].lower()
        if found[2]:
            while still_open[tag]:  # otherwise the end tag is a stray one
                ended = path.pop().tag
                still_open[ended] -= 1
                if ended == tag:
                    break
            continue
        while path[-1].tag != "#page" and _closes(path, tag):
            still_open[path.pop().tag] -= 1
        element = Element(tag, found[4])
        path[-1].children.append(element)
        if tag in _RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            element.children.append(page[at:close.start() if close else end])
            at = close.end() if close else end
        elif tag not in _EMPTY and (tag in _BLOCKS or not found[4].endswith("/")):
            path.append(element)  # a slash closes no block
            still_open[tag] += 1
    return root


def _closes(path: list[Element], tag: str) -> bool:
    """Whether ``tag`` ends the innermost open element, or an open paragraph around inline elements."""
    if tag in _ENDS_BEFORE.get(path[-1].tag, ()):
        return True
    if tag not in _BLOCKS or path[-1].tag in _BLOCKS:
        return False
    outer = next((e.tag for e in reversed(path) if e.tag in _BLOCKS or e.tag == "#page"), "")
    return outer == "p"


def digest(root: Element) -> None:
    """Drop all elements that hold no article text, and describe the others.

    ``digest`` is a hash of tag, attributes and content, ``content`` one of the texts alone, which can be
    subtracted from that of an outer element, and ``size`` the number of characters outside links.
    """
    order = [(root, False)]
    for element, in_article in order:
        in_article = in_article or element.tag in ("article", "main")
        element.children = [c for c in element.children if isinstance(c, str) or _kept(c, in_article)]
        order.extend((c, in_article) for c in element.children if isinstance(c, Element))
    for element, _ in reversed(order):
        element.size = sum(len(" ".join(c.split())) if isinstance(c, str) else 0 if _is_link(c) else c.size for c in element.children)
        element.marked = element.marked or any(isinstance(c, Element) and c.marked for c in element.children)
    _drop_named(root)
    order = [root]
    for element in order:
        order.extend(c for c in element.children if isinstance(c, Element))
    for element in reversed(order):
        parts, element.size = [], 0
        for child in element.children:
            if isinstance(child, Element):
                parts.append(f"\x1e{child.digest}")
                element.content += child.content
                element.size += 0 if _is_link(child) else child.size
            else:
                parts.append(child)
                if text := " ".join(child.split()):
                    element.content += _hash(text)
                    element.size += len(text)
        element.content &= (1 << 63) - 1
        element.digest = _hash("\x1f".join((element.tag, element.attributes, *parts)))


def _drop_named(root: Element) -> None:
    """Delete elements whose names say that they hold no article text.

    Names are hints only: an element with most of the page's text stays whatever it is called, unless the page has
    an article elsewhere, and so do single headings and paragraphs.  Inside an article a name must say so as a whole, since sections of a text have
    names like "related-work"; advertising is told by any word of a name.
    """
    stack = [(root, False)]
    while stack:
        element, in_article = stack.pop()
        in_article = in_article or element.tag in ("article", "main")
        element.children = [c for c in element.children if isinstance(c, str) or not _unwanted(c, in_article)
                            or (2 * c.size > root.size and c.marked == root.marked)]
        stack.extend((c, in_article) for c in element.children if isinstance(c, Element))


def _unwanted(element: Element, in_article: bool) -> bool:
    if not element.attributes or element.tag in _NEVER_BY_NAME:
        return False
    names = {n for m in _NAMES.findall(element.attributes) for n in "".join(m).lower().split()}
    words = {w for n in names for w in re.split(r"[^a-z0-9]+", n)}
    return not words.isdisjoint(_ADVERT_NAMES) or not (names if in_article else words).isdisjoint(_DROPPED_NAMES)


def _hash(text: str) -> int:
    data = text.encode()
    return crc32(data) << 31 ^ crc32(data[::-1], 0x5BD1E995)


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes.lower()


def _kept(element: Element, in_article: bool) -> bool:
    """Whether an element can hold article text, judged by its tag and whether it is shown."""
    if element.tag in _DROPPED or (element.tag == "header" and not in_article):
        return False
    return not (element.attributes and _HIDDEN.search(element.attributes))


def main_part(root: Element) -> list[Element]:
    """The elements from the root of a digested page down to the innermost container with most of its text.

    A container whose own paragraphs or headings accompany the inner one is the main part itself.
    """
    path = [root]
    while True:
        outer = path[-1]
        inner = next((c for c in outer.children if isinstance(c, Element) and 2 * c.size > root.size), None)
        if inner is None or (inner.tag in _PROSE and inner.tag not in _TABLES):
            return path
        if outer.tag not in ("#page", "html", "body") and (inner.tag == "section" or any(
                isinstance(c, Element) and c.size and (c.tag == "p" or c.tag in _HEADINGS) for c in outer.children)):
            return path
        path.append(inner)
        if inner.tag == "article":
            return path


def visit_blocks(root: Element, path: list[Element], visit: Callable[[Element, Element, bool], bool]) -> None:
    """Call ``visit(parent, block, within the main part)`` for all blocks that can be template.

    Where it returns true, the blocks inside are skipped.  Inline elements recur within running text and
    are no blocks.
    """
    stack = [(root, root is path[-1])]
    while stack:
        element, within = stack.pop()
        for child in element.children:
            if isinstance(child, str):
                continue
            whole = 2 * child.size > root.size or child in path or child.tag in ("html", "body")
            block = child.tag not in (_PROSE if within else _INLINE)
            if not (block and not whole and visit(element, child, within)) and child.tag != "p" and child.tag not in _HEADINGS:
                stack.append((child, within or child is path[-1]))


def template_candidates(root: Element) -> set[tuple[int, int, bool]]:
    """``(hash of a block, hash of the main part without it, whether it stands within)`` for a digested page."""
    path, found = main_part(root), set()
    text = path[-1].content

    def add(_: Element, block: Element, within: bool) -> bool:
        found.add((block.digest, (text - block.content) & (1 << 63) - 1 if within else text, within))
        return False

    visit_blocks(root, path, add)
    return found


def remove_template(root: Element, template: frozenset[int]) -> None:
    """Delete template blocks from a digested page; complements of hashes are for blocks within the main part.

    If those were most of the main part, it would be a changed copy of other pages, and they stay.
    """
    path, found = main_part(root), []

    def add(parent: Element, block: Element, within: bool) -> bool:
        if known := (~block.digest if within else block.digest) in template:
            found.append((parent, block, within))
        return known

    visit_blocks(root, path, add)
    copied = 2 * sum(block.size for _, block, within in found if within) > path[-1].size
    for parent, block, within in found:
        if not (within and copied):
            parent.children = [c for c in parent.children if c is not block]


def main_text(root: Element, template: frozenset[int] = frozenset()) -> str:
    """The text of a digested page, one block per line, without ``template`` blocks.

    Only the text of :func:`scopes` counts.
    """
    if template:
        remove_template(root, template)
    blocks: list[list[str]] = [[]]
    for top in scopes(root):
        blocks.append([])
        stack: list[Element | str | None] = [top]
        while stack:
            node = stack.pop()
            if node is None:
                blocks.append([])
            elif isinstance(node, str):
                blocks[-1].append(node)
            else:
                if node.tag == "br":
                    blocks[-1].append(" ")
                block = node.tag in _BLOCKS
                stack.extend([None] * block + node.children[::-1] + [None] * block)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks if b)
    return "\n".join(line for line in lines if line)


def scopes(root: Element) -> list[Element]:
    """The elements that hold the page's text, in page order.

    These are the articles if the text around them is shorter than the longest one, or else the main
    element on the same terms, each with the headings and paragraphs before it; or else the whole page.
    Articles beside a longer text are cards of other pages, and don't speak against a main element.
    """
    articles, outer = _outermost(root, {"article"}), _outermost(root, {"article", "main"})
    if not outer:
        return [root]
    total = _size(root)
    sizes = {id(e): _size(e) for e in [*articles, *outer]}
    for chosen, others in ((articles, articles), ([e for e in outer if e.tag == "main"], outer)):
        if chosen and max(sizes[id(e)] for e in chosen) > total - sum(sizes[id(e)] for e in others):
            lead = _outermost(root, {"p", *_HEADINGS}, chosen[0])
            return [*(e for e in lead if _size(e)), *chosen]
    return [root]


def _size(top: Element) -> int:
    """Number of characters outside links."""
    size, stack = 0, [top]
    while stack:
        for child in stack.pop().children:
            if isinstance(child, str):
                size += len(" ".join(child.split()))
            elif not _is_link(child):
                stack.append(child)
    return size


def _outermost(root: Element, tags: set[str], end: Element | None = None) -> list[Element]:
    """The outermost elements with one of the tags, up to the element ``end``."""
    found, stack = [], [root]
    while stack and (element := stack.pop()) is not end:
        if element.tag in tags:
            found.append(element)
        else:
            stack.extend(c for c in reversed(element.children) if isinstance(c, Element))
    return found


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``(host, template)``: the hashes of each host's template blocks, as :func:`remove_template` takes them.

    Pages with the same main part count as one page.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, found = [], []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                digest(root := parse(page.as_py()))
                own = template_candidates(root) | {(0, main_part(root)[-1].content, False)}  # 0 stands for the page
                hosts += [host] * len(own)
                found += own
            own, around, within = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(own, pa.int64()), pa.array(around, pa.int64()),
                                              pa.array(within, pa.bool_())], ["host", "block", "around", "within"])

    counts = (pages.select("host", "html").mapInArrow(blocks, "host string, block long, around long, within boolean")
              .distinct().groupBy("host", "block").agg(F.count(F.lit(1)).alias("n")))
    hosts = counts.where((F.col("n") >= min_pages) | (F.col("block") == 0)).groupBy("host").agg(
        F.max(F.when(F.col("block") == 0, F.col("n"))).alias("pages"),
        F.collect_list(F.when(F.col("block") != 0, F.struct("block", "n"))).alias("found"))
    usual = F.filter("found", lambda b: b["n"] >= F.least(F.lit(ENOUGH_PAGES), min_share * F.col("pages")))
    most = F.filter("found", lambda b: (b["n"] >= MIN_PAGES_WITHIN) & (b["n"] > MIN_SHARE_WITHIN * F.col("pages")))
    return hosts.select("host", F.concat(F.transform(usual, lambda b: b["block"]), F.transform(
        most, lambda b: F.bitwise_not(b["block"]))).alias("template")).where(F.size("template") > 0)


def extract(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page; null and empty pages have an empty text.

    Pages without a host in their address count as one site.  Other columns are not read.
    """
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.lower(F.coalesce(
        F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit(""))).alias("host"))
    templates = site_templates(own, min_pages, min_share)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, frozenset()
        for batch in batches:
            found = []
            for host, page, template in zip(batch.column("host").to_pylist(), batch.column("html"), batch.column("template"), strict=True):
                if host != last:
                    last, known = host, frozenset(template.as_py() or ())
                digest(root := parse(page.as_py()))
                found.append(main_text(root, known))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                 pa.array([len(t) for t in found], pa.int64())], ["page_id", "url", "text", "n_chars"])

    # A host may hold a large share of all pages, so its pages are dealt over several parts of the join.
    own = own.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
    templates = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return own.join(templates, ["host", "part"], "left").select("page_id", "url", "host", "html", "template").mapInArrow(
        texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, data_dir, "pages"))
