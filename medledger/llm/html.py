"""Main text of web pages, told from the pages around it by the template that the pages of a host share.

A page is read into a tree of its block elements.  Runs of equal neighbours,
such as the paragraphs of an article, are one node, so trees stay small.  The
tree that most pages of a host have is aligned with those of its other pages by
simple tree matching.  Matched nodes are slots of the host's template.  A slot
whose text is the same on nearly all pages of different titles belongs to the
template; text in the other slots is content, unless its element or one around
it says that it is a menu, an advert or the like.

Only distinct trees are aligned.  Pages are read in parts by Spark; the text of
a slot is compared by its hash, summed over all pages.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.session import shared_root

#: Elements nested deeper than this are taken as neighbours, as browsers do; no text is lost.
DEEPEST = 200

_TOKEN = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")

# Elements that start a new block of text.
_BLOCKS = set("""html head title body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol optgroup option p pre search section summary table caption
thead tbody tfoot tr td th ul""".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup, and those that show no text of the page.
_RAW = set("script style textarea title xmp iframe noembed noframes".split())
_SILENT = set("script style noscript template svg math iframe object canvas audio video textarea select button noembed noframes".split())
# Elements around the main text.
_AROUND = set("head nav aside footer dialog menu search".split())
_FORM, _SURE = 1, 2
# An element closes these when it starts right inside them.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "thead": {"tr", "td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"},
           "option": {"option"}, "optgroup": {"option", "optgroup"}, "body": {"head", "title"}}
_TABLE = {"table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
_CELLS = {"table", "td", "th"}
# Words of class, id and role that name what stands around the main text.
_NAMES = set("""nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc masthead topbar banner footer contentinfo copyright
sidebar aside widget complementary related recommended ad ads advert adverts advertisement adsense sponsor sponsored promo promotion
cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login search comment comments disqus
reply replies respond discussion share sharing social hidden""".split())
_WITHOUT = {"has", "no", "with", "without", "not"}


def _names_surroundings(attributes: str) -> bool:
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
        if name in ("class", "id", "role"):
            for token in value.split():
                words = re.sub("([a-z])([A-Z])", r"\1-\2", token).lower().replace("_", "-").split("-")
                if words[0] not in _WITHOUT and not _NAMES.isdisjoint(words):
                    return True
    return False


@dataclass
class Page:
    """Block elements of a page in order (0 stands for the page), and its blocks of text."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    #: Whether the element stands around the main text: 0, ``_FORM`` (in a form) or ``_SURE``.
    around: list[int] = field(default_factory=lambda: [0])
    main: list[bool] = field(default_factory=lambda: [False])
    #: Element, text, and whether all of it is links.
    blocks: list[tuple[int, str, bool]] = field(default_factory=list)
    title: str = ""

    def candidates(self) -> list[tuple[int, str]]:
        """Blocks that may be main text by their elements: those of articles, if the page marks any."""
        left = [b for b in self.blocks if not self.around[b[0]]]
        return [(at, text) for at, text, _ in left if self.main[at]] or [(at, text) for at, text, linked in left if not linked]


class _Reader:
    """Builds a ``Page`` from tags and text in the order of the source."""

    def __init__(self):
        self.page, self.at = Page(), 0
        self.open: list[tuple[str, bool, int]] = []  # tag, whether it silences its text, element that it stands in
        self.part: list[str] = []
        self.silent = self.links = 0
        self.linked = True

    def text(self, text: str) -> None:
        if text and not self.silent:
            text = html.unescape(text)
            self.part.append(text)
            self.linked &= self.links > 0 or text.isspace()

    def end_block(self) -> None:
        text = " ".join("".join(self.part).split())
        if text:
            self.page.blocks.append((self.at, text, self.linked))
        self.part, self.linked = [], True

    def close(self, tags: set[str], walls: set[str]) -> None:
        """End the nearest open element of ``tags`` and all in it, unless one of ``walls`` is nearer."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                break
            if self.open[k][0] in walls:
                return
        else:
            return
        for tag, silent, outer in reversed(self.open[k:]):
            if tag in _BLOCKS:
                self.end_block()
                self.at = outer
            self.silent -= silent
            self.links -= tag == "a"
        del self.open[k:]

    def start(self, tag: str, attributes: str) -> None:
        page, block = self.page, tag in _BLOCKS
        if block:
            self.end_block()
            self.close({"p"}, _CELLS)
            if tag in _CLOSES:
                self.close(_CLOSES[tag], {"ul", "ol", "dl", "table"})
        if tag in _VOID or len(self.open) >= DEEPEST:
            if tag == "br":
                self.text(" ")
            return
        named = bool(attributes) and tag not in ("html", "body", "main") and _names_surroundings(attributes)
        self.open.append((tag, tag in _SILENT or named and not block, self.at))
        self.silent += self.open[-1][1]
        self.links += tag == "a"
        if block:
            inside = page.main[self.at]
            if named or tag in _AROUND or tag == "header" and not inside:
                around = _SURE
            elif tag in ("article", "main") and page.around[self.at] == _FORM:
                around = 0  # some sites put the whole page in one form
            else:
                around = max(page.around[self.at], _FORM if tag == "form" else 0)
            page.tags.append(tag)
            page.parents.append(self.at)
            page.around.append(around)
            page.main.append(not around and (inside or tag in ("article", "main")))
            self.at = len(page.tags) - 1


def read_page(source: str) -> Page:
    """Lenient reading of HTML: unclosed, misplaced and cut-off tags do no harm."""
    reader, place = _Reader(), 0
    while token := _TOKEN.search(source, place):
        reader.text(source[place:token.start()])
        place, tag = token.end(), (token[2] or "").lower()
        if tag in _RAW and not token[1]:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.I).search(source, place)
            if tag == "title" and not reader.page.title:
                reader.page.title = html.unescape(source[place:end.start()])
            place = end.end()
        elif token[1]:
            reader.close({tag}, _BLOCKS if tag not in _BLOCKS else {"table"} - {tag} if tag in _TABLE else _CELLS)
        elif tag:
            reader.start(tag, token[3])
    rest = source[place:]
    cut = re.search("<[a-zA-Z/!?]", rest)  # what follows is a tag that never ends
    reader.text(rest[:cut.start()] if cut else rest)
    reader.end_block()
    return reader.page


def outline(page: Page) -> tuple[str, list[int]]:
    """The page's tree with runs of equal neighbours as one node, and the node of each element.

    The tree is written as the parent and tag of each node but the first.
    """
    children: list[list[int]] = [[] for _ in page.tags]
    for at in range(1, len(page.tags)):
        children[page.parents[at]].append(at)
    shapes: dict[tuple, int] = {}
    shape = [0] * len(page.tags)
    for at in range(len(page.tags) - 1, -1, -1):
        shape[at] = shapes.setdefault((page.tags[at], *[s for s, _ in groupby(shape[c] for c in children[at])]), len(shapes))
    node, numbers, rows = [0] * len(page.tags), {}, []
    for parent, own in enumerate(children):
        for run, (_, alike) in enumerate(groupby(own, shape.__getitem__)):
            for at in alike:
                if (node[parent], run) not in numbers:
                    rows.append(f"{node[parent]} {page.tags[at]}")
                    numbers[node[parent], run] = len(rows)
                node[at] = numbers[node[parent], run]
    return ",".join(rows), node


def _tree(written: str) -> tuple[list[str], list[list[int]]]:
    tags, children = [""], [[]]
    for row in written.split(",") if written else []:
        parent, tag = row.split(" ")
        children[int(parent)].append(len(tags))
        tags.append(tag)
        children.append([])
    return tags, children


@lru_cache(10_000)
def align(written: str, template: str) -> list[int]:
    """For each node of a tree, the node of the template that simple tree matching gives it, or -1.

    The matching keeps parents and order and pairs as many nodes of equal tags as possible.
    """
    (tags, children), (its_tags, its_children) = _tree(written), _tree(template)
    tables: dict[tuple[int, int], list[list[int]]] = {}

    def matched(a: int, b: int) -> int:
        table = tables[a, b] = [[0] * (len(its_children[b]) + 1)]
        for x in children[a]:
            row, above = [0], table[-1]
            for k, y in enumerate(its_children[b]):
                pair = matched(x, y) if tags[x] == its_tags[y] else 0
                row.append(max(above[k + 1], row[k], above[k] + pair))
            table.append(row)
        return 1 + table[-1][-1]

    matched(0, 0)
    slots, waiting = [-1] * len(tags), [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        slots[a] = b
        table, i, j = tables[a, b], len(children[a]), len(its_children[b])
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                waiting.append((children[a][i], its_children[b][j]))
    return slots


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _outlines(sources: pd.Series) -> pd.DataFrame:
    rows = []
    for source in sources:
        page = read_page(source)
        tree, node = outline(page)
        heading = next((text for at, text, _ in page.blocks if page.tags[at] == "h1"), "")
        rows.append((tree, _hash(f"{page.title}\n{heading}"), [{"node": node[at], "text": _hash(text)} for at, text in page.candidates()]))
    return pd.DataFrame(rows, columns=["tree", "title", "texts"])


def _slots(trees: pd.Series, templates: pd.Series) -> pd.Series:
    return pd.Series([align(tree, template) for tree, template in zip(trees, templates, strict=True)])


def main_text(source: str, template: str | None, constant: set[str]) -> str:
    """Main text of a page, without the texts that are ``constant`` in their slots of the template."""
    page = read_page(source)
    found = page.candidates()
    if template is not None:
        tree, node = outline(page)
        slots = align(tree, template)
        found = [(at, text) for at, text in found if f"{slots[node[at]]} {_hash(text)}" not in constant]
    return "\n".join(text for _, text in found)


def _texts(sources: pd.Series, templates: pd.Series, constants: pd.Series) -> pd.Series:
    return pd.Series([main_text(s, t, set() if c is None else set(c)) for s, t, c in zip(sources, templates, constants, strict=True)], dtype=object)


def host_templates(pages: DataFrame, least: int = 8, percent: int = 95) -> DataFrame:
    """``host, template, constant`` of the hosts of ``pages`` (``host, html``) whose pages share texts.

    A text is constant if it fills the same slot on ``percent`` of a host's pages or more.  Pages of the same title
    and heading count as one, so copies of an article do not make it a template; hosts with fewer than ``least``
    different ones have no template.
    """
    shared_root(pages.sparkSession)
    read = F.pandas_udf(_outlines, "struct<tree string, title long, texts array<struct<node int, text long>>>")
    known = pages.where("host IS NOT NULL AND html IS NOT NULL").select("host", read("html").alias("page")).select("host", "page.*").checkpoint()
    usual = known.groupBy("host", "tree").count().groupBy("host").agg(F.max_by("tree", F.struct("count", "tree")).alias("template"))
    sizes = known.select("host", "title").distinct().groupBy("host").count().where(F.col("count") >= least).withColumnRenamed("count", "pages")
    hosts = usual.join(sizes, "host")
    slots = F.pandas_udf(_slots, "array<int>")
    placed = known.join(hosts, "host").select("host", "title", "template", "pages", "texts", slots("tree", "template").alias("slots"))
    filled = placed.select("host", "title", "template", "pages", F.explode(F.array_distinct(F.transform(
        "texts", lambda t: F.concat_ws(" ", F.get("slots", t["node"]), t["text"])))).alias("filled"))
    by_title = filled.groupBy("host", "filled", "title").agg(F.first("template").alias("template"), F.first("pages").alias("pages"))
    constant = by_title.groupBy("host", "filled").agg(
        F.first("template").alias("template"), F.first("pages").alias("pages"), F.count(F.lit(1)).alias("on")).where(F.col("on") * 100 >= F.col("pages") * percent)
    return constant.groupBy("host").agg(F.first("template").alias("template"), F.collect_list("filled").alias("constant"))


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", broadcast_bytes: int = 64 << 20, **options) -> DataFrame:
    """All other columns of ``pages``, with ``text``, the main text of each page, and ``n_chars``, its length.

    The text is that of the article without menus, headers, footers, adverts, forms, reader comments and what all
    pages of the host repeat.  Blocks come in page order, one a line; white space in a block is one space.  A page
    without main text, or a null one, has an empty text.  Pages whose URL is null or names no host are read on their
    own.  Repeated rows stay.  Columns of ``pages`` named ``text`` or ``n_chars`` are replaced.  ``options`` go to
    ``host_templates``; its result is sent to all tasks if it holds at most ``broadcast_bytes``, else joined.
    """
    host = F.nullif(F.lower(F.regexp_extract(url_column, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    templates = host_templates(pages.select(host.alias("host"), F.col(html_column).alias("html")), **options).withColumnRenamed("host", "_host").checkpoint()
    size = templates.agg(F.sum(F.length("template") + 32 * F.size("constant"))).first()[0] or 0
    kept = [f"`{c}`" for c in pages.columns if c not in (html_column, "text", "n_chars")]
    joined = pages.join(F.broadcast(templates) if size <= broadcast_bytes else templates, host == F.col("_host"), "left")
    text = F.pandas_udf(_texts, "string")(F.coalesce(F.col(html_column), F.lit("")), "template", "constant")
    return joined.select(*kept, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
