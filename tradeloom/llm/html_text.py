"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.storage import whole_text
from tradeloom.session import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)

#: Blocks that an unclosed element inside them can end.
CELLS = frozenset(("td", "th", "dt", "dd"))

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements that never hold article text.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea "
    "title".split()
)

#: A role made of these words rules an element out as article text; a class or id made of them only marks it.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices "
    "notification overlay popup promo promoted promotion recommended related replies search share sharing sidebar "
    "social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)

#: An element whose class or id is made of boilerplate words, one of these among them, never is article text.
#: Other words, such as ``search``, also name parts of articles, so that the text decides.
CERTAIN_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts comment comments disqus gdpr newsletter notice notices popup promo "
    "promoted replies sponsored subscribe".split()
)

#: A start tag ends an open element of these kinds first.
IMPLIED_END = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",),
}

_WORDS = re.compile(r"[^\W\d_]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class _Node:
    __slots__ = (
        "articles", "certain", "chars", "children", "dropped", "link_chars", "link_tags", "marked", "parent", "tag", "tags"
    )

    def __init__(self, tag: str, parent: _Node | None, dropped: bool, marked: bool = False, certain: bool = False):
        self.tag, self.parent, self.dropped, self.marked, self.certain = tag, parent, dropped, marked, certain
        self.children: list[_Node] = []
        self.articles = 0
        self.chars = self.tags = self.link_chars = self.link_tags = 0


class _PageReader(HTMLParser):
    """Builds the element tree of a page and its runs of text in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.body = _Node("body", None, False)
        self.nodes, self.open = [self.body], [self.body]
        # Depths of the open elements by tag, and of those that keep an element outside from being ended.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.barriers = [0]
        self.runs: list[tuple[_Node, int, str]] = []
        self.block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.block += 1
            self._end_within(("p",))
        if tag in IMPLIED_END:
            self._end_within(IMPLIED_END[tag])
        if tag in ("html", "body"):
            return
        if tag == "br":
            self.runs.append((self.open[-1], self.block, " "))
        above = self.open[-1]
        dropped = above.dropped or self._is_boilerplate(tag, attrs)
        node = _Node(tag, above, dropped, *self._marks(tag, attrs))
        above.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            if tag in BLOCKS and tag not in CELLS:
                self.barriers.append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        if self.depths[tag]:
            self._close(self.depths[tag][-1])

    def _close(self, depth: int) -> None:
        """End the open element at ``depth`` and all within it."""
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()
        while self.barriers[-1] >= depth:
            self.barriers.pop()

    def _in_article(self) -> bool:
        return bool(self.depths["article"] or self.depths["main"])

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.runs.append((self.open[-1], self.block, data))

    def _end_within(self, tags: tuple[str, ...]) -> None:
        """End the innermost open element of ``tags``, unless another block lies in between."""
        depth = max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0)
        if depth and depth >= self.barriers[-1]:
            self._close(depth)

    def _is_boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        in_article = self._in_article()
        if tag in BOILERPLATE_TAGS or tag == "header" and not in_article:
            return True
        if tag in ("article", "main") and not in_article:
            return False
        for name, value in attrs:
            value = (value or "").lower()
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and _HIDDEN.search(value):
                return True
            if name == "role" and _names_boilerplate(value):
                return True
        return False

    def _marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether a class or id names boilerplate, and whether it does so for certain."""
        if tag in ("article", "main") and not self._in_article():
            return False, False
        names = [(value or "").lower() for name, value in attrs if name in ("class", "id")]
        return any(map(_names_boilerplate, names)), any(_names_boilerplate(n, CERTAIN_WORDS) for n in names)


def _names_boilerplate(value: str, among: frozenset[str] = BOILERPLATE_WORDS) -> bool:
    """Whether one of the names in ``value`` has no other words than those of boilerplate, one of ``among`` included.

    ``cookie-notice`` does; ``has-sidebar`` and ``related-work`` don't.
    """
    named = (set(_WORDS.findall(name)) for name in value.split())
    return any(words & among and BOILERPLATE_WORDS.issuperset(words) for words in named)


def _count(page: _PageReader) -> None:
    """Characters and tags of every element, and those of them in links; marked elements count for themselves only."""
    for node in page.nodes:
        node.chars = node.tags = node.link_chars = node.link_tags = 0
    for node, _, text in page.runs:
        node.chars += len(text.strip())
    for node in reversed(page.nodes):  # children come after their parents
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if above := node.parent:
            if not node.dropped and not node.marked:
                above.chars += node.chars
                above.tags += node.tags + 1
                above.link_chars += node.link_chars
                above.link_tags += node.link_tags


def _density(node: _Node, body: _Node) -> float:
    """Composite text density: characters per tag, lowered where much of the text is in links."""
    if node.dropped or not node.chars:
        return 0.0
    chars, tags = node.chars, max(1, node.tags)
    linked, link_tags, plain = max(1, node.link_chars), max(1, node.link_tags), max(1, chars - node.link_chars)
    base = math.log(chars / plain * node.link_chars + body.link_chars / max(1, body.chars) * chars + math.e)
    return chars / tags * math.log(max(1.0, chars / linked * tags / link_tags)) / math.log(max(base, 1.0) + 1)


def _unmark_wrappers(page: _PageReader) -> None:
    """Take the mark off elements that hold all of the page's articles or, without any, most of its text.

    Where the name is certain, the element has to hold nearly all text: comments can outweigh an article.
    """
    plain: dict[int, int] = {}
    for node in page.nodes:
        node.articles = int(node.tag in ("article", "main") and not node.dropped)
        plain[id(node)] = 0
    for node, _, text in page.runs:
        plain[id(node)] += len(text.strip())
    for node in reversed(page.nodes):
        if node.tag == "a":
            plain[id(node)] = 0
        if node.parent:
            node.parent.articles += node.articles
            plain[id(node.parent)] += plain[id(node)]
    articles, text = page.body.articles, plain[id(page.body)]
    for node in page.nodes:
        most = 0.95 if node.certain else 0.5
        if node.marked and (node.articles == articles if articles else plain[id(node)] > most * text):
            node.marked = False


def main_text(html: str) -> str:
    """The article text of a whole page, one line per block.

    Menus, headers, footers, asides, forms, scripts and hidden elements are left out by their tag
    or role. Of the rest, the element whose children have the largest sum of text densities is the
    core. The article is the core, or the outermost ``article`` or ``main`` around it, with every
    element beside its path from the body that is at least as dense as the least dense element on
    the path from the body to the core.

    A class or id such as ``comments`` or ``search`` marks an element: it can't be the core unless it
    holds all articles of the page or, on pages without any, most of the text. Comments, adverts, notices
    and newsletters are left out wherever they stand. An element with a less certain name, such as
    ``search``, still belongs to the article where its text is about as dense as the core's.
    """
    page = _PageReader()
    page.feed(html)
    page.close()
    _unmark_wrappers(page)
    _count(page)
    density = {id(node): _density(node, page.body) for node in page.nodes}
    in_marked: set[int] = set()
    for node in page.nodes:  # parents come first
        if node.marked or id(node.parent) in in_marked:
            in_marked.add(id(node))
    free = [node for node in page.nodes if id(node) not in in_marked]
    core = max(free, key=lambda node: sum(density[id(child)] for child in node.children if not child.marked))
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(density[id(node)] for node in path)
    articles = [at for at, node in enumerate(path) if node.tag in ("article", "main")]
    top = articles[-1] if articles else 0
    on_path = {id(node) for node in path[top + 1 :]}
    blocks_of_core = [density[id(child)] for child in core.children if density[id(child)]]
    usual = sum(blocks_of_core) / max(1, len(blocks_of_core))

    def plain_per_tag(node: _Node) -> float:
        return (node.chars - node.link_chars) / max(1, node.tags)

    def belongs(node: _Node, inside: bool) -> bool:
        if node.marked and node.certain:
            return False
        if not node.marked:
            return inside or density[id(node)] >= threshold > 0
        if not inside:  # a single run of text, such as an advert, is dense by itself
            return any(density[id(child)] >= usual > 0 for child in node.children)
        # A short section of a long article is less dense than the whole; one block of prose is enough.
        prose = any(4 * plain_per_tag(child) >= plain_per_tag(core) for child in node.children if child.tag not in HEADINGS)
        return prose or density[id(node)] >= threshold > 0

    chosen = {id(path[top])}
    for node in page.nodes[1:]:
        inside = id(node.parent) in chosen
        if (inside or id(node.parent) in on_path and id(node) not in on_path) and belongs(node, inside):
            chosen.add(id(node))
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.runs:
        if id(node) in chosen or not articles and id(node) in on_path:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the HTML of every page by ``text``, its main text, and ``n_chars``, its length.

    NULL and empty pages and pages without an article have an empty text. All other columns pass
    through; ones already called ``text`` or ``n_chars`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text", "n_chars")]
    frame = pages.select(*kept, whole_text(html_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(batch.num_columns - 1)]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "n_chars"])

    return frame.mapInArrow(run, frame.select("*", F.lit(0).cast("long").alias("n_chars")).schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
