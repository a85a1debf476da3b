"""Main text of web pages by the distribution of text over their lines.

A page's markup is stripped, which leaves one line per block.  Text that isn't part of a
link is counted over a sliding window of lines.  The article begins where the count
surges and ends where it dives to nothing; menus and link lists count for nothing.  The
found stretch is then widened to the element that holds it, so that an article's short
lines (headings, a last brief paragraph) stay with it.

Elements that by their tag, role or name aren't the article, such as menus, sidebars,
notices, forms and readers' comments, are stripped with the markup.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowsmith.sources.tables import table_path

WINDOW = 3  # lines
SURGE = 86  # characters in a window that begin an article; less on pages that have no such window
MAX_DEPTH = 512  # elements nested more deeply count as part of the last one

# A comment, an element whose content isn't markup, a tag, or a declaration; each may be cut off by the page's end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption ul ol dl".split())
OTHER_TAGS = frozenset(
    "nav aside header footer form noscript template iframe svg object select button dialog menu head".split()
)
BLOCKS = TEXT_BLOCKS | OTHER_TAGS | frozenset(
    "html body main article section div address center details summary fieldset legend figure hr table caption thead "
    "tbody tfoot tr td th".split()
)
VOID = frozenset(["hr"])
# Tags whose open element ends where one of these begins; a paragraph ends at any block.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}}

# Class names, ids and roles of what surrounds an article, and of readers' comments.
PLACES = r"(?:(?:site|page|main|global|top|bottom|left|right|user|reader|post|article|blog)[-_]?)?"
PARTS = (
    "box|bar|list|area|section|wrap|wrapper|container|content|block|unit|slot|links?|form|thread|inner|items?|text|"
    "message|[0-9]"
)
SURROUNDINGS = (
    "ads?|adverts?|advertisements?|advertising|sponsor(?:s|ed)?|promo(?:s|ted|tions?)?|nav|navigation|menus?|"
    "breadcrumbs?|side[-_]?bar|masthead|header|footer|cookies?|gdpr|consent|notices?|notifications?|alert|banner|"
    "newsletter|subscribe|subscriptions?|popup|modal|overlay|social|share|sharing|related|recommended|recommendations?|"
    "pagination|pager|login|signup|search|widgets?|toolbar|copyright|legal|disclaimer|contentinfo|complementary|dialog"
)
READERS = "comments?|reply|replies|respond|disqus|discussion"


def names_like(words: str) -> re.Pattern:
    return re.compile(rf"{PLACES}(?:{words})(?:[-_]?(?:{words}|{PARTS}))*", re.IGNORECASE)


SURROUNDING, COMMENTS = names_like(SURROUNDINGS), names_like(READERS)


class Page:
    """The lines of a page, and the elements that they lie in, both in page order."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.lasts = ["html"], [0], [0]  # lasts: the last element inside each one
        self.articles = [False]  # whether an element is or lies in an article or main element
        self.marks: list[re.Pattern | None] = [None]  # what its names say of an element
        self.lines: list[tuple[int, str, int]] = []  # element, text, characters outside links
        self.open = [0]
        self.opened: Counter[str] = Counter()  # open elements by tag, without the page itself
        self.pieces: list[str] = []
        self.plain = 0
        self.link_depth = 0  # open elements where the present link began; 0 outside links
        at = 0
        for found in MARKUP.finditer(html):
            self.add_text(html[at : found.start()])
            at = found.end()
            if tag := found["tag"]:
                self.add_tag(tag.lower(), bool(found["end"]), found["attributes"])
        self.add_text(html[at:])
        self.end_line()
        while self.open:
            self.close()

    def add_text(self, raw: str) -> None:
        if raw:
            text = unescape(raw) if "&" in raw else raw
            self.pieces.append(text)
            if not self.link_depth:
                self.plain += len(text.strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.lines.append((self.open[-1], text, self.plain))
        self.pieces, self.plain = [], 0

    def close(self) -> None:
        element = self.open.pop()
        self.opened[self.tags[element]] -= 1
        self.lasts[element] = len(self.tags) - 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0

    def add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self.link_depth = 0 if is_end else len(self.open)
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in BLOCKS:
            self.end_line()
            if is_end:
                if self.opened[tag]:
                    while self.tags[self.open[-1]] != tag:
                        self.close()
                    self.close()
                return
            last = self.tags[self.open[-1]]
            if last == "p" or last in SIBLINGS.get(tag, ()):
                self.close()
            if tag not in VOID and len(self.open) < MAX_DEPTH:
                self.parents.append(self.open[-1])
                self.articles.append(tag in ("article", "main") or self.articles[self.open[-1]])
                self.open.append(len(self.tags))
                self.opened[tag] += 1
                self.tags.append(tag)
                self.lasts.append(0)
                self.marks.append(self.mark(tag, attributes))

    @staticmethod
    def mark(tag: str, attributes: str) -> re.Pattern | None:
        if not attributes or tag in ("html", "body"):
            return None
        names = [n for found in ATTRIBUTE.findall(attributes) for value in found[1:] for n in value.split()]
        if any(COMMENTS.fullmatch(n) for n in names):
            return COMMENTS
        return SURROUNDING if HIDDEN.search(attributes) or any(SURROUNDING.fullmatch(n) for n in names) else None

    def stripped(self) -> list[bool]:
        """Whether each element is left out with the markup.

        Whatever they are called, those around the page's first article stay, and so do blocks around a main heading
        and headers that hold an article's heading.
        """
        articles = [k for k, tag in enumerate(self.tags) if tag in ("article", "main")][:1]
        titles = [k for k, tag in enumerate(self.tags) if tag == "h1"]
        headings = [k for k, tag in enumerate(self.tags) if tag in ("h1", "h2")]

        def holds(element: int, places: list[int]) -> bool:
            return bisect_left(places, element) < bisect_right(places, self.lasts[element])

        out = []
        for k, (tag, parent, mark) in enumerate(zip(self.tags, self.parents, self.marks, strict=True)):
            if mark is COMMENTS:
                other = True
            elif tag == "header":
                other = not holds(k, articles) and not (self.articles[k] and holds(k, headings))
            elif tag in OTHER_TAGS and tag != "form":
                other = not holds(k, articles)
            else:
                other = (tag == "form" or mark is SURROUNDING) and not holds(k, articles) and not holds(k, titles)
            out.append(k > 0 and (other or out[parent]))
        return out

    def holder(self, elements: list[int]) -> int:
        """The innermost element around all of these, and beyond it the article or main element if there is one."""
        def common(a: int, b: int) -> int:
            while a != b:
                a, b = (self.parents[a], b) if a > b else (a, self.parents[b])
            return a

        found = reduce(common, elements)
        while self.tags[found] in TEXT_BLOCKS:
            found = self.parents[found]
        outer = found
        while outer and self.tags[outer] not in ("article", "main"):
            outer = self.parents[outer]
        return outer or found


def densest(counts: list[int]) -> tuple[int, int, int]:
    """First line, end and surge of the stretch with the most text between a surge and a dive."""
    sums = [sum(counts[k : k + WINDOW]) for k in range(len(counts))]
    surge = min(SURGE, max(sums))
    best, start = (0, 0, 0), None
    for k, size in enumerate([*sums, 0]):
        if start is None and size >= surge:
            start = k
        elif start is not None and size == 0:
            best = max(best, (sum(counts[start:k]), -start, k))
            start = None
    return -best[1], best[2], surge


def main_text(html: str) -> str:
    """The article's lines, one block each; empty if the page has no text outside links."""
    page = Page(html)
    stripped = page.stripped()
    lines = [line for line in page.lines if not stripped[line[0]]]
    inside = [line for line in lines if page.articles[line[0]]]
    if any(plain for _, _, plain in inside):  # the page says itself where articles are
        lines = inside
    counts = [plain for _, _, plain in lines]
    if not any(counts):
        return ""
    start, end, surge = densest(counts)
    core = [element for element, _, plain in lines[start:end] if WINDOW * plain >= surge]
    holder = page.holder(core)
    flat = page.tags[holder] in ("html", "body")
    menus = {  # lines of links alone, as many as a window holds or more
        j for k in range(len(lines) - WINDOW + 1) if not any(counts[k : k + WINDOW]) for j in range(k, k + WINDOW)
    }
    kept = []
    for k, (element, text, _) in enumerate(lines):
        if flat:  # other blocks of the page lie in the same element
            outer = element
            while page.tags[outer] in TEXT_BLOCKS:
                outer = page.parents[outer]
            belongs = start <= k < end or outer == holder
        else:
            belongs = holder <= element <= page.lasts[holder]
        title = page.tags[element] == "h1" and k < start <= k + WINDOW
        if (belongs or title) and k not in menus:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the column ``html_col`` replaced by the main text in ``text_col``.

    All other columns and all rows stay as they are, repeated ones too.  A null or empty page, and one without text,
    gives an empty text; an empty table stays empty.  If the table has another column called ``text_col``, it's
    replaced.  One pass without a shuffle; memory for a few copies of the longest page.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    source = pages.select(*[f"`{c}`" for c in kept], pages[html_col].alias(text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html or "") for html in batch.columns[-1].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return source.mapInArrow(run, source.schema)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``, and its length in characters."""
    pages = spark.read.schema("page_id bigint, url string, html string").parquet(table_path(tables_dir, "pages"))
    return extract_main_text(pages).selectExpr("page_id", "url", "text", "cast(length(text) as bigint) n_chars")
