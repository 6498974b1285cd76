"""Main text of web pages, by two passes over their text blocks.

Pass one labels each block from its stop-word density, length and link density,
and from the element it stands in (menus, footers, forms, adverts and the like
are never text). Pass two gives the short blocks left undecided the label of the
nearest decided block of the same part of the page. Menus and footers thus can't
outvote a short article. Each page is handled alone, so any split of the table works.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT_TAGS = frozenset("head script style noscript template iframe svg object select textarea button title".split())
#: Elements that end without a tag of their own when one of these starts, unless a list, table or menu lies between.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
    "tbody": {"tbody", "tfoot"},
    "option": {"option"},
}
CONTAINERS = frozenset("ul ol menu dl table select".split())
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
BOILERPLATE_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)"
)
#: Outside an article a part of a name is enough, as in "site-menu"; inside one only whole names or "post-comments" and its like count.
BOILERPLATE_NAMES = re.compile(rf"(?:^|[\s_-]){BOILERPLATE_WORDS}(?:$|[\s_-])", re.IGNORECASE)
WHOLE_NAMES = re.compile(rf"(?:^|\s)(?:(?:post|entry|article|page|site)[_-])?{BOILERPLATE_WORDS}(?:$|\s)", re.IGNORECASE)
STOP_WORDS = frozenset(
    "a an and are as at be by for from had has have in is it not of on or that the this to was were which with"
    " au aux avec ce dans de des du elle en est et il la le les ne pas pour que qui sur un une"
    " auf das dem den der die ein eine er es für ich im ist mit nicht sich sie und von zu"
    " al como con del el las lo los más no para por se su una y".split()
)
LONG_CHARS = 70
TEXT_STOP_SHARE = 0.1
MOST_LINKED = 0.5


class _Blocks(HTMLParser):
    """Blocks as ``[text, linked characters, in the article, boilerplate]``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, bool]] = []
        self.open: list[tuple[str, bool, bool, bool, bool]] = [("", False, False, False, False)]
        self.parts: list[str] = []
        self.linked = self.links = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            _, article, boilerplate, _, named = self.open[-1]
            self.blocks.append((text, self.linked, article, boilerplate or named))
        self.parts, self.linked = [], 0

    def end_implied(self, tag: str) -> None:
        """End the elements that authors may leave open before ``tag``."""
        if self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.open.pop()
        for i in range(len(self.open) - 1, 0, -1):
            if tag in ENDED_BY.get(self.open[i][0], ()):
                self.end_block()
                del self.open[i:]
            elif self.open[i][0] in CONTAINERS:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_implied(tag)
        if tag == "br":
            self.parts.append("\n")
        if tag in BLOCK_TAGS:
            self.end_block()
            self.links = 0
            if self.open[-1][0] == "p":
                self.open.pop()
        if tag == "a":
            self.links = 1
        if tag in VOID_TAGS or not (tag in BLOCK_TAGS or tag in SILENT_TAGS):
            return
        _, article, boilerplate, silent, named = self.open[-1]
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}"
        marked = tag in BOILERPLATE_TAGS or tag == "header" and not article
        own_name = bool((WHOLE_NAMES if article else BOILERPLATE_NAMES).search(names))
        if tag in ("article", "main"):
            # A wrapper such as "content-sidebar-wrap" says nothing about the article in it; comments can be articles too.
            named = named and (article or own_name)
        elif tag not in ("html", "body"):
            named = named or own_name
        hidden = "hidden" in given or tag in SILENT_TAGS
        self.open.append((tag, article or tag in ("article", "main"), boilerplate or marked, silent or hidden, named))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in BLOCK_TAGS:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.parts.append(data)
            self.linked += self.links * len(data.strip())


def _first_label(text: str, linked: int, article: bool) -> bool | None:
    """Text (True), not text (False) or undecided (None). Links in an article belong to it."""
    if not article and linked > MOST_LINKED * len(text):
        return False
    words = text.lower().split()
    stops = sum(w.strip(".,;:!?*%$#&\"'()") in STOP_WORDS for w in words)
    return True if len(text) >= LONG_CHARS and stops >= TEXT_STOP_SHARE * len(words) else None


def main_text(html: str | None) -> str:
    """The text blocks of a page, joined by line ends; empty for a null or empty page."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    has_article = any(article and not boilerplate for _, _, article, boilerplate in page.blocks)
    part = [b for b in page.blocks if not b[3] and (b[2] or not has_article)]
    labels = [_first_label(text, linked, article) for text, linked, article, _ in part]
    before, after, last = [], [], None
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        before.append(last)
    last = None
    for i in range(len(labels) - 1, -1, -1):
        last = (i, labels[i]) if labels[i] is not None else last
        after.append(last)
    after.reverse()
    kept = []
    for i, (text, *_) in enumerate(part):
        near = [(abs(x[0] - i), not x[1]) for x in (before[i], after[i]) if x]
        if not near or not min(near)[1]:
            kept.append(text)
    return "\n".join(kept)


def extracted(html: Column) -> Column:
    """``main_text`` of a column."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
